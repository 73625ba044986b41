"""Words of a text as Spark columns.

A word is a maximal run of characters other than the space and the controls
tab to carriage return, taken unchanged from the whole text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = "[ \\t-\\r]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so that the result never depends on Unicode
    rules.  In a text of ASCII alone ``lower`` does the same, and faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text in order; no words for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_count(text: Column) -> Column:
    """Number of words, as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def runs_of_words(parts: Column, length: int) -> Column:
    """All runs of ``length`` consecutive words as an array of structs with
    one field for each word.  The last ``length - 1`` structs end in nulls;
    :func:`run_text` tells which of them count."""
    return F.arrays_zip(*[F.slice(parts, i + 1, F.greatest(F.size(parts), F.lit(1))).alias(f"w{i}")
                          for i in range(length)])


def run_text(pos: Column, run: Column, length: int) -> Column:
    """Text of a run, joined by spaces: null for the shortened runs at the
    end, except that a text of fewer words has its whole sequence as its only run."""
    full = run[f"w{length - 1}"].isNotNull() | ((pos == 0) & run["w0"].isNotNull())
    return F.when(full, F.concat_ws(" ", *[run[f"w{i}"] for i in range(length)]))
