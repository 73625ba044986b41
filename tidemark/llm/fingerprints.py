"""Document fingerprints: weighted SimHash with permuted block tables.

Every run of two words votes on the 64 bits of its hash, with a weight that
grows with its length, so that pairs of common short words, which all texts
of a language share, count little.  A text changed in part keeps most of its
votes and so most of its bits.

To find all fingerprints within a radius of ``r`` bits, the bits are cut into
more than ``r`` blocks.  The differing bits fall into at most ``r`` of them, so
two close fingerprints agree on all others; one table for each choice of
agreeing blocks finds them by equality.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.votes import differing_bits, majority_bits
from tidemark.llm.words import ascii_lower, run_text, runs_of_words, words

TERM_WORDS = 2
LIGHT_LETTERS = 4      # a term of this length or less weighs 1
MOST_WEIGHT = 12


def fingerprints(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (long), one row for each combination of keys.

    Equal texts get equal fingerprints.  Null, empty and blank texts get 0.
    A text of one word has that word as its only term.
    """
    runs = texts.select(*keys, runs_of_words(words(ascii_lower(F.col(text_col))), TERM_WORDS).alias("runs"))
    terms = runs.select(*keys, F.posexplode_outer("runs").alias("pos", "run"))
    terms = terms.select(*keys, "pos", run_text(F.col("pos"), F.col("run"), TERM_WORDS).alias("term"))
    terms = terms.select(*keys, "pos", F.when(F.col("term").isNotNull(), F.xxhash64("term")).alias("h"),
                         F.greatest(F.lit(1), F.least(F.octet_length("term") - LIGHT_LETTERS,
                                                      F.lit(MOST_WEIGHT))).alias("weight"))
    return majority_bits(terms, keys, "pos", "h", "weight", MOST_WEIGHT)


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' weighted terms from their fingerprints:
    1 for equal ones, 0 where half the bits or more differ, as for unrelated texts."""
    return F.greatest(F.lit(0.0), F.when(a == b, 1.0).otherwise(F.cos(differing_bits(a, b) * (math.pi / 64))))


def within_radius(prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most
    ``radius`` bits, each once.

    ``prints`` has a column ``fingerprint``; null is ignored and repeats count
    once.  ``blocks`` sets the balance: more blocks mean more tables, with
    longer keys and so fewer candidates.
    """
    if not 0 < radius < blocks <= 64:
        raise ValueError("the radius must be positive and below the number of blocks")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    tables = [sum(masks[i] for i in agree) for agree in combinations(range(blocks), blocks - radius)]
    signed = F.array(*[F.lit(m if m < 1 << 63 else m - (1 << 64)).cast("long") for m in tables])
    once = prints.where("fingerprint is not null").select("fingerprint").distinct()
    rows = once.select("fingerprint", F.posexplode(signed).alias("permutation", "mask"))
    rows = rows.select("permutation", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("agreed"), "fingerprint")
    # Spark would take the tables for as small as the fingerprints, and broadcast them.
    close = rows.withColumnRenamed("fingerprint", "a").join(
        rows.withColumnRenamed("fingerprint", "b").hint("merge"), ["permutation", "agreed"]).where(
        (F.col("a") < F.col("b")) & (differing_bits(F.col("a"), F.col("b")) <= radius))
    return close.select("a", "b").distinct()


def neighbour_counts(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``fingerprint`` and ``neighbours``, the number of other distinct
    fingerprints within the radius, for those that have any."""
    pairs = within_radius(prints, radius)
    ends = reduce(DataFrame.unionByName, [pairs.select(F.col(c).alias("fingerprint")) for c in ("a", "b")])
    return ends.groupBy("fingerprint").agg(F.count("*").alias("neighbours"))
