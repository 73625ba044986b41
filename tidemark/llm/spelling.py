"""Groups words with their likely misspellings.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  All prefixes of the vocabulary are the nodes of a trie, all
suffixes those of a trie of reversed words, and each node has a number.  What
is left of a word around a skipped character is then a pair of two numbers,
and so is a gap between two characters.  Words whose pairs for a skipped
character are equal differ by a replacement; a skipped character that meets a gap is
an insertion.  So an equality join on pairs of integers finds exactly the near
words, and no two words are compared letter by letter.

A rare word that is near a much more frequent one takes that as its form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import keep
from tidemark.llm.words import ascii_lower

LEAST_LENGTH = 6        # characters
LEAST_COUNT = 5         # occurrences in the corpus
RATIO = 5               # how much more frequent than a word its form has to be
NOT_LETTERS = "[^a-zÀ-ÿ]+"


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters, with A to Z in lower case; none for null.  Capitals beyond A to Z stay."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), NOT_LETTERS), "")


def shared(a: str, b: str) -> int:
    """Length of the common prefix."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:           # a[:low] is shared, a[:high + 1] isn't
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def trie_nodes(words: list[str], path: np.ndarray, first: int, end: tuple[str, np.ndarray] | None = None) -> Iterator[np.ndarray]:
    """Numbers of the prefixes of each of the sorted ``words``, the empty one first.

    ``path`` has the numbers for the first word; new nodes are numbered from
    ``first`` on.  ``end`` names a later word whose prefixes have numbers already.
    """
    before = words[0] if words else ""
    for word in words:
        known = shared(before, word) + 1
        new = np.arange(first, first + len(word) + 1 - known)
        path = np.concatenate([path[:known], new])
        first += len(new)
        if end is not None:
            known = shared(word, end[0]) + 1
            path[:known] = end[1][:known]
        yield path
        before = word


def numbered_prefixes(words: DataFrame, column: str, keep_cols: list[str]) -> DataFrame:
    """Adds ``nodes``, the trie numbers of all prefixes of ``column``, and
    ``place``, a number that ascends with the words.

    The sorted words are dealt into blocks.  Only a prefix of a block's first
    word can occur in an earlier block too, so these words, one for each block, are
    numbered first and every task gets those at its two ends.
    """
    blocks = keep(words.select(F.col(column).alias("key"), *keep_cols).repartitionByRange("key")
                  .withColumn("block", F.spark_partition_id()), "sorted-words")
    ends = [tuple(r) for r in blocks.groupBy("block").agg(F.min("key")).sort("block").collect()]
    paths = list(trie_nodes([w for _, w in ends], np.arange(len(ends[0][1]) + 1), len(ends[0][1]) + 1)) if ends else []
    borders = {b: (w, p) for (b, w), p in zip(ends, paths)}
    after = {b: borders[c] for (b, _), (c, _) in zip(ends, ends[1:])}
    shared_borders = words.sparkSession.sparkContext.broadcast((borders, after))
    kinds = [f"`{c}` {words.schema[c].dataType.simpleString()}" for c in keep_cols]

    def number(table: pa.Table) -> pa.Table:
        borders, after = shared_borders.value
        table = table.take(pa.array(np.argsort(np.array(table["key"].to_pylist(), object), kind="stable")))
        block = table["block"][0].as_py()
        nodes = list(trie_nodes(table["key"].to_pylist(), borders[block][1], (block + 1) << 40, after.get(block)))
        offsets = np.concatenate([[0], np.cumsum([len(n) for n in nodes])]).astype(np.int32)
        place = (block << 40) + np.arange(len(nodes))
        return pa.table([*[table[c] for c in keep_cols], pa.array(place), pa.ListArray.from_arrays(offsets, np.concatenate(nodes))],
                        names=[*keep_cols, "place", "nodes"])

    return blocks.groupBy("block").applyInArrow(number, ", ".join([*kinds, "place long", "nodes array<long>"]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``place`` and ``near``: all pairs, in both directions, of different
    words that one edit turns into each other.  ``vocabulary`` has the
    ``place`` of each word and the nodes of its prefixes (``heads``) and of its
    suffixes (``tails``), each from the empty one on."""
    length, tails = F.size("heads") - 1, F.reverse("tails")
    gaps = vocabulary.select("place", F.inline(F.arrays_zip(F.col("heads").alias("head"), tails.alias("tail"))))
    skips = vocabulary.select("place", F.inline(F.arrays_zip(F.slice("heads", 1, length).alias("head"),
                                                             F.slice(tails, 2, length).alias("tail"))))
    skips, gaps = keep(skips, "skips"), gaps.withColumnRenamed("place", "near")
    replaced = skips.join(skips.withColumnRenamed("place", "near"), ["head", "tail"]).where("place != near").select("place", "near")
    # One of several equal letters in a row can be left out at each of them, with the same result.
    shorter = skips.join(gaps, ["head", "tail"]).select("place", "near").distinct()
    return replaced.unionByName(shorter).unionByName(shorter.select(F.col("near").alias("place"), F.col("place").alias("near")))


def last_forms(links: DataFrame) -> DataFrame:
    """``place`` and ``root``, where the forms of a word end.  Every form is
    much more frequent than the word before, so there are few steps and no circles."""
    roots = links.select("place", F.col("form").alias("root"))
    while True:
        roots = keep(roots, "roots")
        onward = roots.select(F.col("place").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("place", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, column: str = "word", least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT, ratio: float = RATIO) -> DataFrame:
    """One row for each different word of at least ``least_length`` characters
    that occurs at least ``least_count`` times; ``words`` has one row per occurrence.

    ``form`` is the most frequent near word (of several, the first in the order
    of code points) if it occurs ``ratio`` times as often as the word, else
    null; ``root`` is where the forms end, the word itself if it has none.  Also
    ``n`` (occurrences), ``n_near`` (near words) and ``form_n``.  Null words are left out.
    """
    counts = words.where(F.length(column) >= least_length).groupBy(F.col(column).alias("word")).agg(F.count("*").alias("n"))
    counts = keep(counts.where(F.col("n") >= least_count).withColumn("back", F.reverse("word")), "word-counts")
    ahead = numbered_prefixes(counts, "word", ["word", "n", "back"])
    tails = numbered_prefixes(counts, "back", ["word"]).select("word", F.col("nodes").alias("tails"))
    vocabulary = keep(ahead.withColumnRenamed("nodes", "heads").join(tails, "word"), "vocabulary")
    pairs = near_words(vocabulary)
    sizes = vocabulary.select(F.col("place").alias("near"), F.col("n").alias("near_n"))
    best = F.max(F.struct("near_n", (-F.col("near")).alias("first")))
    near = keep(pairs.join(sizes, "near").groupBy("place").agg(F.count("*").alias("n_near"), best.alias("best"))
                .join(vocabulary.select("place", "n"), "place")
                .select("place", "n_near", F.when(F.col("best.near_n") >= ratio * F.col("n"), -F.col("best.first")).alias("form")), "near-words")
    roots = last_forms(near.where("form is not null"))
    names = vocabulary.select("place", "word", "n")
    forms = names.select(F.col("place").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    ends = names.select(F.col("place").alias("root"), F.col("word").alias("root_word"))
    return (names.join(near, "place", "left").join(forms, "form", "left").join(roots, "place", "left").join(ends, "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
