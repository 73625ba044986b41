"""Finding documents that contain passages of benchmarks, also with words replaced.

Spaced seeds find the places to look at: a mask picks some words out of a
stretch and ignores the rest, so a replaced word at an ignored place doesn't
matter.  The hashes of the picked words of all benchmark items and all
documents are joined.  Around each common hash the words are then compared
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import Hasher, as_binary, byte_class, mixed, slices, words
from tidemark.llm.key_filter import build_filter, may_contain
from tidemark.llm.tables import keep, table

OVERLAP = 13          # words of a passage that make a document contaminated
LEAST_EQUAL = 11      # of these, so many must be equal in place (0.8 of them, rounded up)
# Words that each seed looks at, counted from the first.  Of any 13 words with
# up to two replaced, at least one seed at one place meets none of the replaced ones.
MASKS = ((0, 1, 3, 4, 5, 6), (0, 1, 2, 4, 7, 8))
LEAST_ITEM = 5        # words of the shortest item that is looked for; fewer are too often a common phrase
SHORT_MASK = tuple(range(LEAST_ITEM))     # for items too short for the first mask, which must occur unchanged
# A word is a run of letters, digits and bytes of other scripts; A to Z count as a to z.
IN_WORD = byte_class((48, 57), (65, 90), (97, 122), (128, 255))
LOWER = np.arange(256, dtype=np.uint8) + 32 * byte_class((65, 90)).astype(np.uint8)
AROUND = OVERLAP - 1


def seeds(docs: DataFrame, id_col: str, text_col: str, only: np.ndarray | None = None) -> DataFrame:
    """Seed hashes of all texts: ``id``, ``seed``, and ``near``, the hashes of
    the words around (0 where the text has none).  ``only`` is a filter of
    the seeds that matter; without it, only short texts get seeds of :data:`SHORT_MASK`."""
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(only) if only is not None else None

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                data = LOWER[data]
                found = words(data, offsets, IN_WORD)
                hashes = Hasher(data)(found.start, found.end)
                n = len(hashes)
                # Texts are set apart by empty words, so that a seed or its surroundings never reach into the next text.
                place = np.arange(n) + found.text * (OVERLAP + AROUND) + AROUND
                line = np.zeros(n + (len(offsets) + 1) * (OVERLAP + AROUND) + AROUND, np.uint64)
                line[place] = hashes | np.uint64(1)
                short = np.bincount(found.text, minlength=len(offsets) - 1)[found.text] <= max(MASKS[0])
                for m, mask in enumerate((*MASKS, SHORT_MASK)):
                    seed = np.full(n, m, np.uint64)
                    whole = short.copy() if m == len(MASKS) and not shared else np.ones(n, bool)
                    for at in mask:
                        word = line[place + at]
                        whole &= word != 0
                        seed = seed * np.uint64(0xD6E8FEB86659FD93) + word
                    seed = mixed(seed)
                    hit = np.flatnonzero(whole & (may_contain(shared.value, seed) if shared else True))
                    for part in np.array_split(hit, len(hit) // 50_000 + 1):
                        near = line[place[part][:, None] + np.arange(-AROUND, OVERLAP + AROUND)[None, :]]
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(first + found.text[part])), pa.array(seed[part].view(np.int64)),
                            as_binary(near)], ["id", "seed", "near"])

    return docs.select(id_col, text_col).mapInArrow(find, f"id {kind}, seed long, near binary")


def overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage:
    ``id_col``, ``item_id_col`` and ``equal_words``, the most words found equal in place
    among any :data:`OVERLAP` in a row.

    A pair is reported from :data:`LEAST_EQUAL` equal words on.  Items of fewer
    words, down to :data:`LEAST_ITEM`, are reported if all their words occur in a row.
    Null texts and still shorter items match nothing; an item without id is reported with a null.
    """
    wanted = seeds(items, item_id_col, item_text_col).groupBy("seed", "near").agg(F.collect_set("id").alias("items"),
                                                                                  F.max(F.col("id").isNull()).alias("nameless"))
    only = build_filter(wanted, "seed")
    hits = seeds(docs, id_col, text_col, only).withColumnRenamed("near", "text_near")

    @F.pandas_udf("int")
    def equal_words(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint64).reshape(-1, 2 * AROUND + OVERLAP) for s in (a, b))
        same = np.cumsum(np.pad((x == y) & (x != 0), ((0, 0), (1, 0))), 1)
        most = (same[:, OVERLAP:] - same[:, :-OVERLAP]).max(1)
        return pd.Series(np.where(most >= np.minimum((y != 0).sum(1), LEAST_EQUAL), most, 0))

    found = hits.join(wanted, "seed").select("id", "items", "nameless", equal_words("text_near", "near").alias("equal_words"))
    found = found.where("equal_words > 0")
    ids = F.when(F.col("nameless"), F.concat("items", F.array(F.lit(None)))).otherwise(F.col("items"))
    pairs = found.select("id", F.explode(ids).alias("item"), "equal_words").groupBy("id", "item").agg(
        F.max("equal_words").alias("equal_words"))
    return pairs.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "equal_words")


def without_benchmarks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that share no passage with any item.  Rows without id stay."""
    found = overlaps(docs.where(F.col(id_col).isNotNull()), items, id_col, text_col).select(id_col).distinct()
    # Kept first: Spark then knows that few documents go, and needn't move the texts.
    return docs.join(keep(found, "contaminated"), id_col, "left_anti").select(docs.columns)


def find_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder that contain benchmark passages, with the items."""
    return overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
