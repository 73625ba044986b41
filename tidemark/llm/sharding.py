"""Uniform shuffle of a table into shards of exact sizes.

How many rows of each block of the input go to each piece of the output is
drawn first, from the multivariate hypergeometric distribution that a
uniform shuffle of all rows follows.  Then the rows are permuted within
their blocks, which settles who goes where, exchanged, and permuted again
within their pieces.  Every order of the rows is equally likely, every shard
has its exact size, and no task ever holds more than a block or a piece.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import table

BLOCK_ROWS = 20_000          # rows a block or piece should hold
MOST_BLOCKS = 2_048          # bound on blocks and on pieces, and so on the counts kept on the driver
LEAST_BLOCKS = 192


def piece_sizes(rows: int, shards: int, pieces: int) -> np.ndarray:
    """Sizes of ``pieces`` pieces for each shard, shard by shard.  Shards
    differ by at most one row, and so do the pieces of a shard."""
    def split(total: np.ndarray, parts: int) -> np.ndarray:
        return total[..., None] // parts + (np.arange(parts) < total[..., None] % parts)
    return split(split(np.array(rows), shards), pieces).ravel()


def drawn_good(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken at random from ``good`` and ``bad`` ones are good.

    numpy draws this for less than 1e9 rows on each side.  From more rows, each is first taken
    with the same chance, then the surplus is put back, or what is missing is
    taken from the rest: again such a draw, of about the square root as many rows.
    """
    if max(good, bad) < 10**9:
        return int(rng.hypergeometric(good, bad, draws))
    if draws <= 50:
        found = 0
        for i in range(draws):
            found += rng.integers(good + bad - i) < good - found
        return int(found)
    chance = draws / (good + bad)
    x, y = int(rng.binomial(good, chance)), int(rng.binomial(bad, chance))
    if x + y > draws:
        return x - drawn_good(rng, x, y, x + y - draws)
    return x + drawn_good(rng, good - x, bad - y, draws - x - y)


def draw_counts(blocks: np.ndarray, pieces: np.ndarray, seed: int) -> np.ndarray:
    """How many rows of each block go to each piece; rows sum to ``blocks``, columns to ``pieces``."""
    rng, left = np.random.default_rng(seed), pieces.astype(np.int64).copy()
    counts = np.zeros((len(blocks), len(pieces)), np.int64)
    for i, rows in enumerate(blocks):
        left_rows = int(left.sum())
        for j in np.flatnonzero(left):   # one hypergeometric draw for each piece that still has room
            if rows == 0:
                break
            left_rows -= left[j]
            n = drawn_good(rng, int(left[j]), left_rows, int(rows)) if left_rows else rows
            counts[i, j], rows = n, rows - n
        left -= counts[i]
    return counts


def shuffle_into_shards(df: DataFrame, shards: int, key: str = "doc_id", seed: int = 7) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in its shard, without gaps from 0).

    Shard sizes differ by at most one row.  The result depends only on
    ``seed`` and the keys, not on how the input is split or on tasks that run
    again, as long as keys are distinct.  Rows that share a key, null
    included, lie in one block and are told apart by their other columns.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    taken = {c.lower() for c in df.columns}
    block, rank, piece = (_free_name(n, taken) for n in ("block", "rank", "piece"))
    rows = df.count()
    groups = int(np.clip(rows // BLOCK_ROWS, LEAST_BLOCKS, MOST_BLOCKS))
    named = df.withColumn(block, F.pmod(F.xxhash64(F.lit(seed), key), F.lit(groups)).cast("int"))
    sizes = np.zeros(groups, np.int64)
    for b, n in named.groupBy(block).count().collect():
        sizes[b] = n
    per_shard = max(1, groups // shards)
    pieces = piece_sizes(rows, shards, per_shard)
    ends = np.cumsum(draw_counts(sizes, pieces, seed).ravel())
    before, count = np.cumsum(sizes) - sizes, len(pieces)

    @F.pandas_udf("int")
    def drawn_piece(in_block: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, before[in_block] + at - 1, side="right") % count)

    plain = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    order = lambda n: [F.xxhash64(F.lit(seed + n), key), F.xxhash64(*plain)]
    ranked = named.withColumn(rank, F.row_number().over(Window.partitionBy(block).orderBy(*order(1))))
    placed = ranked.withColumn(piece, drawn_piece(block, rank)).drop(block, rank)
    at = F.row_number().over(Window.partitionBy(piece).orderBy(*order(2)))
    start = (np.cumsum(pieces.reshape(shards, per_shard), axis=1) - pieces.reshape(shards, per_shard)).ravel()
    starts = F.array(*[F.lit(int(x)) for x in start]) if count else F.array(F.lit(0))
    return placed.withColumn("slot", at - 1 + F.get(starts, F.col(piece))).withColumn(
        "shard", F.floor(F.col(piece) / per_shard).cast("int")).select(
        *df.columns, "shard", F.col("slot").cast("long").alias("slot"))


def _free_name(name: str, taken: set[str]) -> str:
    while name in taken:
        name += "_"
    return name


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents of a folder into 24 shards of equal row counts
    and report for each its place, its size (bytes of text and an 8-byte
    header) and the CRC-32 of its text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
