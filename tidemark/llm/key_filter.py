"""A filter of fixed size for the question whether a key may be in a set.

Its answer "no" is always right, so it can spare most rows a shuffle before
an exact join or count.  Its size doesn't depend on the data and bounds what
is collected and broadcast; larger sets only let more rows through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27   # 16 MB


def build_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """One bit for each key (long), in an array of ``bits`` / 64 words at most."""
    slot = F.shiftrightunsigned(column, 7).bitwiseAND(F.lit(bits - 1))
    bit = F.element_at(F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)]),
                       slot.bitwiseAND(F.lit(63)).cast("int") + 1)
    rows = keys.where(F.col(column).isNotNull()).groupBy(F.shiftrightunsigned(slot, 6).alias("word")).agg(
        F.bit_or(bit).alias("mask")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[rows["word"].to_numpy()] = rows["mask"].to_numpy().astype(np.int64).view(np.uint64)
    return words


def may_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys >> np.uint64(7)) & np.uint64(len(words) * 64 - 1)
    return (words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def sift(df: DataFrame, key: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` is certainly not in ``listed``, and the
    others, which an exact join has to settle.  The first ones need no shuffle."""
    hashed = F.xxhash64(key)
    shared = df.sparkSession.sparkContext.broadcast(build_filter(listed.select(hashed.alias("hash")), "hash"))

    @F.pandas_udf("boolean")
    def maybe_listed(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_contain(shared.value, hashes.to_numpy().view(np.uint64)))

    return df.where(~maybe_listed(hashed)), df.where(maybe_listed(hashed))
