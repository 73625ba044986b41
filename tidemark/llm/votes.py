"""Bit votes of hashed terms, the core of SimHash, in plain Spark columns.

Each term votes on the 64 bits of its hash.  Adding up 64 separate counters
for every term would be slow, so four counters of 16 bits share one long and
16 sums hold them all.  Rows are summed by document and by chunk of
positions, which keeps every counter below its limit and splits very long
documents over tasks; the chunks are then summed in counters of 32 bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_VOTES = 32767          # most weight a 16-bit counter may gather without touching the sign bit
LANES = 0x0001000100010001   # the lowest bit of each 16-bit counter
WIDE = 0x0000FFFF0000FFFF    # every second 16-bit counter, with room to grow to 32 bits


def majority_bits(terms: DataFrame, keys: list[str], pos: str, term_hash: str, weight: str | None = None,
                  max_weight: int = 1) -> DataFrame:
    """One row for each combination of ``keys`` with ``fingerprint`` (long).

    A bit is set if the terms with that bit hold more than half the total
    weight.  Rows with a null hash cast no vote; keys without votes get 0.
    ``weight`` names a whole-number column of 0 to ``max_weight``; without it
    each term counts once.  Each combination of keys must have a position only
    once: terms of many equal rows would overflow the counters of a chunk.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    h = F.col(term_hash)
    chunk = F.floor(F.coalesce(F.col(pos), F.lit(0)) / F.lit(CHUNK_VOTES // max_weight)).alias("vote_chunk")
    cast = terms.where(h.isNotNull() | (F.coalesce(F.col(pos), F.lit(0)) == 0))
    packed = cast.groupBy(*keys, chunk).agg(
        F.sum(F.when(h.isNotNull(), w)).alias("votes"),
        *[F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(LANES)) * w).alias(f"s{k}") for k in range(16)])
    wide = packed.groupBy(*keys).agg(
        F.sum("votes").alias("votes"),
        *[F.sum(F.shiftrightunsigned(F.col(f"s{k}"), 16 * odd).bitwiseAND(F.lit(WIDE))).alias(f"t{k + 16 * odd}")
          for odd in (0, 1) for k in range(16)])
    bits = []
    for bit in range(64):
        lane, k = divmod(bit, 16)
        count = F.shiftrightunsigned(F.col(f"t{k + 16 * (lane % 2)}"), 32 * (lane // 2)).bitwiseAND(F.lit(0xFFFFFFFF))
        value = 1 << bit if bit < 63 else -(1 << 63)
        bits.append(F.when(count * 2 > F.col("votes"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return wide.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def hex_digits(fingerprint: Column) -> Column:
    """A 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))
