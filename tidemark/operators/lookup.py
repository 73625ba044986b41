"""Keeping or dropping the rows whose key is in a list, without moving the others.

A join of two large tables shuffles both, also the rows that match nothing.
Here the wide rows stay where they are: a short list of keys goes to every task, and
of a long one only a bitmap of bounded size, which settles most rows; only
those that may match are shuffled for an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import qcol

FEW_KEYS = 1_000_000      # less than 100 MB in a task's memory
BITS = 1 << 25            # of the bitmap, in words of 64

_WORD, _BITS, _MAYBE = "_tm_word", "_tm_bits", "_tm_maybe"


def short_list(keys: DataFrame, few: int = FEW_KEYS) -> DataFrame:
    """``keys``, marked for broadcasting unless there are too many."""
    return F.broadcast(keys) if keys.count() <= few else keys


def _sifted(rows: DataFrame, keys: DataFrame, on: Sequence[str], bits: int) -> DataFrame:
    """``rows`` with a mark on those whose key may be in ``keys``; the others' keys certainly aren't."""
    slot = F.xxhash64(*[qcol(c) for c in on]).bitwiseAND(F.lit(bits - 1))
    word, place = F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")
    bitmap = keys.groupBy(word.alias(_WORD)).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias(_BITS))
    marked = rows.withColumn(_WORD, word).join(F.broadcast(bitmap), _WORD, "left")
    return marked.withColumn(_MAYBE, F.coalesce(F.getbit(_BITS, place) == 1, F.lit(False)))


def _keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The columns ``on`` of ``keys``, in the types that they have in ``rows``: equal values of other types hash differently."""
    return keys.select(*[qcol(c).cast(f.dataType).alias(c) for c, f in zip(on, rows.select(*[qcol(c) for c in on]).schema)])


def rows_with(rows: DataFrame, keys: DataFrame, on: Sequence[str], few: int = FEW_KEYS, bits: int = BITS) -> DataFrame:
    """The rows whose columns ``on`` are equal to those of any row in ``keys``."""
    on, keys = list(on), _keys(rows, keys, on)
    if keys.count() <= few:
        return rows.join(F.broadcast(keys), on, "left_semi").select(*[qcol(c) for c in rows.columns])
    return _sifted(rows, keys, on, bits).where(_MAYBE).join(keys, on, "left_semi").select(*[qcol(c) for c in rows.columns])


def rows_without(rows: DataFrame, keys: DataFrame, on: Sequence[str], few: int = FEW_KEYS, bits: int = BITS) -> DataFrame:
    """The other rows, also those with a null in ``on``."""
    on, keys, columns = list(on), _keys(rows, keys, on), [qcol(c) for c in rows.columns]
    if keys.count() <= few:
        return rows.join(F.broadcast(keys), on, "left_anti").select(*columns)
    sifted = _sifted(rows, keys, on, bits)
    return sifted.where(~F.col(_MAYBE)).select(*columns).unionByName(sifted.where(_MAYBE).join(keys, on, "left_anti").select(*columns))
