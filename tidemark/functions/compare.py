"""Null-safe comparison of business columns between two versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def same(a: Column, b: Column) -> Column:
    """Equal with null equal to null; structs and arrays compare field by
    field, strings byte for byte."""
    return a.eqNullSafe(b)


def differs(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """True when any pair differs (null-safe)."""
    out = F.lit(False)
    for a, b in pairs:
        out = out | ~same(a, b)
    return out


def changed_columns(names: Sequence[str], pairs: Sequence[tuple[Column, Column]]) -> Column:
    """Array of the names whose pair differs, in the given order."""
    flagged = [F.when(~same(a, b), F.lit(n)) for n, (a, b) in zip(names, pairs)]
    if not flagged:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())
