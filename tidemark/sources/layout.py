"""Partition layout of a replica directory.

Spark refuses to read a directory whose partitions nest their columns in
different orders, and a merge that assumes one order silently misses the
rows of the other, so the layout is checked before any merge writes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemark.sources import files
from tidemark.spec import DEFAULT_SPEC, Scd2Spec


class LayoutError(ValueError):
    """The replica is not laid out as ``to_month/from_month``."""


def detect_layout(spark: SparkSession, path: str, depth: int = 2) -> str:
    """Partition column names in nesting order joined by ``/``, ``mixed``
    when directories disagree, or an empty string for an unpartitioned or
    empty directory.

    The directory of every data file is reduced, in Spark, to its chain of
    column names (at most ``depth`` levels); only the distinct chains -- one
    per layout -- reach the driver."""
    if not files.exists(spark, path):
        return ""
    root = files.qualify(spark, path)
    inv = files.inventory(spark, path)
    rel = F.split(F.substring(F.col("path"), len(root) + 2, 1 << 30), "/")
    dirs = F.slice(rel, 1, F.size(rel) - 1)
    keys = F.transform(F.filter(dirs, lambda d: d.contains("=")), lambda d: F.split(d, "=", 2)[0])
    chains = [r[0] for r in inv.select(F.array_join(F.slice(keys, 1, depth), "/").alias("c")).distinct().collect()]
    if not chains:
        return ""
    if len(chains) > 1:
        return "mixed"
    return chains[0]


def has_layout(spark: SparkSession, path: str, columns: list[str]) -> bool:
    """True when every visible entry at each level below ``path`` is a
    ``column=value`` directory of the expected column, checked by counting
    glob matches per level (no per-entry listing)."""
    root = path.rstrip("/")
    prefix = root
    for c in columns:
        everything = files.glob_count(spark, prefix + "/*")
        hidden = files.glob_count(spark, prefix + "/[_.]*")
        expected = files.glob_count(spark, prefix + f"/{c}=*")
        if expected == 0 or expected != everything - hidden:
            return False
        prefix = prefix + f"/{c}=*"
    return True


def layout_report(spark: SparkSession, path: str, spec: Scd2Spec = DEFAULT_SPEC) -> tuple[str, bool]:
    if has_layout(spark, path, spec.partition_columns):
        return spec.layout, True
    layout = detect_layout(spark, path, depth=len(spec.partition_columns))
    return layout, layout == spec.layout


def require_layout(spark: SparkSession, path: str, spec: Scd2Spec = DEFAULT_SPEC) -> None:
    """Raise :class:`LayoutError` unless the replica has the expected layout
    (an empty or absent directory is accepted)."""
    root = path.rstrip("/")
    if files.glob_count(spark, root + "/*") == files.glob_count(spark, root + "/[_.]*"):
        return
    layout, ok = layout_report(spark, path, spec)
    if not ok:
        raise LayoutError(f"replica {path} is laid out as {layout!r}, expected {spec.layout!r}")
