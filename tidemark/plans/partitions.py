"""Changing stored rows where no file can be updated: whole partitions are
rewritten, but only those that hold a row to change."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import qcol
from tidemark.plans.merge import FINISHED, QUARANTINE, finish_merges, rewrite_partitions
from tidemark.sources import files
from tidemark.sources.layout import require_layout
from tidemark.sources.scratch import new_dir
from tidemark.sources.tables import DEFAULT_CODEC, read_partitions, read_replica, replica_schema
from tidemark.spec import DEFAULT_SPEC, Scd2Spec


def replace_partitions(spark: SparkSession, replica: str, rows: DataFrame, partitions: Sequence[tuple], fmt: str = "parquet",
                       codec: str = DEFAULT_CODEC, spec: Scd2Spec = DEFAULT_SPEC) -> None:
    """Replace the ``(to_month, from_month)`` partitions named in
    ``partitions`` with ``rows``, which may be derived from the replica; a
    named partition that receives no row is gone afterwards.  Other partitions keep their files."""
    finish_merges(spark, replica, spec)
    rewrite_partitions(spark, replica, rows, partitions, "replace", fmt, codec, spec)


def _change(spark, replica, fmt, codec, spec, kind: str, hits: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rewrite the partitions of the rows in ``hits``; returns the number of these rows for each key."""
    path = new_dir(spark, kind)
    hits.groupBy(*spec.keys, *spec.partition_columns).agg(F.count("*").alias("rows")).write.parquet(path)
    found = spark.read.parquet(path)
    partitions = [tuple(r) for r in found.select(*spec.partition_columns).distinct().collect()]     # bounded by the calendar
    if partitions:
        dirs = [files.partition_path(replica, list(zip(spec.partition_columns, p))) for p in partitions]
        rows = read_partitions(spark, replica, fmt, replica_schema(spark, replica, fmt, spec=spec), dirs)
        rewrite_partitions(spark, replica, change(rows), partitions, kind, fmt, codec, spec)
    return found.groupBy(*spec.keys).agg(F.sum("rows").alias("rows"))


def purge(spark: SparkSession, replica: str, keys: DataFrame, fmt: str = "parquet", codec: str = DEFAULT_CODEC,
          spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Erase every version of the entities in ``keys`` and return how many rows
    each of them had.

    Partitions without such rows keep their files.  What merges have kept with the replica
    is purged too: rejected rows of these entities, and all data for undoing
    merges, so none from before can be undone.  Quarantines written to a location of
    the caller's own are the caller's to purge.  Repeated, null and unknown keys change nothing.
    """
    finish_merges(spark, replica, spec)
    require_layout(spark, replica, spec)
    gone = keys.select(*[qcol(k) for k in spec.keys]).dropna().distinct()
    path = new_dir(spark, "purged-keys")
    gone.write.parquet(path)
    gone = spark.read.parquet(path)
    hits = read_replica(spark, replica, fmt, spec).select(*spec.keys, *spec.partition_columns).join(gone, list(spec.keys), "left_semi")
    report = _change(spark, replica, fmt, codec, spec, "purge", hits, lambda rows: rows.join(gone, list(spec.keys), "left_anti").select(rows.columns))
    for old in files.glob(spark, f"{replica}/{FINISHED}/*/undo"):
        files.delete(spark, old)
    for rejected in files.glob(spark, f"{replica}/{FINISHED}/*/{QUARANTINE}-*"):
        rows = spark.read.parquet(rejected)
        if not rows.join(gone, list(spec.keys), "left_semi").isEmpty():
            rows.join(gone, list(spec.keys), "left_anti").select(rows.columns).write.parquet(f"{rejected}.purged")
            files.delete(spark, rejected)
            files.rename(spark, f"{rejected}.purged", rejected)
    return report


def correct_versions(spark: SparkSession, replica: str, source: DataFrame, columns: Sequence[str], fmt: str = "parquet",
                     codec: str = DEFAULT_CODEC, spec: Scd2Spec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """Give every stored version, open or closed, the values that ``source`` has
    for its entity in ``columns``, nulls included; no version is added, closed or moved.

    Returns the number of versions changed for each entity, and the entities that
    the source gives different values for: these stay as they are.  Values are compared
    exactly, with null equal to null.  Partitions in which nothing changes keep their files.
    """
    finish_merges(spark, replica, spec)
    require_layout(spark, replica, spec)
    keys, new = list(spec.keys), "_corrected"
    known = source.select(*[qcol(k) for k in keys], F.struct(*[qcol(c) for c in columns]).alias(new)).distinct()
    counted = known.groupBy(*keys).agg(F.count("*").alias("_values"), F.first(new).alias(new))
    fixes = counted.where("_values = 1").drop("_values")
    joined = lambda rows: rows.join(fixes, keys, "left")
    differs = F.col(new).isNotNull() & ~F.col(new).eqNullSafe(F.struct(*[qcol(c) for c in columns]))
    hits = joined(read_replica(spark, replica, fmt, spec)).where(differs).select(*keys, *spec.partition_columns)

    def corrected(rows: DataFrame) -> DataFrame:
        return joined(rows).select(*[F.when(F.col(new).isNotNull(), F.col(new)[c]).otherwise(qcol(c)).alias(c) if c in columns else qcol(c)
                                     for c in rows.columns])

    return _change(spark, replica, fmt, codec, spec, "correct", hits, corrected), counted.where("_values > 1").select(*keys)
