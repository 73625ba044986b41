"""Loading a snapshot into a replica, and format or codec changes."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, DoubleType, StructField, StructType

from tidemark.functions import month_end, qcol
from tidemark.sources import files
from tidemark.sources.scratch import unique_child
from tidemark.sources.tables import DEFAULT_CODEC, check_format, read_table, record_schema, write_replica
from tidemark.spec import DEFAULT_SPEC, Scd2Spec


class SameLocationError(ValueError):
    """The destination is the source: a static overwrite would delete the
    files it is reading."""


def _refuse_same(spark: SparkSession, source: str, destination: str) -> None:
    src, dst = files.qualify(spark, source), files.qualify(spark, destination)
    if src == dst or dst.startswith(src + "/") or src.startswith(dst + "/"):
        raise SameLocationError(f"destination {destination} overlaps source {source}")


def initial_load(
    spark: SparkSession,
    source: str,
    destination: str,
    fmt: str = "parquet",
    codec: str = DEFAULT_CODEC,
    source_fmt: str = "parquet",
    spec: Scd2Spec = DEFAULT_SPEC,
) -> str:
    """Copy a snapshot, every row unchanged, into a replica partitioned
    ``to_month/from_month``, replacing whatever the destination held.

    Stored month values are kept as they are, even where they are not the
    month ends of their dates (see
    :func:`tidemark.operators.quality.month_column_mismatch`).
    """
    check_format(fmt)
    _refuse_same(spark, source, destination)
    snapshot = read_table(spark, source, source_fmt)
    write_replica(snapshot, destination, fmt, "overwrite", codec, spec)
    record_schema(spark, destination, snapshot.schema, spec)
    return destination


def write_compressed(df: DataFrame, destination: str, fmt: str = "parquet", codec: str = DEFAULT_CODEC,
                     spec: Scd2Spec = DEFAULT_SPEC) -> str:
    """Write rows as a new replica (the destination must not exist) with the
    chosen file format and codec."""
    write_replica(df, destination, check_format(fmt), "errorifexists", codec, spec)
    return destination


def convert_replica(spark: SparkSession, source: str, destination: str, source_fmt: str = "orc",
                    fmt: str = "parquet", codec: str = DEFAULT_CODEC, spec: Scd2Spec = DEFAULT_SPEC) -> str:
    """Rewrite a replica in another file format with the same layout; the
    source replica is only read."""
    _refuse_same(spark, source, destination)
    df = read_table(spark, source, source_fmt)
    write_replica(df, destination, check_format(fmt), "errorifexists", codec, spec)
    return destination


def migrate_layout(spark: SparkSession, source: str, destination: str, fmt: str = "parquet", codec: str = DEFAULT_CODEC,
                   spec: Scd2Spec = DEFAULT_SPEC) -> int:
    """Rewrite a replica that is nested in another order, or filed under wrong
    months, as a new one with the layout merges need; returns how many rows were refiled.

    Month columns are derived from the dates, where these aren't null; all other values stay.  The old
    replica is only read: use it until this function has returned, then
    :func:`put_in_place` if the new one is to take its name.
    """
    _refuse_same(spark, source, destination)
    rows = read_table(spark, source, fmt)
    filed = {spec.from_month: F.coalesce(month_end(qcol(spec.valid_from)), qcol(spec.from_month)),
             spec.to_month: F.coalesce(month_end(qcol(spec.valid_to)), qcol(spec.to_month))}
    refiled = rows.where(~(qcol(spec.from_month).eqNullSafe(filed[spec.from_month]) & qcol(spec.to_month).eqNullSafe(filed[spec.to_month]))).count()
    write_replica(rows.withColumns(filed), destination, check_format(fmt), "errorifexists", codec, spec)
    record_schema(spark, destination, rows.schema, spec)
    return refiled


def put_in_place(spark: SparkSession, new: str, replica: str) -> str:
    """Give a complete new replica the place of an old one; returns where the old one is now."""
    before = unique_child(replica.rstrip("/").rsplit("/", 1)[0], "replaced")
    files.rename(spark, replica, before)
    try:
        files.rename(spark, new, replica)
    except Exception:
        files.rename(spark, before, replica)
        raise
    return before


STUDY_SCHEMA = StructType(
    [
        StructField("format", StringType()),
        StructField("codec", StringType()),
        StructField("rows", LongType()),
        StructField("bytes", LongType()),
        StructField("files", LongType()),
        StructField("seconds", DoubleType()),
    ]
)


def format_codec_study(spark: SparkSession, df: DataFrame, root: str, formats=("parquet", "orc"),
                       codecs=("snappy", "zstd"), spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Write the same rows once per format and codec; report rows read back,
    bytes and number of data files, and the write's wall time."""
    out = []
    for fmt in formats:
        for codec in codecs:
            path = f"{root}/{fmt}-{codec}"
            t0 = time.perf_counter()
            write_replica(df, path, fmt, "errorifexists", codec, spec)
            seconds = time.perf_counter() - t0
            rows = read_table(spark, path, fmt).count()
            data = files.data_files(spark, path)
            out.append((fmt, codec, rows, sum(f.size for f in data), len(data), seconds))
    return spark.createDataFrame(out, STUDY_SCHEMA)
