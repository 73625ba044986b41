"""Reading and writing replicas.

A replica is a directory of Parquet or ORC files partitioned by
``eff_to_month`` then ``eff_from_month``.  Writes always set their mode and
codec explicitly and cluster rows by the partition columns first (the
``rebalance`` hint: one shuffle that lets adaptive execution split a hot
month across several tasks and merge small ones), so each partition gets a
few well-sized files instead of one file per task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from tidemark.sources import files

from tidemark.functions import qcol
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

FORMATS = ("parquet", "orc")
CODECS = ("snappy", "zstd", "lz4", "none", "uncompressed")
DEFAULT_CODEC = "snappy"
OPEN_FILES = 32              # that a task writes at once; rewriting a replica's files takes one for each file read
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
TASKS_PER_CORE = 3
READ_TASKS_SETTING = "spark.sql.files.minPartitionNum"
STATE_DIR = "_tidemark"      # what the library keeps with a replica; table reads skip it


def check_format(fmt: str) -> str:
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported replica format {fmt!r}; use one of {FORMATS}")
    return fmt


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Read a table by path.  With ``schema`` the columns come back in that
    order and with those types (partition columns included), and an empty
    directory still reads as an empty table."""
    reader = spark.read.format(check_format(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[qcol(f.name) for f in schema.fields])
    return df


def cluster_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df


@contextmanager
def _writing(spark: SparkSession) -> Iterator[None]:
    """Session settings for a write, where the session has none of its own.

    A task may write to several partitions at once.  Otherwise Spark sorts all rows by partition
    first, and spills them where they don't fit in memory.  Tasks with more partitions still sort the rest.
    And stored files are dealt to several tasks for each core: with one or two large ones, most cores wait for the last.
    """
    wanted = {OPEN_FILES_SETTING: OPEN_FILES, READ_TASKS_SETTING: TASKS_PER_CORE * spark.sparkContext.defaultParallelism}
    before = {name: spark.conf.get(name, None) for name in wanted}
    changed = [name for name in wanted if int(before[name] or 0) <= 0]
    for name in changed:
        spark.conf.set(name, wanted[name])
    try:
        yield
    finally:
        for name in changed:
            if before[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before[name])


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "append",
    codec: str = DEFAULT_CODEC,
    partition_cols: Sequence[str] | None = None,
    dynamic: bool = False,
    cluster: bool = True,
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` to ``path``.

    ``mode`` is ``append`` or ``overwrite``; with ``dynamic`` an overwrite
    replaces only the partitions present in ``df`` and leaves all others, which
    also makes it safe to overwrite partitions of the table being read.
    """
    cols = list(partition_cols or [])
    out = cluster_for_write(df, cols) if cluster else df
    w = out.write.format(check_format(fmt)).mode(mode).option("compression", codec)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        w = w.option("partitionOverwriteMode", "static")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    if cols:
        w = w.partitionBy(*cols)
    with _writing(df.sparkSession):
        w.save(path)


def write_replica(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append", codec: str = DEFAULT_CODEC,
                  spec: Scd2Spec = DEFAULT_SPEC, dynamic: bool = False, cluster: bool = True) -> None:
    """Write rows into the replica layout ``to_month/from_month``."""
    write_table(df, path, fmt, mode, codec, spec.partition_columns, dynamic=dynamic, cluster=cluster)


def stored_columns(spark: SparkSession, path: str, fmt: str, dirs: Sequence[str], spec: Scd2Spec = DEFAULT_SPEC) -> StructType:
    """Every column that any file in the given directories has, less the month
    columns.  The footers are read by a Spark job."""
    if not dirs:
        return StructType([])
    data = spark.read.format(check_format(fmt)).option("mergeSchema", "true").option("basePath", path).load(list(dirs)).schema
    return StructType([f for f in data.fields if f.name not in spec.month_columns])


def with_columns(schema: StructType, source: StructType, names: Sequence[str], spec: Scd2Spec = DEFAULT_SPEC) -> StructType:
    """``schema`` with the named fields of ``source`` that it lacks; month columns come last, as dates."""
    unknown = [n for n in names if n not in source.names and n not in schema.names]
    if unknown:
        raise ValueError(f"there are no columns {unknown} to add")
    fields = [f for f in schema.fields if f.name not in spec.month_columns]
    fields += [StructField(n, source[n].dataType) for n in names if n not in schema.names]
    return StructType(fields + [StructField(c, DateType()) for c in spec.month_columns])


def recorded_schema(spark: SparkSession, path: str) -> StructType | None:
    names = files.list_files(spark, f"{path.rstrip('/')}/{STATE_DIR}/schema")
    return StructType.fromJson(json.loads(files.read_text(spark, f"{path.rstrip('/')}/{STATE_DIR}/schema/{names[-1]}"))) if names else None


def record_schema(spark: SparkSession, path: str, schema: StructType, spec: Scd2Spec = DEFAULT_SPEC) -> None:
    """Keep the schema with the replica, if it has changed.  It is recorded before
    rows with new columns are written, so that it never lacks a column of theirs."""
    schema, root = with_columns(schema, schema, [], spec), f"{path.rstrip('/')}/{STATE_DIR}/schema"
    if recorded_schema(spark, path) != schema:
        files.write_text_atomically(spark, f"{root}/{len(files.list_files(spark, root)):06d}.json", schema.json())


def replica_schema(spark: SparkSession, path: str, fmt: str, spec: Scd2Spec = DEFAULT_SPEC) -> StructType:
    """Schema of a replica, both month columns last: the one recorded with it, or else every
    column that any of its files has."""
    root = path.rstrip("/")
    if not any("=" in d for d in files.list_dirs(spark, root)):
        raise FileNotFoundError(f"replica {path} holds no partition")
    return recorded_schema(spark, root) or with_columns(stored_columns(spark, root, fmt, [root], spec), StructType([]), [], spec)


def read_replica(spark: SparkSession, path: str, fmt: str, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """All rows of a replica with all of its columns."""
    return read_table(spark, path, fmt, replica_schema(spark, path, fmt, spec))


def open_partition_dirs(spark: SparkSession, path: str, months: Sequence, spec: Scd2Spec = DEFAULT_SPEC) -> list[str]:
    """Existing open partition directories for the given start months."""
    open_root = files.partition_path(path, [(spec.to_month, spec.open_end)])
    wanted = {f"{spec.from_month}={m}" for m in months}
    return [f"{open_root}/{d}" for d in files.list_dirs(spark, open_root) if d in wanted]


def read_partitions(spark: SparkSession, path: str, fmt: str, schema: StructType, dirs: Sequence[str]) -> DataFrame:
    """Read only the given partition directories of a table rooted at
    ``path``: only they are listed, and partition values still come from the
    directory names.  No directory gives an empty frame with the schema."""
    if not dirs:
        return spark.createDataFrame([], schema)
    df = spark.read.format(check_format(fmt)).schema(schema).option("basePath", path).load(list(dirs))
    return df.select(*[qcol(f.name) for f in schema.fields])
