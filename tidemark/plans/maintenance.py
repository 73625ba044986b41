"""Replica maintenance: compaction of partitions that accumulated small files."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidemark.sources import files
from tidemark.sources.tables import DEFAULT_CODEC, write_replica
from tidemark.spec import DEFAULT_SPEC, Scd2Spec


def partitions_to_compact(spark: SparkSession, replica: str, min_files: int = 2) -> list[str]:
    counts = Counter(f.relative_dir for f in files.data_files(spark, replica))
    return sorted(d for d, n in counts.items() if d and n >= min_files)


def compact(spark: SparkSession, replica: str, fmt: str = "parquet", schema: StructType | None = None,
            codec: str = DEFAULT_CODEC, min_files: int = 2, spec: Scd2Spec = DEFAULT_SPEC) -> list[str]:
    """Rewrite every partition holding at least ``min_files`` data files.

    Only those partitions are read (by directory) and dynamically
    overwritten; rows never change partition, and partitions with a single
    file keep it.  Rows are clustered by partition before the write, so
    adaptive execution sizes the new files and splits a hot partition over a
    few tasks instead of one.  Returns the rewritten partition directories.
    """
    dirs = partitions_to_compact(spark, replica, min_files)
    if not dirs:
        return []
    reader = spark.read.format(fmt).option("basePath", replica)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load([f"{replica}/{d}" for d in dirs])
    write_replica(df, replica, fmt, "overwrite", codec, spec, dynamic=True)
    return dirs
