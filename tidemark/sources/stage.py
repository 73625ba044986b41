"""Staging tables: rows written aside and read back, so that the files they
came from may be replaced.  A frame read from a replica goes stale once the
replica's files change (even a cached one), so anything derived from the
target that a later write needs is staged first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources import files
from tidemark.sources.scratch import new_dir
from tidemark.sources.tables import DEFAULT_CODEC, read_table, write_table
from tidemark.spec import DEFAULT_SPEC, Scd2Spec


class Stage:
    """A staged copy of a DataFrame at a unique path.

    Use as a context manager to remove the stage when the block succeeds;
    after a failure the stage is kept for inspection or restart.
    """

    def __init__(self, spark: SparkSession, df: DataFrame, path: str | None = None, fmt: str = "parquet",
                 codec: str = DEFAULT_CODEC, partition_cols: list[str] | None = None):
        self.spark = spark
        self.schema: StructType = df.schema
        self.path = path or new_dir(spark, "stage")
        self.fmt = fmt
        self.partition_cols = partition_cols
        if files.exists(spark, self.path):
            raise FileExistsError(f"stage path {self.path} already exists")
        write_table(df, self.path, fmt, "errorifexists", codec, partition_cols, dynamic=False)

    def read(self) -> DataFrame:
        """The staged rows, read with the schema they were written with."""
        return read_table(self.spark, self.path, self.fmt, self.schema)

    def remove(self) -> None:
        files.delete(self.spark, self.path)

    def __enter__(self) -> "Stage":
        return self

    def __exit__(self, exc_type, exc, tb) -> None:
        if exc_type is None:
            self.remove()


def stage_replica_rows(spark: SparkSession, df: DataFrame, fmt: str = "parquet", spec: Scd2Spec = DEFAULT_SPEC,
                       path: str | None = None) -> Stage:
    """Stage rows in the replica layout."""
    return Stage(spark, df, path=path, fmt=fmt, partition_cols=spec.partition_columns)
