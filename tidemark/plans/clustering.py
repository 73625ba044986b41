"""Laying a replica out by entity, so that one entity's history is found in few files.

Within a partition every file then holds a range of keys of its own, and all
rows of a key lie in one file.  Readers that look for a key skip the other
files by their statistics, and a merge that closes few versions reads few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import qcol
from tidemark.plans.merge import MergeReport, finish_merges, rewrite_partitions
from tidemark.sources.layout import require_layout
from tidemark.sources.scratch import new_dir
from tidemark.sources.tables import DEFAULT_CODEC, read_replica, read_table
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

FILE_ROWS = 50_000


def _kept(df: DataFrame, label: str) -> DataFrame:
    path = new_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_of_each_key(rows: DataFrame, file_rows: int = FILE_ROWS, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """The month columns, the key and ``file``, the number of its file within the partition.

    Keys are laid end to end, and each goes where its first row falls: a file
    begins every ``file_rows / 2`` rows.  If a large last key takes a file over ``file_rows``, it gets
    the next number, which no other key can have.  So a file holds more than
    ``file_rows`` only for a single key, and a partition of n rows has at most ``1 + 2 n / file_rows`` files.

    Positions are summed up within blocks of a sorted copy of the counts and
    then across blocks, so that a large partition is never in one task.
    """
    if file_rows < 2:
        raise ValueError("a file must take at least two rows")
    months, keys, half = list(spec.partition_columns), list(spec.keys), file_rows // 2
    counts = rows.groupBy(*months, *keys).agg(F.count("*").alias("n"))
    # Kept, as sampled ranges may come out differently if a task is repeated.
    blocks = _kept(counts.repartitionByRange(*months, *keys).withColumn("block", F.spark_partition_id()), "key-counts")
    totals = blocks.groupBy(*months, "block").agg(F.sum("n").alias("in_block"))
    before = Window.partitionBy(*months).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(c).alias(f"_{c}") for c in (*months, "block")], F.coalesce(F.sum("in_block").over(before), F.lit(0)).alias("offset"))
    same = F.lit(True)
    for c in (*months, "block"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = Window.partitionBy(*months, "block").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.join(totals, same).select(*months, *keys, "n", (F.col("offset") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("at"))
    file = Window.partitionBy(*months, "file")
    placed = placed.withColumn("file", F.floor(F.col("at") / half)).withColumns({
        "rows": F.sum("n").over(file), "first": F.min("at").over(file), "last": F.max("at").over(file)})
    alone = (F.col("rows") > file_rows) & (F.col("at") == F.col("last")) & (F.col("at") > F.col("first"))
    return placed.select(*months, *keys, (F.col("file") + alone.cast("long")).alias("file"))


def cluster_by_key(spark: SparkSession, replica: str, fmt: str = "parquet", codec: str = DEFAULT_CODEC, file_rows: int = FILE_ROWS,
                   spec: Scd2Spec = DEFAULT_SPEC) -> MergeReport | None:
    """Rewrite a replica so that the files of a partition hold separate key ranges.

    Rows and their partitions stay the same.  The old files are readable until
    all new ones are written; the partitions are then swapped, and the next merge completes a
    swap that has stopped.  Later merges append files of their own, so repeat this from time to time.
    """
    finish_merges(spark, replica, spec)
    require_layout(spark, replica, spec)
    rows, months = read_replica(spark, replica, fmt, spec), list(spec.partition_columns)
    files = _kept(file_of_each_key(rows, file_rows, spec), "key-files")
    partitions = [tuple(r) for r in files.select(*months).distinct().collect()]      # bounded by the calendar
    if not partitions:
        return None
    # As many tasks as the largest partition has files: no task then gets two files of one partition.
    most = files.agg(F.max("file")).first()[0] + 1
    tasks = max(most, int(spark.conf.get("spark.sql.shuffle.partitions")))
    same = F.lit(True)
    for c in (*months, *spec.keys):
        same = same & qcol(c).eqNullSafe(F.col(f"_{c}"))
    named = files.select(*[qcol(c).alias(f"_{c}") for c in (*months, *spec.keys)], F.col("file").alias("_file"))
    # Partitions of few files start at different tasks.
    task = F.pmod(F.col("_file") + F.pmod(F.xxhash64(*months), F.lit(tasks)), F.lit(tasks)).cast("int")
    ordered = rows.join(named, same).repartitionById(tasks, task).sortWithinPartitions(*months, *spec.keys).select(*[qcol(c) for c in rows.columns])
    return rewrite_partitions(spark, replica, ordered, partitions, "cluster", fmt, codec, spec, arranged=True)


def key_ranges(spark: SparkSession, replica: str, fmt: str = "parquet", spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """For each partition its rows, different keys, smallest and greatest key, the files
    that hold rows, and how many of these have a key range that overlaps another file's.
    For replicas with one key column."""
    (key,), months = spec.keys, list(spec.partition_columns)
    rows = read_table(spark, replica, fmt).select(*months, qcol(key).alias("key"), F.col("_metadata.file_path").alias("file"))
    files = rows.groupBy(*months, "file").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    order = Window.partitionBy(*months).orderBy("low", "high", "file")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min("low").over(order.rowsBetween(1, Window.unboundedFollowing))
    files = files.withColumn("overlaps", F.coalesce(F.col("low") <= reached, F.lit(False)) | F.coalesce(F.col("high") >= following, F.lit(False)))
    report = files.groupBy(*months).agg(F.sum("n").alias("rows"), F.min("low").alias(f"min_{key}"), F.max("high").alias(f"max_{key}"),
                                        F.count("*").alias("files"), F.count_if("overlaps").alias("overlapping_files"))
    different = rows.groupBy(*months).agg(F.count_distinct("key").alias(f"{key}s"))
    return report.join(different, months).select(*months, "rows", f"{key}s", f"min_{key}", f"max_{key}", "files", "overlapping_files")
