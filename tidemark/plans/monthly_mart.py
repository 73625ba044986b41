"""The monthly figures of the data mart, kept up to date merge by merge.

A load changes the figures only through the entities it names.  Before it is
merged, :func:`prepare` works out the difference it will make, from the
history of these entities alone; :func:`follow` then applies it.  Every
refresh writes a new version of the small table (months times segments), so readers see the
figures before or after a load, never between.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import qcol
from tidemark.operators.increment import prepare_increment, valid_rows
from tidemark.operators.lookup import rows_with
from tidemark.operators.mart import monthly_open_counts
from tidemark.operators.merge import apply_increments
from tidemark.plans.merge import merge_statistics
from tidemark.plans.progress import ProgressLog
from tidemark.sources.scratch import unique_child
from tidemark.sources.tables import STATE_DIR, read_replica
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

FIGURE = ["month_end", "segment"]
FIGURES = "month_end date, segment string, open_ids bigint"
CHANGES = "load_id bigint, month_end date, segment string, open_ids_before bigint, open_ids_after bigint"


def _state(spark: SparkSession, path: str) -> ProgressLog:
    return ProgressLog(spark, f"{path.rstrip('/')}/{STATE_DIR}")


def _narrow(spark: SparkSession, replica: str, fmt: str, spec: Scd2Spec) -> DataFrame:
    return read_replica(spark, replica, fmt, spec).select(*[qcol(c) for c in (*spec.keys, "segment", spec.valid_from, spec.valid_to, *spec.month_columns)])


def _difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """How much each figure grows from one set of figures to another."""
    both = after.unionByName(before.withColumn("open_ids", -F.col("open_ids")))
    return both.groupBy(*FIGURE).agg(F.sum("open_ids").alias("open_ids")).where("open_ids != 0")


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """``month_end``, ``segment`` and ``open_ids``, as after the last refresh."""
    return spark.read.schema(FIGURES).parquet(_state(spark, path).info("followed")["figures"])


def figure_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every figure that a refresh has changed, before and after, with the load that was merged."""
    changed = [x["changes"] for x in _state(spark, path).all_info("followed") if x["changes"]]
    return spark.read.schema(CHANGES).parquet(*changed) if changed else spark.createDataFrame([], CHANGES)


def prepare(spark: SparkSession, path: str, replica: str, increment: DataFrame, load: int, merge_id: str, fmt: str = "parquet",
            spec: Scd2Spec = DEFAULT_SPEC) -> None:
    """Work out how merging ``increment`` will change the figures; the replica doesn't have it yet."""
    history = _narrow(spark, replica, fmt, spec)
    rows = prepare_increment(valid_rows(increment, spec), history.schema, spec).persist(StorageLevel.MEMORY_AND_DISK)
    # Both sets of figures need these versions; the replica is read for them once.
    before = rows_with(history, rows.select(*[qcol(k) for k in spec.keys]).distinct(), spec.keys).persist(StorageLevel.MEMORY_AND_DISK)
    made = unique_child(path, "difference")
    try:
        _difference(monthly_open_counts(before, spec=spec), monthly_open_counts(apply_increments(before, [rows], spec), spec=spec)).coalesce(1).write.parquet(made)
    finally:
        before.unpersist()
        rows.unpersist()
    _state(spark, path).record("prepared", merge=merge_id, load=load, difference=made)


def follow(spark: SparkSession, path: str, replica: str, fmt: str = "parquet", spec: Scd2Spec = DEFAULT_SPEC) -> None:
    """Bring the figures to the state of the replica.

    If just one merge has come since the last refresh, and it was prepared, its
    difference is applied.  A mart that doesn't exist yet or has missed merges is computed afresh.
    """
    state = _state(spark, path)
    merges = [r[0] for r in merge_statistics(spark, replica).orderBy("finished", ascending=False).select("merge_id").limit(2).collect()] + [None, None]
    done = state.done()
    at, ready = (state.info(step) if step in done else None for step in ("followed", "prepared"))
    if at and at["merge"] == merges[0]:
        return
    old = read_mart(spark, path) if at else spark.createDataFrame([], FIGURES)
    prepared = bool(at and ready) and ready["merge"] == merges[0] and at["merge"] == merges[1]
    if prepared:
        difference = spark.read.schema(FIGURES).parquet(ready["difference"])
    else:
        difference = _difference(old, monthly_open_counts(_narrow(spark, replica, fmt, spec), spec=spec))
    tagged = old.withColumn("was", F.col("open_ids")).unionByName(difference.withColumn("was", F.lit(0).cast("bigint")))
    both = tagged.groupBy(*FIGURE).agg(F.sum("was").alias("before"), F.sum("open_ids").alias("after")).coalesce(1)
    figures, changes = unique_child(path, "figures"), unique_child(path, "changes") if at else None
    both.where("after > 0").select(*FIGURE, F.col("after").alias("open_ids")).write.parquet(figures)
    if changes:
        both.where("before != after").select(F.lit(ready["load"] if prepared else None).cast("bigint").alias("load_id"), *FIGURE, F.col("before").alias("open_ids_before"),
                                             F.col("after").alias("open_ids_after")).write.parquet(changes)
    state.record("followed", merge=merges[0], figures=figures, changes=changes)
