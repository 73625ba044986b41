"""Streaming merge and load monitor on a small landing directory."""

from __future__ import annotations

import datetime as dt
import uuid

from tidemark.plans.load import initial_load
from tidemark.sources.tables import read_table
from tidemark.streaming import increments as streams

from .test_merge_jobs import INCR_SCHEMA, OPEN, SCHEMA, base_rows, expected, rows_of

D = dt.date


def test_stream_applies_loads_in_order_and_survives_restart(spark, scratch):
    run = f"{scratch}/stream-{uuid.uuid4().hex}"
    spark.createDataFrame(base_rows(), SCHEMA).write.parquet(f"{run}/src")
    initial_load(spark, f"{run}/src", f"{run}/replica")
    first = [
        (1, 1, "a", D(2024, 1, 10), D(2024, 5, 14)),
        (1, 1, "a2", D(2024, 5, 15), OPEN),
        (2, 1, "a2", D(2024, 5, 15), D(2024, 6, 1)),   # load 2 closes what load 1 opened
        (2, 1, "a3", D(2024, 6, 2), OPEN),
    ]
    second = [(3, 4, "d", D(2024, 3, 5), D(2024, 6, 30)), (3, 4, "d2", D(2024, 7, 1), OPEN)]
    schema = spark.createDataFrame([], INCR_SCHEMA).schema
    landing, ckpt = f"{run}/landing", f"{run}/checkpoint"
    spark.createDataFrame(first, INCR_SCHEMA).write.mode("append").parquet(landing)

    def drain():
        q = streams.start_increment_merge(spark, landing, schema, f"{run}/replica", ckpt)
        q.awaitTermination()

    def replica():
        # Read anew each time: a frame over files that a merge replaced is stale.
        return rows_of(read_table(spark, f"{run}/replica", "parquet", spark.createDataFrame([], SCHEMA).schema))

    drain()
    by_load = expected(expected(base_rows(), first[:2]), first[2:])
    assert replica() == by_load
    drain()  # restart with nothing new: nothing changes
    assert replica() == by_load
    spark.createDataFrame(second, INCR_SCHEMA).write.mode("append").parquet(landing)
    drain()
    assert replica() == expected(by_load, second)


def test_load_monitor_counts_each_load(spark, scratch):
    run = f"{scratch}/monitor-{uuid.uuid4().hex}"
    rows = [
        (1, 1, "a", D(2024, 1, 10), D(2024, 5, 14)),
        (1, None, "x", D(2024, 1, 10), OPEN),
        (1, 1, "a2", D(2024, 5, 15), OPEN),
        (2, 2, "b", D(2024, 1, 20), D(5999, 12, 2)),
    ]
    df = spark.createDataFrame(rows, INCR_SCHEMA).selectExpr("*", "timestamp'2024-07-21 10:00:00' AS loaded_at")
    df.write.parquet(f"{run}/landing")
    q = streams.start_load_monitor(spark, f"{run}/landing", df.schema, f"{run}/sink", f"{run}/ckpt")
    q.awaitTermination()
    stats = {r.load_id: r for r in streams.load_statistics(spark.read.parquet(f"{run}/sink")).collect()}
    assert (stats[1].rows, stats[1].invalid_rows, stats[1].closing_rows, stats[1].open_rows, stats[1].distinct_ids) == (3, 1, 1, 1, 1)
    assert (stats[2].rows, stats[2].invalid_rows, stats[2].distinct_ids) == (1, 1, 1)
