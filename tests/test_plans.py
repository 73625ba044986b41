"""Physical properties: partition pruning reaches the replica scan, and the
number of Spark jobs a merge runs does not grow with the touched months."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrameWriter

from tidemark.operators import merge
from tidemark.operators.increment import closing_keys, prepare_increment, valid_rows
from tidemark.plans.load import initial_load
from tidemark.plans.merge import merge_dynamic
from tidemark.sources.tables import open_partition_dirs, read_partitions, read_table, write_table

from .test_merge_jobs import INCR_SCHEMA, OPEN, SCHEMA, me

D = dt.date


def many_months_base():
    rows = []
    for i in range(1, 61):
        start = D(2019 + (i % 5), 1 + (i % 12), 1 + (i % 27))
        rows.append((i, f"v{i}", start, OPEN, me(start), OPEN))
    return rows


def closings(base, n):
    picked = {}
    for r in base:
        picked.setdefault(r[4], r)
    out = []
    for r in list(picked.values())[:n]:
        out.append((1, r[0], r[1], r[2], D(2024, 5, 1)))
        out.append((1, r[0], r[1] + "'", D(2024, 5, 2), OPEN))
    return out


def make_replica(spark, scratch, rows):
    run = f"{scratch}/plans-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{run}/src")
    initial_load(spark, f"{run}/src", f"{run}/replica")
    return f"{run}/replica"


def test_survivor_scan_is_pruned_to_touched_open_partitions(spark, scratch):
    base = many_months_base()
    path = make_replica(spark, scratch, base)
    schema = spark.createDataFrame([], SCHEMA).schema
    inc = prepare_increment(valid_rows(spark.createDataFrame(closings(base, 2), INCR_SCHEMA)), schema)
    keys = closing_keys(inc)
    months = merge.collect_months(keys)
    full = read_table(spark, path, "parquet", schema)
    plan = merge.surviving_open_rows(full, keys, months)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "eff_to_month" in plan and "eff_from_month" in plan
    direct = read_partitions(spark, path, "parquet", schema, open_partition_dirs(spark, path, months, merge.DEFAULT_SPEC))
    assert len(direct.inputFiles()) == len(months)


def _jobs_for(spark, fn):
    group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setJobGroup(group, "count jobs")
    try:
        fn()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_touched_months(spark, scratch):
    base = many_months_base()
    counts = []
    for n in (6, 12):
        path = make_replica(spark, scratch, base)
        inc = spark.createDataFrame(closings(base, n), INCR_SCHEMA)
        counts.append(_jobs_for(spark, lambda: merge_dynamic(spark, path, inc, "parquet")))
    # Plan shapes may add a job or two; a per-month loop would add six.
    assert counts[1] - counts[0] < 6


def test_writes_take_partitions_as_they_come_and_keep_the_session_as_it_was(spark, scratch, monkeypatch):
    setting, seen, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **b: (seen.append(int(spark.conf.get(setting))), save(self, *a, **b)))
    before, path = spark.conf.get(setting), f"{scratch}/several-{uuid.uuid4().hex}"
    rows = spark.range(0, 900, 1, 1).selectExpr("id", "id % 90 as p")      # more partitions than files may be open
    write_table(rows, path, partition_cols=["p"], cluster=False)
    assert seen[0] > 1 and spark.conf.get(setting) == before
    written = spark.read.parquet(path)
    assert len(written.inputFiles()) == 90 and written.where("id % 90 = p").count() == 900


def test_stored_files_are_dealt_to_several_tasks_for_each_core(spark, scratch):
    setting, path = "spark.sql.files.minPartitionNum", f"{scratch}/dealt-{uuid.uuid4().hex}"
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get(setting, None)
    spark.range(0, 12 * cores, 1, 6 * cores).write.parquet(f"{path}/stored")
    write_table(spark.read.parquet(f"{path}/stored"), f"{path}/again", cluster=False)
    again = spark.read.parquet(f"{path}/again")
    assert len(again.inputFiles()) >= 2 * cores and again.count() == 12 * cores      # one file for each task
    assert spark.conf.get(setting, None) == before
