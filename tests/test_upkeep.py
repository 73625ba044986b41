"""Regular runs, changes of stored rows, and merges that meet unfinished ones, on small replicas."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import oracles, runs
from tidemark.plans import current, merge, partitions, pending, tuning
from tidemark.plans.load import migrate_layout, put_in_place
from tidemark.plans.merge import MergeStopped, UndoError, merge_dynamic, merge_staged, undo_merge
from tidemark.sources import files, tables
from tidemark.sources.scratch import new_dir
from tidemark.sources.tables import read_replica, write_replica, write_table

from .compare import duck_rows, spark_rows
from .conftest import data_root, duck_over
from .test_merge_safety import CLOSED, COLUMNS, DAY, OPEN, STILL, increment, months, replica, state


def names(spark, path):
    return {f.path.rsplit("/", 1)[1] for f in files.data_files(spark, path)}


def test_statistics_of_pending_loads(spark):
    folder = f"{data_root()}/sf0.001"
    found = runs.run_pending_loads(spark, folder)
    columns = [c for c in found.columns if c != "seconds"]
    assert spark_rows(found, columns) == duck_rows(duck_over(folder), oracles.LOAD_STATISTICS, columns)
    assert found.where("seconds > 0").count() == 6


def test_a_second_run_skips_merged_loads(spark):
    path, table = replica(spark), new_dir(spark, "current")
    assert pending.run_pending(spark, path, increment(spark, (1, 1)), current_table=table) == [1]
    assert pending.run_pending(spark, path, increment(spark, (1, 1), (2, 2)), current_table=table) == [2]
    assert state(spark, path) == [(1, CLOSED), (2, CLOSED), (3, STILL)]
    assert [r["id"] for r in current.read_current_table(spark, table).collect()] == [3]
    assert [r["load_id"] for r in pending.load_statistics(spark, path).collect()] == [1, 2]
    merge_dynamic(spark, path, increment(spark, (3, 3)))                       # the table misses this one
    pending.run_pending(spark, path, increment(spark, (1, 1)), current_table=table)
    assert current.read_current_table(spark, table).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
@pytest.mark.parametrize("second", [merge_dynamic, merge_staged])
@pytest.mark.parametrize("step", ["started", "staged", "dropped"])
def test_an_unfinished_merge_does_not_undo_a_later_one(spark, fmt, second, step):
    path = replica(spark, fmt)
    with pytest.raises(MergeStopped):
        merge_staged(spark, path, increment(spark, (1, 1)), fmt, merge_id="a", stop_after=step)
    second(spark, path, increment(spark, (2, 2)), fmt)
    merge_staged(spark, path, increment(spark, (1, 1)), fmt, merge_id="a")
    assert state(spark, path, fmt) == [(1, CLOSED), (2, CLOSED), (3, STILL)]


def test_a_merge_that_stopped_while_writing_is_taken_back(spark, monkeypatch):
    path, before = replica(spark), None
    merge_dynamic(spark, path, increment(spark, (3, 0)))
    before, files_before, real = state(spark, path), names(spark, path), merge.write_replica

    def failing(*a, **k):
        real(*a, **k)
        raise OSError("stopped")

    monkeypatch.setattr(merge, "write_replica", failing)
    with pytest.raises(OSError):
        merge_dynamic(spark, path, increment(spark, (1, 1)))
    monkeypatch.setattr(merge, "write_replica", real)
    merge.finish_merges(spark, path)
    assert state(spark, path) == before and names(spark, path) == files_before


@pytest.mark.parametrize("run", [merge_dynamic, merge_staged])
def test_both_strategies_can_be_undone(spark, run):
    path = replica(spark)
    run(spark, path, increment(spark, (1, 1)))
    before = names(spark, path)
    run(spark, path, increment(spark, (2, 2)), keep_undo=True)
    undo_merge(spark, path)
    assert names(spark, path) == before and state(spark, path) == [(1, CLOSED), (2, STILL), (3, STILL)]
    with pytest.raises(UndoError):
        undo_merge(spark, path)


def test_new_columns_last_and_others_are_dropped(spark, monkeypatch):
    path = replica(spark)
    write_replica(months(spark.createDataFrame([(9, 9, dt.date(2022, 5, 1), OPEN)], COLUMNS)), path)
    merge_dynamic(spark, path, increment(spark, (1, 1)).withColumn("extra", F.lit(1)), new_columns=["load_id"])
    untouched = {f.path for f in files.data_files(spark, path) if "2022-05-31" in f.path}
    read = []
    monkeypatch.setattr(tables, "stored_columns", lambda s, p, f, dirs, *a, real=tables.stored_columns: read.extend(dirs) or real(s, p, f, dirs, *a))
    merge_dynamic(spark, path, increment(spark, (2, 2)))
    assert read and all("eff_from_month=2020-03-31" in d for d in read)         # no other partition was opened for its schema
    rows = {r["id"]: r["load_id"] for r in read_replica(spark, path, "parquet").collect()}
    assert rows == {1: 1, 2: 2, 3: None, 9: None}
    assert untouched <= {f.path for f in files.data_files(spark, path)}
    with pytest.raises(ValueError, match="load_id"):
        merge_dynamic(spark, path, increment(spark, (3, 3)).drop("load_id"))
    with pytest.raises(ValueError, match="absent"):
        merge_dynamic(spark, path, increment(spark, (3, 3)), new_columns=["absent"])


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_purged_entities_leave_nothing_behind(spark, fmt):
    path = replica(spark, fmt)
    write_replica(months(spark.createDataFrame([(9, 9, dt.date(2022, 5, 1), OPEN)], COLUMNS)), path, fmt)
    broken = spark.createDataFrame([(1, 0, DAY, None, 1), (3, 0, DAY, None, 1)], COLUMNS + ", load_id long")
    report = merge_dynamic(spark, path, increment(spark, (1, 1)).unionByName(broken), fmt, keep_undo=True)
    others = {n for n in names(spark, f"{path}/eff_to_month=5999-12-31/eff_from_month=2022-05-31")}
    gone = spark.createDataFrame([(1,), (1,), (2,), (77,), (None,)], "id long")
    for expected in ({1: 1, 2: 1}, {}):
        assert {r["id"]: r["rows"] for r in partitions.purge(spark, path, gone, fmt).collect()} == expected
        assert state(spark, path, fmt) == [(3, STILL), (9, STILL)]
    assert others <= names(spark, path)
    assert [r["id"] for r in spark.read.parquet(report.quarantine).collect()] == [3]
    assert not files.glob(spark, f"{path}/_tidemark/*/*/undo") and not files.glob(spark, f"{path}/_tidemark/*/*/stage-*")
    with pytest.raises(UndoError):
        undo_merge(spark, path)


def test_corrections_reach_all_versions(spark):
    path = new_dir(spark, "corrected")
    rows = [(i, n, DAY, end) for i, n in ((1, "a"), (2, "b"), (3, None), (4, "d")) for end in (dt.date(2021, 1, 9), OPEN)]
    schema = "id long, name string, eff_from_dt date, eff_to_dt date"
    write_replica(months(spark.createDataFrame(rows + [(5, "e", dt.date(2022, 5, 1), OPEN)], schema)), path)
    kept = names(spark, f"{path}/eff_to_month=5999-12-31/eff_from_month=2022-05-31")
    source = spark.createDataFrame([(1, "A"), (1, "A"), (2, None), (3, None), (4, "x"), (4, "y"), (5, "e"), (6, "f")], "id long, name string")
    changed, ambiguous = partitions.correct_versions(spark, path, source, ["name"])
    assert {r["id"]: r["rows"] for r in changed.collect()} == {1: 2, 2: 2} and [r["id"] for r in ambiguous.collect()] == [4]
    found = sorted(((r["id"], r["name"]) for r in spark.read.parquet(path).collect()), key=str)
    assert found == sorted([(1, "A")] * 2 + [(2, None)] * 2 + [(3, None)] * 2 + [(4, "d")] * 2 + [(5, "e")], key=str)
    assert kept <= names(spark, path)


def test_a_replica_nested_the_other_way_is_migrated(spark):
    old, new = new_dir(spark, "turned"), new_dir(spark, "migrated")
    rows = months(spark.createDataFrame([(i, i, DAY, OPEN) for i in (1, 1, 2)], COLUMNS))
    misfiled = rows.where("id = 2").withColumn("eff_from_month", F.lit(dt.date(2020, 3, 1)))
    write_table(rows.where("id = 1").unionByName(misfiled), old, "orc", partition_cols=["eff_from_month", "eff_to_month"])
    assert migrate_layout(spark, old, new, "orc") == 1
    assert spark_rows(read_replica(spark, new, "orc"), rows.columns) == spark_rows(rows, rows.columns)
    before = put_in_place(spark, new, old)
    merge_dynamic(spark, old, increment(spark, (2, 1)), "orc")
    assert state(spark, old, "orc") == [(1, STILL), (1, STILL), (2, CLOSED)] and files.exists(spark, before)


def test_costs_are_learned_for_each_strategy(spark):
    rows = [(s, n, 0, float(base + per * n)) for s, base, per in (("dynamic", 1, 3), ("staged", 50, 1)) for n in (10, 20, 40)]
    past = spark.createDataFrame(rows + [("purge", None, None, 9.0)], "strategy string, appended_rows long, rewritten_rows long, seconds double")
    costs = tuning.learn_costs(past)
    assert costs["dynamic"] == pytest.approx((1, 3)) and costs["staged"] == pytest.approx((50, 1)) and set(costs) == {"dynamic", "staged"}


def test_a_load_writes_only_its_accounts_to_the_current_table(spark):
    path, table = new_dir(spark, "replica"), new_dir(spark, "current")
    write_replica(months(spark.createDataFrame([(i, i, DAY, OPEN) for i in range(1, 13)] + [(12, 12, DAY, OPEN)], COLUMNS)), path)
    read = lambda: sorted(r["id"] for r in current.read_current_table(spark, table).collect())
    for load, left, written in ((1, range(2, 13), 12 + 1), (2, range(3, 13), 12 + 2), (3, range(4, 13), 12 + 3)):
        pending.run_pending(spark, path, increment(spark, (load, load)), current_table=table)
        assert read() == list(left)
        assert sum(spark.read.parquet(f.path).count() for f in files.data_files(spark, table)) == written
    pending.run_pending(spark, path, increment(spark, *[(i, 4) for i in range(4, 9)]), current_table=table)      # half of the table has changed
    assert read() == [9, 10, 11, 12]
    pending.run_pending(spark, path, increment(spark, (9, 5)), current_table=table)
    assert read() == [10, 11, 12]
