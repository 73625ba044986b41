"""Merges that are stopped, fail, or meet a replica that has changed."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans import merge
from tidemark.plans.merge import  merge_dynamic, merge_staged, undo_merge
from tidemark.sources import files
from tidemark.sources.layout import LayoutError
from tidemark.sources.scratch import new_dir
from tidemark.sources.tables import write_replica

OPEN = dt.date(5999, 12, 31)
DAY = dt.date(2020, 3, 5)
COLUMNS = "id long, balance int, eff_from_dt date, eff_to_dt date"


def months(df):
    return df.selectExpr("*", "last_day(eff_from_dt) eff_from_month", "last_day(eff_to_dt) eff_to_month")


def replica(spark, fmt="parquet"):
    path = new_dir(spark, "safety")
    write_replica(months(spark.createDataFrame([(i, i, DAY, OPEN) for i in (1, 2, 3)], COLUMNS)), path, fmt)
    return path


def increment(spark, *rows):
    return spark.createDataFrame([(i, 0, DAY, dt.date(2021, 1, 9), load) for i, load in rows], COLUMNS + ", load_id long")


def state(spark, path, fmt="parquet"):
    return sorted((r[0], r[1]) for r in spark.read.format(fmt).load(path).selectExpr("id", "cast(eff_to_dt as string)").collect())


CLOSED, STILL = "2021-01-09", "5999-12-31"


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
@pytest.mark.parametrize("run", [merge_dynamic, merge_staged])
def test_a_column_of_later_partitions_keeps_its_values(spark, fmt, run):
    path = replica(spark, fmt)
    later = spark.createDataFrame([(9, 9, dt.date(2022, 5, 1), OPEN, "kept"), (8, 8, dt.date(2022, 5, 1), OPEN, "closed")],
                                  COLUMNS + ", note string")
    write_replica(months(later), path, fmt)
    closing = spark.createDataFrame([(8, 8, dt.date(2022, 5, 1), dt.date(2023, 1, 1), None)], COLUMNS + ", note string")
    run(spark, path, closing, fmt)
    rows = spark.read.format(fmt).option("mergeSchema", "true").load(path).where("id = 9").collect()
    assert [r["note"] for r in rows] == ["kept"]


def test_a_schema_that_would_lose_a_column_is_refused(spark):
    path = replica(spark)
    narrow = months(spark.createDataFrame([], "id long, eff_from_dt date, eff_to_dt date")).schema
    with pytest.raises(ValueError, match="balance"):
        merge_dynamic(spark, path, increment(spark, (1, 1)), schema=narrow)


def test_two_loads_of_one_file_are_both_merged(spark):
    path, landed = replica(spark), new_dir(spark, "landed")
    increment(spark, (1, 1), (2, 2)).write.parquet(landed)
    for load in (1, 2):
        merge_staged(spark, path, spark.read.parquet(landed).where(f"load_id = {load}"))
    assert state(spark, path) == [(1, CLOSED), (2, CLOSED), (3, STILL)]


def test_a_failed_move_raises_and_loses_nothing(spark, monkeypatch):
    path, real = replica(spark), files.rename
    calls = []

    def failing(*a):
        calls.append(a)
        if len(calls) == 2:
            raise OSError("refused")
        return real(*a)

    monkeypatch.setattr(merge.files, "rename", failing)
    with pytest.raises(OSError):
        merge_staged(spark, path, increment(spark, (1, 1)), merge_id="m")
    monkeypatch.setattr(merge.files, "rename", real)
    merge_staged(spark, path, increment(spark, (1, 1)), merge_id="m")
    assert state(spark, path) == [(1, CLOSED), (2, STILL), (3, STILL)]


def test_a_refused_move_is_an_error(spark):
    with pytest.raises(Exception):
        files.rename(spark, new_dir(spark, "absent"), new_dir(spark, "target"))


def test_undo_after_a_stop_among_the_moves(spark, monkeypatch):
    path, real = replica(spark), files.rename
    before, seen = state(spark, path), []

    def failing(s, src, dst):
        seen.append(src)
        if "stage" in src and sum("stage" in x for x in seen) == 2:
            raise OSError("stopped")
        return real(s, src, dst)

    monkeypatch.setattr(merge.files, "rename", failing)
    with pytest.raises(OSError):
        merge_staged(spark, path, increment(spark, (1, 1)), merge_id="m", keep_undo=True)
    monkeypatch.setattr(merge.files, "rename", real)
    merge_staged(spark, path, None, merge_id="m", keep_undo=True)
    undo_merge(spark, path)
    assert state(spark, path) == before


def test_a_replica_without_partitions_is_refused(spark):
    path = new_dir(spark, "loose")
    rows = months(spark.createDataFrame([(1, 1, DAY, OPEN)], COLUMNS))
    rows.write.parquet(path)
    for schema in (None, rows.schema):
        with pytest.raises(LayoutError):
            merge_dynamic(spark, path, increment(spark, (1, 1)), schema=schema)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
@pytest.mark.parametrize("run", [merge_dynamic, merge_staged])
def test_a_merge_rewrites_only_the_files_that_lose_rows(spark, run, fmt):
    path = replica(spark, fmt)
    for first in (10, 20, 30):
        write_replica(months(spark.createDataFrame([(first + i, i, DAY, OPEN) for i in range(5)], COLUMNS)), path, fmt)
    listed = lambda: {r[0]: r[1] for r in spark.read.format(fmt).load(path).groupBy("_metadata.file_path").agg({"id": "min"}).collect()}
    before, rows = listed(), state(spark, path, fmt)
    report = run(spark, path, increment(spark, (21, 1), (22, 1)), fmt, keep_undo=True)
    assert {before[f] for f in before.keys() - listed().keys()} == {20}
    assert report.numbers["rewritten_rows"] == 3
    assert state(spark, path, fmt) == sorted((i, CLOSED if i in (21, 22) else end) for i, end in rows)
    undo_merge(spark, path)
    assert listed() == before


def test_single_files_come_back_after_a_stop_while_writing(spark, monkeypatch):
    path = replica(spark)
    for first in (10, 20):
        write_replica(months(spark.createDataFrame([(first, 0, DAY, OPEN), (first + 1, 0, DAY, OPEN)], COLUMNS)), path)
    before = state(spark, path)

    def failing(*a, **k):
        write_replica(*a, **k)
        raise OSError("stopped")

    monkeypatch.setattr(merge, "write_replica", failing)
    with pytest.raises(OSError):
        merge_dynamic(spark, path, increment(spark, (10, 1)))
    monkeypatch.undo()
    merge.finish_merges(spark, path)
    assert state(spark, path) == before
