"""Figures over time: kept up to date, and made from extracts."""

from __future__ import annotations

import datetime as dt
from tidemark.operators.snapshot import history_from_extracts
from tidemark.plans.pending import run_pending

DAYS = [dt.date(2020, m, 1) for m in (1, 2, 3, 4)]
OPEN = dt.date(5999, 12, 31)


def test_history_from_extracts(spark):
    rows = [(1, "a", 1, DAYS[0]), (1, "a", 2, DAYS[1]), (1, "b", 3, DAYS[2]), (1, "b", 3, DAYS[2]),      # repeated row
            (2, None, 1, DAYS[0]), (2, None, 1, DAYS[1]), (2, None, 1, DAYS[3]),                          # missing once
            (3, "x", 1, DAYS[3]), (3, "y", 2, DAYS[3]),                                                   # two different rows
            (None, "z", 1, DAYS[0]), (4, "late", 1, dt.date(2021, 1, 1))]                                 # no key, no such extract
    found = history_from_extracts(spark.createDataFrame(rows, "id long, name string, updated_at int, extract_date date"), DAYS)
    assert found.columns == ["id", "name", "updated_at", "eff_from_dt", "eff_to_dt", "eff_from_month", "eff_to_month"]
    assert sorted(tuple(r)[:5] for r in found.collect()) == [
        (1, "a", 2, DAYS[0], dt.date(2020, 2, 29)), (1, "b", 3, DAYS[2], dt.date(2020, 3, 31)),
        (2, None, 1, DAYS[0], dt.date(2020, 2, 29)), (2, None, 1, DAYS[3], OPEN), (3, "y", 2, DAYS[3], OPEN)]


def test_history_from_many_extracts_sorts_versions_not_extract_rows(spark):
    days = [DAYS[0] + dt.timedelta(d) for d in range(130)]
    rows = [(1, "a", 1 + n // 100, d) for n, d in enumerate(days) if n != 64] + [(1, "b", 9, days[70])]
    extracts = spark.createDataFrame(rows, "id long, name string, updated_at int, extract_date date")
    history = history_from_extracts(extracts, days)
    assert sorted((tuple(r)[:5] for r in history.collect()), key=lambda r: r[3]) == [
        (1, "a", 1, days[0], days[63]), (1, "a", 1, days[65], days[69]), (1, "b", 9, days[70], days[70]), (1, "a", 2, days[71], OPEN)]
    plan = history._jdf.queryExecution().executedPlan().toString()
    below_the_last_sort = plan[plan.rindex("Sort ["):]
    assert "HashAggregate" in below_the_last_sort
