"""Merges on small hand-made tables: the rule, the edge cases, restarts,
the ledger and undo, on Parquet and ORC."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.operators.increment import SchemaMismatchError
from tidemark.plans.load import SameLocationError, initial_load
from tidemark.plans.merge import MergeStopped, STEPS, merge_dynamic, merge_staged, undo_merge
from tidemark.sources.layout import LayoutError, detect_layout
from tidemark.sources.tables import read_table

from .compare import norm

OPEN = dt.date(5999, 12, 31)
D = dt.date
SCHEMA = "id bigint, val string, eff_from_dt date, eff_to_dt date, eff_from_month date, eff_to_month date"
INCR_SCHEMA = "load_id bigint, id bigint, val string, eff_from_dt date, eff_to_dt date"


def me(d):
    if d is None:
        return None
    nxt = d.replace(day=28) + dt.timedelta(days=4)
    return nxt - dt.timedelta(days=nxt.day)


def base_rows():
    rows = [(1, "a", D(2024, 1, 10)), (2, "b", D(2024, 1, 20)), (3, "c", D(2024, 2, 29)), (4, "d", D(2024, 3, 5)),
            (5, "e", D(2024, 4, 2))]
    return [(i, v, f, OPEN, me(f), OPEN) for i, v, f in rows]


def incr_rows():
    return [
        (1, 1, "a", D(2024, 1, 10), D(2024, 5, 14)),
        (1, 1, "a2", D(2024, 5, 15), OPEN),
        (1, 3, "c", D(2024, 2, 29), D(2024, 5, 14)),
        (1, 3, "c2", D(2024, 5, 15), OPEN),
        (1, 6, "f", D(2024, 4, 25), OPEN),
    ]


def expected(base, incr):
    """The merge rule, by brute force in Python."""
    valid = [r for r in incr if r[1] is not None and r[3] is not None and r[4] is not None
             and not (D(5999, 12, 1) <= r[4] <= D(5999, 12, 30))]
    closing = {(r[1], r[3]) for r in valid if r[4] != OPEN}
    kept = [r for r in base if not (r[5] == OPEN and (r[0], r[2]) in closing)]
    return sorted(kept + [(r[1], r[2], r[3], r[4], me(r[3]), me(r[4])) for r in valid], key=repr)


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.select("id", "val", "eff_from_dt", "eff_to_dt", "eff_from_month", "eff_to_month").collect()), key=repr)


@pytest.fixture
def replica(spark, scratch, request):
    fmt = getattr(request, "param", "parquet")
    src = f"{scratch}/src-{uuid.uuid4().hex}"
    spark.createDataFrame(base_rows(), SCHEMA).write.parquet(src)
    dst = f"{scratch}/replica-{uuid.uuid4().hex}"
    initial_load(spark, src, dst, fmt)
    return dst, fmt


def read(spark, path, fmt):
    return read_table(spark, path, fmt, spark.createDataFrame([], SCHEMA).schema)


def files_under(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith((".parquet", ".orc")) and "_tidemark" not in root:
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


@pytest.mark.parametrize("replica", ["parquet", "orc"], indirect=True)
@pytest.mark.parametrize("strategy", ["dynamic", "staged"])
def test_golden_case(spark, replica, strategy):
    path, fmt = replica
    untouched = {p: m for p, m in files_under(path).items() if "2024-03-31" in p or "2024-04-30" in p}
    inc = spark.createDataFrame(incr_rows(), INCR_SCHEMA)
    if strategy == "dynamic":
        report = merge_dynamic(spark, path, inc, fmt)
        assert report.emptied_months == [D(2024, 2, 29)]
    else:
        merge_staged(spark, path, inc, fmt)
    got = rows_of(read(spark, path, fmt))
    assert got == expected(base_rows(), incr_rows())
    assert len(got) == 8 and sum(r[5] == OPEN for r in got) == 6
    assert not os.path.exists(f"{path}/eff_to_month=5999-12-31/eff_from_month=2024-02-29".replace("file:", ""))
    after = files_under(path)
    for p, m in untouched.items():
        assert after.get(p) == m, "an untouched partition was rewritten"


def test_empty_and_open_only_increments_rewrite_nothing(spark, replica):
    path, fmt = replica
    before = files_under(path)
    merge_dynamic(spark, path, spark.createDataFrame([], INCR_SCHEMA), fmt)
    assert rows_of(read(spark, path, fmt)) == expected(base_rows(), [])
    opens = [(1, 7, "g", D(2024, 1, 3), OPEN), (1, 8, "h", D(2023, 6, 1), OPEN)]
    merge_dynamic(spark, path, spark.createDataFrame(opens, INCR_SCHEMA), fmt)
    assert rows_of(read(spark, path, fmt)) == expected(base_rows(), opens)
    after = files_under(path)
    assert all(after.get(p) == m for p, m in before.items())


def test_invalid_rows_are_quarantined(spark, replica, scratch):
    path, fmt = replica
    bad = [(1, None, "x", D(2024, 1, 10), D(2024, 5, 1)), (1, 2, "x", None, D(2024, 5, 1)),
           (1, 2, "x", D(2024, 1, 20), None), (1, 2, "x", D(2024, 1, 20), D(5999, 12, 15))]
    rows = incr_rows() + bad
    q = f"{scratch}/q-{uuid.uuid4().hex}"
    report = merge_dynamic(spark, path, spark.createDataFrame(rows, INCR_SCHEMA), fmt, quarantine_path=q)
    assert rows_of(read(spark, path, fmt)) == expected(base_rows(), rows)
    assert report.quarantine.startswith(q + "/")
    reasons = sorted(r.reason for r in spark.read.parquet(report.quarantine).collect())
    assert reasons == ["null_eff_from_dt", "null_eff_to_dt", "null_id", "sentinel_month_end"]


def test_repeated_and_unmatched_closings(spark, replica):
    path, fmt = replica
    rows = [
        (1, 2, "b", D(2024, 1, 20), D(2024, 5, 1)),
        (1, 2, "b", D(2024, 1, 20), D(2024, 5, 1)),   # delivered twice
        (1, 4, "d", D(2024, 3, 6), D(2024, 5, 1)),    # start date a day off: matches nothing
        (1, 5, "e", D(2024, 4, 2), D(2024, 4, 10)),   # closed twice in one load
        (1, 5, "e2", D(2024, 4, 11), D(2024, 4, 20)),
        (1, 5, "e3", D(2024, 4, 21), OPEN),
    ]
    merge_dynamic(spark, path, spark.createDataFrame(rows, INCR_SCHEMA), fmt)
    assert rows_of(read(spark, path, fmt)) == expected(base_rows(), rows)


def test_columns_matched_by_name_and_cast(spark, replica):
    path, fmt = replica
    odd = spark.createDataFrame(
        [("2024-01-10", "2024-05-14", "a", 1, "x"), ("2024-05-15", "5999-12-31", "a2", 1, "y")],
        "eff_from_dt string, eff_to_dt string, val string, id int, extra string",
    )
    merge_dynamic(spark, path, odd, fmt)
    got = rows_of(read(spark, path, fmt))
    assert got == expected(base_rows(), [(1, 1, "a", D(2024, 1, 10), D(2024, 5, 14)), (1, 1, "a2", D(2024, 5, 15), OPEN)])


def test_missing_column_fails_before_any_write(spark, replica):
    path, fmt = replica
    before = files_under(path)
    inc = spark.createDataFrame(incr_rows(), INCR_SCHEMA).drop("val")
    with pytest.raises(SchemaMismatchError):
        merge_dynamic(spark, path, inc, fmt)
    assert files_under(path) == before


def test_wrong_layout_is_refused(spark, scratch):
    src = f"{scratch}/src-{uuid.uuid4().hex}"
    df = spark.createDataFrame(base_rows(), SCHEMA)
    df.write.partitionBy("eff_from_month", "eff_to_month").parquet(src)
    assert detect_layout(spark, src) == "eff_from_month/eff_to_month"
    with pytest.raises(LayoutError):
        merge_dynamic(spark, src, spark.createDataFrame(incr_rows(), INCR_SCHEMA), "parquet")
    mixed = f"{scratch}/mixed-{uuid.uuid4().hex}"
    df.where("id < 3").write.partitionBy("eff_to_month", "eff_from_month").parquet(mixed)
    df.where("id >= 3").write.mode("append").partitionBy("eff_from_month", "eff_to_month").parquet(mixed)
    assert detect_layout(spark, mixed) == "mixed"


def test_load_refuses_its_own_source(spark, replica):
    path, fmt = replica
    with pytest.raises(SameLocationError):
        initial_load(spark, path, path, fmt)


@pytest.mark.parametrize("step", [s for s in STEPS if s != "done"])
def test_staged_merge_resumes_after_any_step(spark, replica, step):
    path, fmt = replica
    inc = spark.createDataFrame(incr_rows(), INCR_SCHEMA)
    with pytest.raises(MergeStopped):
        merge_staged(spark, path, inc, fmt, merge_id="m1", stop_after=step)
    merge_staged(spark, path, inc, fmt, merge_id="m1")
    merge_staged(spark, path, inc, fmt, merge_id="m1")
    assert rows_of(read(spark, path, fmt)) == expected(base_rows(), incr_rows())


def test_undo_restores_the_replica(spark, replica):
    path, fmt = replica
    before = rows_of(read(spark, path, fmt))
    merge_staged(spark, path, spark.createDataFrame(incr_rows(), INCR_SCHEMA), fmt, keep_undo=True)
    assert rows_of(read(spark, path, fmt)) != before
    undo_merge(spark, path)
    assert rows_of(read(spark, path, fmt)) == before


def test_second_load_closes_rows_the_first_opened(spark, replica):
    path, fmt = replica
    first = incr_rows()
    second = [(2, 1, "a2", D(2024, 5, 15), D(2024, 6, 1)), (2, 1, "a3", D(2024, 6, 2), OPEN)]
    merge_dynamic(spark, path, spark.createDataFrame(first, INCR_SCHEMA), fmt)
    merge_dynamic(spark, path, spark.createDataFrame(second, INCR_SCHEMA), fmt)
    want = expected(expected(base_rows(), first), second)
    assert rows_of(read(spark, path, fmt)) == want


def test_everything_closed_leaves_a_readable_table(spark, replica):
    path, fmt = replica
    rows = [(1, r[0], r[1], r[2], D(2024, 5, 1)) for r in base_rows()]
    merge_dynamic(spark, path, spark.createDataFrame(rows, INCR_SCHEMA), fmt)
    got = rows_of(read(spark, path, fmt))
    assert got == expected(base_rows(), rows) and all(r[5] != OPEN for r in got)
    assert read(spark, path, fmt).where(F.col("eff_to_month") == F.lit(OPEN)).count() == 0
