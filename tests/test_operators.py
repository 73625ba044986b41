"""Operators against brute-force versions on small generated tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import history, merge
from tidemark.operators.increment import classify_rows, prepare_increment, valid_rows

from .compare import norm
from .test_merge_jobs import INCR_SCHEMA, OPEN, SCHEMA, expected, me, rows_of

D = dt.date


def random_history(rng, n_ids=12):
    rows = []
    for i in range(1, n_ids + 1):
        start = D(2020, 1, 1) + dt.timedelta(days=rng.randrange(0, 900))
        for _ in range(rng.randrange(1, 4)):
            end = start + dt.timedelta(days=rng.randrange(0, 200))
            rows.append((i, rng.choice("xyz"), start, end, me(start), me(end)))
            start = end + dt.timedelta(days=1)
        rows.append((i, rng.choice("xyz"), start, OPEN, me(start), OPEN))
        if rng.random() < 0.2:
            rows.append(rows[-1])  # an exact repeat
    return rows


def random_increment(rng, current, load):
    """Closings of some open versions with successors, new entities,
    orphans and repeats, built from the state the load applies to."""
    out = []
    opens = [r for r in current if r[5] == OPEN]
    for r in rng.sample(opens, k=min(len(opens), rng.randrange(0, 6))):
        end = max(r[2], D(2023, 1, 1)) + dt.timedelta(days=rng.randrange(0, 30))
        out.append((load, r[0], r[1], r[2], end))
        if rng.random() < 0.8:
            out.append((load, r[0], rng.choice("xyz"), end + dt.timedelta(days=1), OPEN))
    for k in range(rng.randrange(0, 3)):
        out.append((load, 1000 + load * 10 + k, "n", D(2023, 3, 1) + dt.timedelta(days=k), OPEN))
    if out and rng.random() < 0.5:
        out.append(rng.choice(out))
    if opens and rng.random() < 0.5:
        r = rng.choice(opens)
        out.append((load, r[0], "o", r[2] + dt.timedelta(days=3), D(2023, 2, 1)))
    return out


def test_apply_increments_equals_merging_one_load_after_another(spark):
    rng = random.Random(7)
    schema = spark.createDataFrame([], SCHEMA).schema
    for _ in range(4):
        base = random_history(rng)
        state, loads = base, []
        for load in (1, 2, 3):
            inc = random_increment(rng, state, load)
            loads.append(inc)
            state = expected(state, inc)
        frames = [
            prepare_increment(valid_rows(spark.createDataFrame(inc, INCR_SCHEMA)), schema) for inc in loads
        ]
        got = rows_of(merge.apply_increments(spark.createDataFrame(base, SCHEMA), frames))
        assert got == sorted(state, key=repr)


def test_collapse_noop_versions_small_case(spark):
    biz = ["acct_no", "party_id", "holder_name", "segment", "status", "currency", "balance", "rate", "opened_on",
           "tags", "contact", "remark"]
    cols = "id bigint, " + ", ".join(f"{c} string" for c in biz) + \
        ", updated_at timestamp, eff_from_dt date, eff_to_dt date, eff_from_month date, eff_to_month date"
    same = ["A"] * len(biz)
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, *same, t, D(2024, 1, 1), D(2024, 1, 31), D(2024, 1, 31), D(2024, 1, 31)),
        (1, *same, t, D(2024, 2, 1), D(2024, 2, 10), D(2024, 2, 29), D(2024, 2, 29)),
        (1, *same, t, D(2024, 2, 11), OPEN, D(2024, 2, 29), OPEN),
        (2, *same, t, D(2024, 1, 1), D(2024, 1, 31), D(2024, 1, 31), D(2024, 1, 31)),
        (2, *(["B"] + same[1:]), t, D(2024, 2, 1), OPEN, D(2024, 2, 29), OPEN),
        (3, *same, t, D(2024, 1, 1), D(2024, 1, 31), D(2024, 1, 31), D(2024, 1, 31)),
        (3, *same, t, D(2024, 1, 1), D(2024, 2, 5), D(2024, 1, 31), D(2024, 2, 29)),
    ]
    out = history.collapse_noop_versions(spark.createDataFrame(rows, cols)).collect()
    got = sorted((r.id, r.eff_from_dt, r.eff_to_dt, r.eff_to_month) for r in out)
    assert got == [
        (1, D(2024, 1, 1), OPEN, OPEN),
        (2, D(2024, 1, 1), D(2024, 1, 31), D(2024, 1, 31)),
        (2, D(2024, 2, 1), OPEN, OPEN),
        (3, D(2024, 1, 1), D(2024, 1, 31), D(2024, 1, 31)),
        (3, D(2024, 1, 1), D(2024, 2, 5), D(2024, 2, 29)),
    ]


def test_classify_rows_small_case(spark):
    base = spark.createDataFrame(
        [(1, "a", D(2024, 1, 10), OPEN, D(2024, 1, 31), OPEN), (2, "b", D(2024, 1, 20), OPEN, D(2024, 1, 31), OPEN)],
        SCHEMA,
    )
    inc = spark.createDataFrame(
        [
            (1, None, "x", D(2024, 1, 1), OPEN),              # invalid
            (1, 1, "a", D(2024, 1, 10), D(2024, 5, 1)),       # closing
            (1, 1, "m", D(2024, 5, 2), D(2024, 5, 9)),        # interim
            (1, 1, "a2", D(2024, 5, 10), OPEN),               # successor
            (1, 2, "o", D(2024, 1, 21), D(2024, 5, 1)),       # orphan closing
            (1, 9, "n", D(2020, 1, 1), OPEN),                 # new entity
            (1, 2, "u", D(2024, 6, 1), OPEN),                 # unpaired open
            (1, 3, "s", D(2024, 6, 2), D(2024, 6, 1)),        # ends the day before itself: no other row, orphan
        ],
        INCR_SCHEMA,
    )
    got = [norm(tuple(r)) for r in classify_rows(inc, base).select("val", "kind").orderBy("val").collect()]
    assert dict(got) == {
        "x": "invalid", "a": "closing", "m": "interim", "a2": "successor", "o": "orphan_closing",
        "n": "new_entity", "u": "unpaired_open", "s": "orphan_closing",
    }


def test_current_rows_prefer_latest_start_then_update(spark):
    df = spark.createDataFrame(
        [
            (1, "old", D(2024, 1, 1), OPEN, dt.datetime(2024, 1, 1)),
            (1, "new", D(2024, 2, 1), OPEN, None),
            (1, "newer", D(2024, 2, 1), OPEN, dt.datetime(2024, 2, 1)),
            (2, "closed", D(2024, 1, 1), D(2024, 1, 5), dt.datetime(2024, 1, 1)),
        ],
        "id bigint, val string, eff_from_dt date, eff_to_dt date, updated_at timestamp",
    ).withColumn("eff_to_month", F.last_day("eff_to_dt"))
    got = [tuple(r) for r in history.current_rows(df, ["id", "val", "updated_at", "eff_from_dt"]).select("id", "val").collect()]
    assert got == [(1, "newer")]


def test_written_merges_equal_the_rule_on_random_increments(spark, scratch):
    import uuid

    from tidemark.plans.load import initial_load
    from tidemark.plans.merge import merge_dynamic, merge_staged
    from tidemark.sources.tables import read_table

    rng = random.Random(11)
    schema = spark.createDataFrame([], SCHEMA).schema
    for strategy, fmt in (("dynamic", "parquet"), ("staged", "orc"), ("dynamic", "orc")):
        base = random_history(rng)
        inc = random_increment(rng, base, 1)
        run = f"{scratch}/random-{uuid.uuid4().hex}"
        spark.createDataFrame(base, SCHEMA).write.parquet(f"{run}/src")
        initial_load(spark, f"{run}/src", f"{run}/replica", fmt)
        run_merge = merge_dynamic if strategy == "dynamic" else merge_staged
        run_merge(spark, f"{run}/replica", spark.createDataFrame(inc, INCR_SCHEMA), fmt)
        got = rows_of(read_table(spark, f"{run}/replica", fmt, schema))
        assert got == expected(base, inc), (strategy, fmt)


def test_open_row_lifetimes_give_the_state_after_every_load(spark):
    rng = random.Random(5)
    schema = spark.createDataFrame([], SCHEMA).schema
    base = random_history(rng)
    states, loads, state = [], [], base
    for load in (1, 2, 3):
        inc = random_increment(rng, state, load)
        loads.append(inc)
        state = expected(state, inc)
        states.append(sorted((r for r in state if r[5] == OPEN), key=repr))
    frames = [prepare_increment(valid_rows(spark.createDataFrame(inc, INCR_SCHEMA)), schema) for inc in loads]
    lifetimes = merge.open_row_lifetimes(spark.createDataFrame(base, SCHEMA), frames).cache()
    for step, want in enumerate(states, start=1):
        assert rows_of(merge.open_rows_after(lifetimes, step)) == want
