"""The change feed, the repaired history and the version in force, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tidemark import oracles, runs
from tidemark.operators import history

from .compare import duck_rows, spark_rows
from .conftest import data_root, duck_over

D, OPEN = dt.date, dt.date(5999, 12, 31)
COLUMNS = "id long, party_id long, segment string, status string, updated_at timestamp, eff_from_dt date, eff_to_dt date"


def months(df):
    return df.selectExpr("*", "last_day(eff_from_dt) eff_from_month", "last_day(eff_to_dt) eff_to_month")


def versions(seed):
    rng = random.Random(seed)
    day = lambda: D(2024, 1, 1) + dt.timedelta(days=rng.randrange(12))
    rows = [(rng.randrange(12), rng.choice([None, 1, 2]), rng.choice([None, "a", "B"]), "x",
             rng.choice([None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]), day(), rng.choice([day(), OPEN])) for _ in range(50)]
    return rows + rows[:5]


def test_a_copy_that_follows_the_feed_equals_the_replica(spark):
    folder = f"{data_root()}/odd"
    con = duck_over(folder)
    base = runs.table(spark, folder, "base_versions")
    copy = spark_rows(base, base.columns)
    feed = spark_rows(runs.replica_change_feed(spark, folder), ["load_id", "change", *base.columns])
    assert {k[1] for k in feed} == {"delete", "insert"}
    for load in sorted({k[0] for k in feed}):
        gone = Counter({k[2:]: n for k, n in feed.items() if k[:2] == (load, "delete")})
        assert gone <= copy
        copy = copy - gone + Counter({k[2:]: n for k, n in feed.items() if k[:2] == (load, "insert")})
    assert copy == duck_rows(con, oracles.MERGED_LOAD_BY_LOAD_BOTH, base.columns)


def test_repaired_history(spark):
    tied = [(99, party, "a", "x", None, D(2024, 1, 1), OPEN) for party in (1, 2, 2)]
    rows = versions(1) + tied
    want, ambiguous = [], set()
    for i in {r[0] for r in rows}:
        own, best = {r for r in rows if r[0] == i and r[5] <= r[6]}, []
        for start in sorted({r[5] for r in own}):
            rank = lambda r: (r[4] or dt.datetime.min, r[6])
            top = max(rank(r) for r in own if r[5] == start)
            best.append([r for r in own if r[5] == start and rank(r) == top])
        if any(len(b) > 1 for b in best):
            ambiguous.add(i)
            want += [r for r in rows if r[0] == i]
            continue
        for (r,), after in zip(best, [*best[1:], None]):
            want.append((*r[:6], min(r[6], after[0][5] - dt.timedelta(days=1)) if after else r[6]))
    df = months(spark.createDataFrame(rows, COLUMNS))
    fixed = history.repair_history(df)
    names = df.columns[:7]
    assert spark_rows(fixed, names) == Counter(want)
    assert spark_rows(history.repair_history(fixed), fixed.columns) == spark_rows(fixed, fixed.columns)
    assert {r[0] for r in history.repair_findings(df).where("ambiguous").collect()} == ambiguous != set()


def test_version_in_force(spark):
    rows = versions(2)
    facts = [(n, n % 14 if n % 9 else None, D(2024, 1, 1) + dt.timedelta(days=n % 16) if n % 11 else None) for n in range(80)]
    facts += facts[:3]
    def best(i, day):
        own = [r for r in rows if None not in (i, day) and r[0] == i and r[5] <= day <= r[6]]
        last = lambda x: (x is None, x or 0) if not isinstance(x, str) else (False, x)
        key = lambda r: (-r[5].toordinal(), r[4] is None, -(r[4] or dt.datetime(1970, 1, 1)).day, last(r[1]), r[2] is None, r[2] or "")
        r = min(own, key=key, default=None)
        return (r[5], *r[1:4]) if r else (None,) * 4
    df = history.version_in_force(spark.createDataFrame(facts, "n long, id long, fact_date date"), months(spark.createDataFrame(rows, COLUMNS)))
    assert spark_rows(df, df.columns) == Counter((*f, *best(*f[1:])) for f in facts)
