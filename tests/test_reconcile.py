"""The checks of a merged replica find what is wrong with it."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators.reconcile import (ReconcileError, compare_partitions, differing_partitions, multiset_diff, reconcile_counts,
                                          replica_diff)

DAY, OPEN = dt.date(2024, 1, 31), dt.date(5999, 12, 31)
COLUMNS = "id long, balance int, eff_from_dt date, eff_to_dt date, eff_from_month date, eff_to_month date"


def rows(spark, *values):
    return spark.createDataFrame([(i, b, DAY, OPEN, DAY, OPEN) for i, b in values], COLUMNS)


def test_missing_extra_and_changed_rows_are_found(spark):
    want, got = rows(spark, (1, 1), (2, 2), (3, None), (3, None), (4, 4)), rows(spark, (1, 1), (3, None), (4, 5), (9, 9))
    found = {(r.id, r.balance): (r.expected_copies, r.actual_copies) for r in multiset_diff(want, got).collect()}
    assert found == {(2, 2): (1, 0), (3, None): (2, 1), (4, 4): (1, 0), (4, 5): (0, 1), (9, 9): (0, 1)}
    parts = [(r.rows_a, r.rows_b, r.differing_rows) for r in compare_partitions(want, got).collect()]
    assert parts == [(5, 4, 5)]


def test_a_wrong_count_raises_on_request(spark):
    base, increment = rows(spark, (1, 1), (2, 2)), rows(spark, (3, 3))
    assert [r.ok for r in reconcile_counts(spark, base, increment, base.unionByName(increment), fail=True).collect()] == [True, True]
    assert [r.ok for r in reconcile_counts(spark, base, increment, base).collect()] == [False, True]
    with pytest.raises(ReconcileError):
        reconcile_counts(spark, base, increment, base, fail=True)


def test_partitions_are_told_apart_by_hash_sums(spark):
    def replica(*values):
        rows = [(*v, DAY, OPEN, dt.date(2024, 1 + n % 3, 28), OPEN) for n, v in enumerate(values)]
        return spark.createDataFrame(rows, "id long, a string, b string, contact struct<city:string,phone:string>, " + COLUMNS.split(", ", 2)[2])

    same = [(1, "x", None, ("c", None)), (2, None, "x", None), (3, "", None, (None, None))]
    assert differing_partitions(replica(*same), replica(*same)) == []
    assert replica_diff(replica(*same), replica(*same)).isEmpty()
    # A value in another column or field, a null for an empty one, and a repeated row.
    for n, other in enumerate([(1, None, "x", ("c", None)), (2, None, "x", (None, None)), (3, None, None, (None, None))]):
        changed = replica(*[other if i == n else v for i, v in enumerate(same)])
        assert [p[1].month for p in differing_partitions(replica(*same), changed)] == [n + 1]
        assert replica_diff(replica(*same), changed).count() == 2
    assert differing_partitions(replica(*same), replica(*same, same[0])) == [(OPEN, dt.date(2024, 1, 28))]
    moved = replica(*same).selectExpr("id", "a", "b", "named_struct('city', contact.phone, 'phone', contact.city) contact", *COLUMNS.replace(" date", "").split(", ")[2:])
    assert len(differing_partitions(replica(*same), moved)) == 2       # also where a null has become a struct of nulls
