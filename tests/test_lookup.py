"""Rows are kept or dropped by a list of keys without being shuffled, whatever the length of the list."""

from __future__ import annotations

import pytest

from tidemark.operators.lookup import rows_with, rows_without
from tidemark.operators.merge import surviving_open_rows
from tidemark.plans.merge import rows_to_write
from tidemark.spec import DEFAULT_SPEC

from .compare import spark_rows
from .test_merge_safety import DAY, OPEN, increment, months, COLUMNS


@pytest.mark.parametrize("few, bits", [(100, 64), (0, 64), (0, 1 << 20)])
def test_rows_with_and_without_keys(spark, few, bits):
    rows = spark.createDataFrame([(i % 50, i, None if i % 7 == 0 else i % 3) for i in range(200)] + [(None, 1, 1)], "a long, v int, b int")
    keys = spark.createDataFrame([(i, i % 3) for i in range(0, 60, 4)] * 2 + [(None, 1), (7, None)], "a int, b int")
    for kept, how in ((rows_with, "left_semi"), (rows_without, "left_anti")):
        found = kept(rows, keys, ["a", "b"], few, bits)
        assert found.columns == rows.columns
        assert spark_rows(found, rows.columns) == spark_rows(rows.join(keys, ["a", "b"], how), rows.columns)


def test_a_merge_shuffles_only_the_increment(spark):
    stored = spark.createDataFrame([(i, i, DAY, OPEN) for i in range(9)], COLUMNS)
    valid = months(increment(spark, (1, 1)).drop("load_id"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")      # as if the closing keys were many
    try:
        written = rows_to_write(surviving_open_rows(months(stored), valid, [valid.first()["eff_from_month"]], DEFAULT_SPEC), valid, DEFAULT_SPEC)
        plan = written._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 1 and "REBALANCE" in plan
    assert written.count() == 9
