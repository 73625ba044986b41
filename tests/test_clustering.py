"""Files with separate key ranges, and what they are good for."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tidemark.operators.reconcile import multiset_diff
from tidemark.plans.clustering import cluster_by_key, key_ranges
from tidemark.sources.scratch import new_dir
from tidemark.sources.tables import read_replica, write_replica

OPEN, COLUMNS = dt.date(5999, 12, 31), "id long, balance int, eff_from_dt date, eff_to_dt date"


def replica(spark, ids, fmt="parquet"):
    path = new_dir(spark, "clustered")
    rows = spark.createDataFrame([(i, n, dt.date(2020, 1 + n % 2, 5), OPEN) for n, i in enumerate(ids)], COLUMNS)
    rows = rows.selectExpr("*", "last_day(eff_from_dt) eff_from_month", "last_day(eff_to_dt) eff_to_month")
    for part in rows.randomSplit([1.0] * 3, 1):
        write_replica(part, path, fmt)
    return path


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_files_of_a_partition_hold_separate_ranges(spark, fmt):
    rng = random.Random(1)
    # Ids of one row, of several, and of more than a file takes.
    ids = [i for i in range(-300, 300) for _ in range(rng.choice((1, 1, 2, 9, 30)))] + [7] * 200 + [8] * 61 + [9] * 70
    rng.shuffle(ids)
    path = replica(spark, ids, fmt)
    before = read_replica(spark, path, fmt)
    before.write.parquet(copy := new_dir(spark, "before"))
    assert sum(r["overlapping_files"] for r in key_ranges(spark, path, fmt).collect()) > 0
    cluster_by_key(spark, path, fmt, file_rows=60)
    assert multiset_diff(spark.read.schema(before.schema).parquet(copy), read_replica(spark, path, fmt)).isEmpty()
    for r in key_ranges(spark, path, fmt).collect():
        assert r["overlapping_files"] == 0 and r["ids"] <= 600 and 3 < r["files"] <= 1 + 2 * r["rows"] / 60
    held = Counter()
    for r in spark.read.format(fmt).load(path).selectExpr("id", "_metadata.file_path f").collect():
        held[r["f"], r["id"]] += 1
    sizes, kinds = Counter(), Counter(f for f, _ in held)
    for (f, _), n in held.items():
        sizes[f] += n
    assert all(n <= 60 or kinds[f] == 1 for f, n in sizes.items())


def test_one_history_is_found_in_one_file_of_each_partition(spark):
    path = replica(spark, [i % 500 for i in range(4000)])
    cluster_by_key(spark, path, file_rows=100)
    files = spark.read.parquet(path).where("id = 77").selectExpr("_metadata.file_path f", "eff_from_month m").distinct().collect()
    assert len(files) == len({r["m"] for r in files})
