"""Jobs whose result has no fixed SQL: checked against exact brute-force
answers or against what they promise."""

from __future__ import annotations

import math

import pytest

from tidemark import oracles, runs

from .conftest import data_root, duck_over


@pytest.fixture(scope="module", params=("sf0.001", "odd"))
def folder(request):
    return f"{data_root()}/{request.param}"


def test_approx_distinct_ids_within_five_percent(spark, folder):
    con = duck_over(folder)
    exact = dict(con.sql(oracles.FIRST + "\nSELECT eff_from_month, count(DISTINCT id) FROM m1 GROUP BY 1").fetchall())
    got = {r.eff_from_month: r.approx_ids for r in runs.approx_distinct_ids_per_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_approx_quantiles_have_bounded_rank_error(spark, folder):
    con = duck_over(folder)
    sql = oracles.FIRST + (
        "\nSELECT lower(trim(segment)) AS s, list(CAST(balance AS DOUBLE) ORDER BY balance) FROM m1 "
        "WHERE eff_to_month = DATE '5999-12-31' AND balance IS NOT NULL GROUP BY 1"
    )
    groups = dict(con.sql(sql).fetchall())
    rows = runs.approx_balance_quantiles(spark, folder).collect()
    assert {r.segment for r in rows} == set(groups)
    for r in rows:
        values = groups[r.segment]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.segment, q, v, lo, hi, n)


def test_schema_check_lists_every_column(spark, folder):
    rows = {r.column: r for r in runs.increment_schema_check(spark, folder).collect()}
    assert rows["eff_from_month"].action == "derive" and rows["eff_to_month"].action == "derive"
    assert rows["load_id"].action == "drop" and rows["loaded_at"].action == "drop"
    assert rows["balance"].action == "keep" and rows["balance"].target_type == "decimal(18,2)"
    assert rows["contact"].increment_type == "struct<city:string,phone:string,email:string>"
    assert not [r for r in rows.values() if r.action in ("missing", "cast")]


def test_schema_check_cast_and_missing(spark):
    from tidemark.operators.increment import schema_actions

    target = spark.createDataFrame([], "id bigint, v string, eff_from_dt date, eff_to_dt date, eff_from_month date, eff_to_month date").schema
    inc = spark.createDataFrame([], "id int, eff_from_dt date, eff_to_dt string, extra double").schema
    acts = {r[0]: r[3] for r in schema_actions(target, inc)}
    assert acts == {"id": "cast", "v": "missing", "eff_from_dt": "keep", "eff_to_dt": "cast",
                    "eff_from_month": "derive", "eff_to_month": "derive", "extra": "drop"}


def test_format_codec_study(spark, folder):
    base_rows = runs.table(spark, folder, runs.BASE).count()
    rows = runs.format_codec_study(spark, folder).collect()
    assert {(r.format, r.codec) for r in rows} == {("parquet", "snappy"), ("parquet", "zstd"), ("orc", "snappy"), ("orc", "zstd")}
    for r in rows:
        assert r.rows == base_rows and r.files > 0 and r.bytes > 0 and r.seconds > 0


def test_written_files_carry_the_codec(spark, folder):
    from tidemark.sources import files
    from tidemark.sources.scratch import new_dir
    from tidemark.plans.load import write_compressed

    base = runs.table(spark, folder, runs.BASE)
    for fmt, codec in (("parquet", "zstd"), ("orc", "snappy"), ("parquet", "lz4")):
        path = write_compressed(base, new_dir(spark, "codec"), fmt, codec)
        names = [f.path.rsplit("/", 1)[1] for f in files.data_files(spark, path)]
        assert names and all(f".{codec}" in n for n in names), (fmt, codec, names[:3])


def test_tuning_advice_covers_each_load(spark, folder):
    rows = runs.learned_merge_tuning(spark, folder).collect()
    loads = {r.load_id for r in runs.table(spark, folder, runs.INCR).select("load_id").distinct().collect()}
    assert {r.load_id for r in rows} == loads
    for r in rows:
        assert r.strategy in ("dynamic", "staged") and r.expected_seconds > 0
        assert r.shuffle_partitions >= 1 and 0.0 <= r.rewrite_fraction <= 1.0 and not math.isnan(r.rewrite_fraction)
