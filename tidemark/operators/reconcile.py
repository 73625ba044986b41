"""Checks of a merged replica against its inputs.

Counts come from single-pass conditional aggregations (partial aggregation
on every map task, one tiny final step).  Row-level checks sum up hashes of the rows of each
partition, then compare multisets where the sums differ, with one shuffle of tagged rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, MapType, StringType, StructField, StructType

from tidemark.functions import is_closed_end, is_open, qcol
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

CHECK_SCHEMA = StructType(
    [
        StructField("check", StringType()),
        StructField("expected", LongType()),
        StructField("actual", LongType()),
        StructField("ok", BooleanType()),
    ]
)


class ReconcileError(AssertionError):
    pass


def _checks(spark: SparkSession, rows: list[tuple[str, int, int]], fail: bool) -> DataFrame:
    out = [(c, int(e), int(a), int(e) == int(a)) for c, e, a in rows]
    bad = [r for r in out if not r[3]]
    if fail and bad:
        raise ReconcileError(f"reconciliation failed: {bad}")
    return spark.createDataFrame(out, CHECK_SCHEMA)


def replica_counts(replica: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """One row: all rows, open rows and closed rows of a replica."""
    return replica.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_open(spec)).alias("open_rows"),
        F.count_if(~is_open(spec)).alias("closed_rows"),
    )


def reconcile_counts(
    spark: SparkSession,
    base: DataFrame,
    valid_increment: DataFrame,
    replica: DataFrame,
    checks: Sequence[str] = ("open", "closed"),
    fail: bool = False,
    spec: Scd2Spec = DEFAULT_SPEC,
) -> DataFrame:
    """Expected against actual open and closed rows after one merge.

    * open: open base rows plus the distinct entities of valid increment rows
      that the base does not know;
    * closed: closed base rows plus valid closing rows.

    These hold for any base with history; under an all-open base with dense
    ids they reduce to the simpler rules of :func:`reconcile_counts_literal`.
    One aggregation per table.  With ``fail`` a mismatch raises.
    """
    keys = list(spec.keys)
    b = base.agg(
        F.count_if(qcol(spec.valid_to) == F.lit(spec.open_end)).alias("o"),
        F.count_if(~is_open(spec)).alias("c"),
    ).first()
    new_ids = valid_increment.select(*[qcol(k) for k in keys]).join(base.select(*[qcol(k) for k in keys]), keys, "left_anti")
    n_new = new_ids.distinct().count()
    n_closing = valid_increment.where(is_closed_end(spec)).count()
    r = replica_counts(replica, spec).first()
    rows = []
    if "open" in checks:
        rows.append(("open", b["o"] + n_new, r["open_rows"]))
    if "closed" in checks:
        rows.append(("closed", b["c"] + n_closing, r["closed_rows"]))
    return _checks(spark, rows, fail)


def reconcile_counts_literal(spark: SparkSession, base: DataFrame, increment: DataFrame, replica: DataFrame,
                             spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """The simple count checks for a first load into an all-open base with
    entity ids dense from 1 to n: open = n + increment rows with id > n;
    closed = increment rows with a real end date.  No validation; on other
    data ``ok`` may well be false."""
    key = spec.keys[0]
    n = base.count()
    inc = increment.agg(
        F.count_if(qcol(key) > F.lit(n)).alias("new"),
        F.count_if(qcol(spec.valid_to).isNotNull() & (qcol(spec.valid_to) != F.lit(spec.open_end))).alias("closed"),
    ).first()
    r = replica_counts(replica, spec).first()
    return _checks(spark, [("open", n + inc["new"], r["open_rows"]), ("closed", inc["closed"], r["closed_rows"])], False)


def _row_hashes(df: DataFrame, columns: Sequence[str]) -> list:
    """Two hashes of whole rows.  Hash functions pass over nulls, so it is hashed too where they are."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    values = [F.to_json(qcol(c), options) if isinstance(df.schema[c].dataType, (ArrayType, MapType, StructType)) else qcol(c) for c in columns]
    values.append(F.concat(*[qcol(c).isNull().cast("int").cast("string") for c in columns]))
    return [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]


def differing_partitions(a: DataFrame, b: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> list[tuple]:
    """Partitions whose multisets of rows differ, found without moving rows:
    each side is summed up to a row count and two sums of row hashes per
    partition, which don't depend on the order of rows.  Bounded by the calendar."""
    def side(df: DataFrame, sign: int) -> DataFrame:
        sums = [F.lit(1), *_row_hashes(df, a.columns)]
        return df.select(*[qcol(c) for c in spec.partition_columns], *[(F.lit(sign) * x.cast("decimal(20,0)")).cast("decimal(20,0)").alias(f"_{i}") for i, x in enumerate(sums)])

    total = side(a, 1).unionByName(side(b, -1)).groupBy(*spec.partition_columns).agg(*[F.sum(f"_{i}").alias(f"_{i}") for i in range(3)])
    return [tuple(r) for r in total.where("_0 != 0 or _1 != 0 or _2 != 0").select(*spec.partition_columns).collect()]


def _only(df: DataFrame, partitions: list[tuple], spec: Scd2Spec) -> DataFrame:
    """The rows of the given partitions; the other directories aren't read."""
    if not partitions:
        return df.where(F.lit(False))
    pruned, same = df, F.lit(True)
    for c, values in zip(spec.partition_columns, zip(*partitions)):
        known = qcol(c).isin([v for v in set(values) if v is not None])
        pruned = pruned.where(known | qcol(c).isNull() if None in values else known)
        same = same & qcol(c).eqNullSafe(F.col(f"_{c}"))
    listed = df.sparkSession.createDataFrame(partitions, StructType([StructField(f"_{c}", df.schema[c].dataType) for c in spec.partition_columns]))
    return pruned.join(listed, same, "left_semi")


def replica_diff(expected: DataFrame, actual: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """:func:`multiset_diff` of two replicas.  Whole rows are compared only in
    partitions whose hash sums differ, which are found first."""
    hit = differing_partitions(expected, actual, spec)
    return multiset_diff(_only(expected, hit, spec), _only(actual, hit, spec))


def multiset_diff(expected: DataFrame, actual: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows whose number of copies differs between two frames, with
    ``expected_copies`` and ``actual_copies``.  Every column takes part,
    nulls compare equal.  Equal multisets give no rows."""
    cols = list(columns or expected.columns)
    e = expected.select(*[qcol(c) for c in cols]).withColumn("_e", F.lit(1)).withColumn("_a", F.lit(0))
    a = actual.select(*[qcol(c) for c in cols]).withColumn("_e", F.lit(0)).withColumn("_a", F.lit(1))
    return (
        e.unionByName(a)
        .groupBy(*[qcol(c) for c in cols])
        .agg(F.sum("_e").cast("bigint").alias("expected_copies"), F.sum("_a").cast("bigint").alias("actual_copies"))
        .where(F.col("expected_copies") != F.col("actual_copies"))
    )


def compare_partitions(a: DataFrame, b: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Per partition whose multisets of rows differ: rows in each replica and
    the number of rows (counting copies) not matched in the other.  Whole rows
    are compared only in partitions whose hash sums differ."""
    cols, hit = a.columns, differing_partitions(a, b, spec)
    a, b = _only(a, hit, spec), _only(b, hit, spec)
    d = (
        a.select(*[qcol(c) for c in cols]).withColumn("_a", F.lit(1)).withColumn("_b", F.lit(0))
        .unionByName(b.select(*[qcol(c) for c in cols]).withColumn("_a", F.lit(0)).withColumn("_b", F.lit(1)))
        .groupBy(*[qcol(c) for c in cols])
        .agg(F.sum("_a").alias("ca"), F.sum("_b").alias("cb"))
    )
    return (
        d.groupBy(*spec.partition_columns)
        .agg(
            F.sum("ca").cast("bigint").alias("rows_a"),
            F.sum("cb").cast("bigint").alias("rows_b"),
            F.sum(F.abs(F.col("ca") - F.col("cb"))).cast("bigint").alias("differing_rows"),
        )
        .where(F.col("differing_rows") > 0)
    )
