"""Data-quality findings on replicas and increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import is_open, month_end, qcol
from tidemark.spec import DEFAULT_SPEC, Scd2Spec


def month_column_mismatch(df: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose stored month columns are not the month ends of their dates;
    such rows sit in the wrong partition and escape partition pruning."""
    bad = ~qcol(spec.from_month).eqNullSafe(month_end(qcol(spec.valid_from))) | ~qcol(spec.to_month).eqNullSafe(
        month_end(qcol(spec.valid_to))
    )
    return df.where(bad)


def multiple_open_versions(replica: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Entities with two or more open rows (copies counted)."""
    return (
        replica.where(is_open(spec))
        .groupBy(*spec.keys)
        .agg(
            F.count(F.lit(1)).alias("open_rows"),
            F.min(spec.valid_from).alias("first_eff_from_dt"),
            F.max(spec.valid_from).alias("last_eff_from_dt"),
        )
        .where(F.col("open_rows") >= 2)
    )


def duplicate_keys(df: DataFrame, key: list[str], count_column: str = "copies") -> DataFrame:
    """Keys held by two or more rows: ``count_column`` rows and
    ``distinct_rows`` different rows among them (every column compared,
    nulls equal).  Two aggregations; the first collapses exact copies."""
    cols = df.columns
    per_row = df.groupBy(*[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*key)
        .agg(F.sum("_n").cast("bigint").alias(count_column), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        .where(F.col(count_column) >= 2)
    )


def _versions(replica: DataFrame, spec: Scd2Spec) -> DataFrame:
    return replica.select(*[qcol(k) for k in spec.keys], qcol(spec.valid_from), qcol(spec.valid_to)).distinct()


def overlapping_versions(replica: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Pairs of distinct versions of one entity whose inclusive ranges overlap.

    A pair (a, b) with a before b (start, then end) overlaps when b starts on
    or before a's end.  For each version, the versions after it that overlap
    it are contiguous in start order, so they are found by a window over the
    entity: the running maximum end of the earlier versions tells which
    versions overlap an earlier one, and only those are paired, through an
    equi-join on the entity restricted to overlapping candidates.
    """
    k = list(spec.keys)
    vf, vt = spec.valid_from, spec.valid_to
    v = _versions(replica, spec)
    order = Window.partitionBy(*k).orderBy(vf, vt)
    prior = order.rowsBetween(Window.unboundedPreceding, -1)
    # Versions that overlap some earlier version, and versions that some later
    # version overlaps.  Only these can be in a pair.
    flagged = (
        v.withColumn("_max_prev_to", F.max(vt).over(prior))
        .withColumn("_is_b", F.coalesce(F.col(vf) <= F.col("_max_prev_to"), F.lit(False)))
        .withColumn("_next_from", F.lead(vf).over(order))
    )
    a = flagged.where(F.col("_next_from").isNotNull() & (F.col("_next_from") <= F.col(vt))).select(
        *k, F.col(vf).alias("from_a"), F.col(vt).alias("to_a")
    )
    b = flagged.where(F.col("_is_b")).select(*k, F.col(vf).alias("from_b"), F.col(vt).alias("to_b"))
    before = (F.col("from_a") < F.col("from_b")) | ((F.col("from_a") == F.col("from_b")) & (F.col("to_a") < F.col("to_b")))
    return a.join(b, k).where(before & (F.col("from_b") <= F.col("to_a"))).select(*k, "from_a", "to_a", "from_b", "to_b")


def version_gaps(replica: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Holes in an entity's history: a version ends and the next later start
    comes more than one day after it."""
    k = list(spec.keys)
    vf, vt = spec.valid_from, spec.valid_to
    starts = replica.select(*[qcol(c) for c in k], qcol(vf)).distinct()
    nxt = starts.withColumn("_next", F.lead(vf).over(Window.partitionBy(*k).orderBy(vf)))
    v = _versions(replica, spec)
    # The smallest start after v's start is the next distinct start value.
    j = v.join(nxt, [*k, vf]).where(F.col("_next").isNotNull())
    return (
        j.select(*k, F.col(vt).alias(vt), F.col("_next").alias("next_eff_from_dt"))
        .where(F.datediff("next_eff_from_dt", vt) > 1)
        .distinct()
        .withColumn("gap_days", (F.datediff("next_eff_from_dt", vt) - 1).cast("int"))
    )
