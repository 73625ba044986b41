"""Preparing, validating and classifying an increment before it is merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions import (
    invalid_reason,
    is_closed_end,
    is_valid,
    month_end,
    qcol,
    sql_type,
    utc_date,
)
from tidemark.spec import DEFAULT_SPEC, Scd2Spec


class SchemaMismatchError(ValueError):
    """The increment lacks a column the replica needs."""


REASON_COLUMN = "reason"


def schema_actions(target: StructType, increment: StructType, spec: Scd2Spec = DEFAULT_SPEC) -> list[tuple]:
    """Match two schemas by exact column name.

    Returns ``(column, target_type, increment_type, action)`` for every name in
    either schema: ``derive`` for the month columns, ``keep`` for equal types,
    ``cast`` for different types, ``drop`` for increment-only columns and
    ``missing`` for replica columns the increment lacks.
    """
    t = {f.name: f.dataType for f in target.fields}
    i = {f.name: f.dataType for f in increment.fields}
    names = [f.name for f in target.fields] + [f.name for f in increment.fields if f.name not in t]
    out = []
    for n in names:
        tt, it = t.get(n), i.get(n)
        if n in spec.month_columns and tt is not None:
            action = "derive"
        elif tt is not None and it is not None:
            action = "keep" if tt == it else "cast"
        elif tt is None:
            action = "drop"
        else:
            action = "missing"
        out.append((n, sql_type(tt), sql_type(it), action))
    return out


SCHEMA_ACTION_SCHEMA = StructType(
    [
        StructField("column", StringType()),
        StructField("target_type", StringType()),
        StructField("increment_type", StringType()),
        StructField("action", StringType()),
    ]
)


def schema_check(spark: SparkSession, target: StructType, increment: StructType, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """:func:`schema_actions` as a DataFrame (one row per column name)."""
    return spark.createDataFrame(schema_actions(target, increment, spec), SCHEMA_ACTION_SCHEMA)


def require_columns(target: StructType, increment: StructType, spec: Scd2Spec = DEFAULT_SPEC) -> None:
    """Raise before any write when the increment lacks a replica column."""
    missing = [r[0] for r in schema_actions(target, increment, spec) if r[3] == "missing"]
    if missing:
        raise SchemaMismatchError(f"increment lacks replica columns: {missing}")


def prepare_increment(increment: DataFrame, target: StructType, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Bring increment rows to the replica schema.

    Columns are the replica's, in its order, matched by name and cast to the
    replica's type where they differ; extra columns are dropped; both month
    columns are derived from the validity dates.  No row is filtered.
    """
    require_columns(target, increment.schema, spec)
    have = {f.name: f.dataType for f in increment.schema.fields}
    cols = []
    for f in target.fields:
        if f.name == spec.from_month:
            c = month_end(qcol(spec.valid_from).cast(target[spec.valid_from].dataType))
        elif f.name == spec.to_month:
            c = month_end(qcol(spec.valid_to).cast(target[spec.valid_to].dataType))
        else:
            c = qcol(f.name)
            if have[f.name] != f.dataType:
                c = c.cast(f.dataType)
        cols.append(c.cast(f.dataType).alias(f.name) if f.name in spec.month_columns else c.alias(f.name))
    return increment.select(*cols)


def with_reason(increment: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """The increment with a ``reason`` column: the first rule a row breaks,
    null for valid rows."""
    return increment.withColumn(REASON_COLUMN, invalid_reason(spec))


def invalid_rows(increment: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Rows that must not be merged, all columns plus ``reason``."""
    return with_reason(increment, spec).where(F.col(REASON_COLUMN).isNotNull())


def valid_rows(increment: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    return increment.where(is_valid(spec))


def closing_rows(valid: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Valid rows whose end date is a real date: they close a version."""
    return valid.where(is_closed_end(spec))


def closing_keys(valid: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Version key and start month of every closing row, repeats kept."""
    return closing_rows(valid, spec).select(
        *[qcol(k) for k in spec.version_key],
        month_end(qcol(spec.valid_from)).alias(spec.from_month),
    )


def touched_months(keys: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Distinct start months of closing keys, ascending."""
    return keys.select(spec.from_month).distinct().orderBy(spec.from_month)


def late_rows(increment: DataFrame, lag_days: int = 31, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Valid rows that arrive more than ``lag_days`` after they take effect.

    ``lag`` is the UTC calendar date of ``loaded_at`` minus the start date.
    """
    lag = F.datediff(utc_date(qcol(spec.loaded_at)), qcol(spec.valid_from))
    return (
        valid_rows(increment, spec)
        .select(
            *[qcol(k) for k in spec.keys],
            qcol(spec.load_id),
            qcol(spec.loaded_at),
            qcol(spec.valid_from),
            qcol(spec.valid_to),
            lag.alias("lag"),
        )
        .where(F.col("lag") > F.lit(lag_days))
    )


def duplicate_rows(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies.

    Grouping on every column treats nulls as equal and compares nested
    values field by field.  Partial aggregation runs before the shuffle, so a
    row repeated many times costs one shuffled record per map task.
    """
    cols = [qcol(c) for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_column)).where(F.col(count_column) > 1)


# Row roles of an increment, in the order they are tested.
KIND_INVALID = "invalid"
KIND_CLOSING = "closing"
KIND_INTERIM = "interim"
KIND_ORPHAN = "orphan_closing"
KIND_NEW = "new_entity"
KIND_SUCCESSOR = "successor"
KIND_UNPAIRED = "unpaired_open"


def classify_rows(increment: DataFrame, base: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Every increment row with its role, first that applies:

    * ``invalid`` -- breaks a validity rule;
    * ``closing`` -- closed, and its version key names an open base row;
    * ``interim`` -- closed, and another valid closed row of the entity ends
      the day before it starts (the middle of a double change);
    * ``orphan_closing`` -- any other closed row;
    * ``new_entity`` -- open, and the entity has no base row at all;
    * ``successor`` -- open, and a valid closed row of the entity ends the day
      before it starts;
    * ``unpaired_open`` -- any other open row.

    Three equi-joins against de-duplicated keys; no join multiplies rows.
    """
    keys = list(spec.keys)
    vf, vt = spec.valid_from, spec.valid_to
    flagged = with_reason(increment, spec).withColumn("_closed", is_closed_end(spec))

    open_base = (
        base.where(qcol(vt) == F.lit(spec.open_end))
        .select(*[qcol(c) for c in spec.version_key])
        .distinct()
        .withColumn("_open_match", F.lit(True))
    )
    base_ids = base.select(*[qcol(k) for k in keys]).distinct().withColumn("_known", F.lit(True))
    # Valid closed rows, keyed by (entity, day after their end): a row that
    # starts on that day has a predecessor ending the day before.
    ends = (
        flagged.where(F.col(REASON_COLUMN).isNull() & F.col("_closed"))
        .select(*[qcol(k) for k in keys], F.date_add(qcol(vt), 1).alias(vf))
        .groupBy(*keys, vf)
        .agg(F.count(F.lit(1)).alias("_pred"))
    )
    # The two joins on (key, start) share one partitioning; the join on the
    # key alone comes last.
    j = (
        flagged.join(open_base, spec.version_key, "left")
        .join(ends, [*keys, vf], "left")
        .join(base_ids, keys, "left")
    )
    valid = F.col(REASON_COLUMN).isNull()
    closed = F.col("_closed")
    self_pred = F.when(valid & closed & (F.date_add(qcol(vt), 1) == qcol(vf)), 1).otherwise(0)
    preds = F.coalesce(F.col("_pred"), F.lit(0))
    kind = (
        F.when(~valid, F.lit(KIND_INVALID))
        .when(closed & F.coalesce(F.col("_open_match"), F.lit(False)), F.lit(KIND_CLOSING))
        .when(closed & ((preds - self_pred) > 0), F.lit(KIND_INTERIM))
        .when(closed, F.lit(KIND_ORPHAN))
        .when(~F.coalesce(F.col("_known"), F.lit(False)), F.lit(KIND_NEW))
        .when(preds > 0, F.lit(KIND_SUCCESSOR))
        .otherwise(F.lit(KIND_UNPAIRED))
    )
    return j.withColumn("kind", kind).drop("_closed", "_open_match", "_known", "_pred", REASON_COLUMN)


def increment_profile(classified: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Rows and distinct non-null entities per load and role."""
    return classified.groupBy(spec.load_id, "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(*[qcol(k) for k in spec.keys]).alias("distinct_ids"),
    )


def new_entity_rows(valid: DataFrame, base: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Valid increment rows whose entity has no base row at all."""
    return valid.join(base.select(*[qcol(k) for k in spec.keys]), list(spec.keys), "left_anti")


def orphan_closing_rows(valid: DataFrame, base: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Closing rows that match no open base version, flagged with whether the
    entity is known to the base at all."""
    open_keys = base.where(qcol(spec.valid_to) == F.lit(spec.open_end)).select(*[qcol(c) for c in spec.version_key])
    ids = base.select(*[qcol(k) for k in spec.keys]).distinct().withColumn("known_id", F.lit(True))
    cols = valid.columns
    return (
        closing_rows(valid, spec)
        .join(open_keys, spec.version_key, "left_anti")
        .join(ids, list(spec.keys), "left")
        .select(*[qcol(c) for c in cols], F.coalesce(F.col("known_id"), F.lit(False)).alias("known_id"))
    )
