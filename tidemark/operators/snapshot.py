"""Deriving an SCD2 increment from a full extract of the source system.

The extract holds the current state of every entity still in the source.
Compared with the replica's current versions it yields closing rows (changed
or deleted entities), successors (changed entities) and open rows (new
entities).  Entities that either side delivers ambiguously -- two different
rows for one key -- are skipped and reported, never guessed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import differs, month_end, qcol
from tidemark.operators.history import PAYLOAD_COLUMNS
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

WORD_BITS = 63      # extracts for each bigint of bits; the sign is left out


def _single(df: DataFrame, keys: list[str], value_cols: list[str], tag: str) -> DataFrame:
    """Per key: ``_{tag}_n`` is 1 when all its rows are equal and 2 when they
    differ, and ``_{tag}`` the row as a struct.

    The smallest and largest row of each key (struct ordering, nulls
    included) are equal exactly when the key has one distinct row, so one
    aggregation with bounded state per key decides it; partial aggregation
    collapses repeats before the shuffle."""
    row = F.struct(*[qcol(c) for c in value_cols])
    g = df.groupBy(*[qcol(c) for c in keys]).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return g.select(
        *keys,
        F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.lit(1)).otherwise(F.lit(2)).alias(f"_{tag}_n"),
        F.col("_lo").alias(f"_{tag}"),
    )


def compare_snapshot(
    current: DataFrame,
    source: DataFrame,
    payload: Sequence[str] = PAYLOAD_COLUMNS,
    updated_at: str = "updated_at",
    spec: Scd2Spec = DEFAULT_SPEC,
) -> DataFrame:
    """Full outer join, on the key, of single current rows and single source
    rows, with ``_cur_n``/``_src_n`` counts and ``_cur``/``_src`` structs."""
    k = list(spec.keys)
    values = [*payload, updated_at]
    cur = _single(current, k, [*values, spec.valid_from], "cur")
    src = _single(source, k, values, "src")
    return cur.join(src, k, "full")


def ambiguous_keys(compared: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Keys skipped because the current rows or the source rows disagree
    (``current_rows``/``source_rows``: 0 absent, 1 one distinct row, 2 several)."""
    return compared.where((F.col("_cur_n") > 1) | (F.col("_src_n") > 1)).select(
        *spec.keys,
        F.coalesce(F.col("_cur_n"), F.lit(0)).alias("current_rows"),
        F.coalesce(F.col("_src_n"), F.lit(0)).alias("source_rows"),
    )


def increment_from_snapshot(
    base: DataFrame,
    source: DataFrame,
    snapshot_date,
    payload: Sequence[str] = PAYLOAD_COLUMNS,
    updated_at: str = "updated_at",
    spec: Scd2Spec = DEFAULT_SPEC,
) -> DataFrame:
    """The increment that brings the replica's current versions to the state
    of the extract taken on ``snapshot_date`` (S):

    * changed entity: a closing row (the current row ending S - 1) and a
      successor (the source values, from S, open);
    * entity absent from the extract: a closing row;
    * entity new in the extract: an open row from S.

    ``updated_at`` comes from the row used.  Columns: key, payload,
    ``updated_at``, then the validity dates.
    """
    k = list(spec.keys)
    vf, vt = spec.valid_from, spec.valid_to
    current = base.where(qcol(vt) == F.lit(spec.open_end))
    c = compare_snapshot(current, source, payload, updated_at, spec)
    s = F.lit(snapshot_date).cast("date")
    single_cur = F.col("_cur_n") == 1
    single_src = F.col("_src_n") == 1
    ok = F.coalesce(F.col("_cur_n"), F.lit(1)) == 1
    ok = ok & (F.coalesce(F.col("_src_n"), F.lit(1)) == 1)
    changed = differs([(F.col("_cur")[p], F.col("_src")[p]) for p in payload])
    values = [*payload, updated_at]

    def row(src: str, start, end):
        return F.struct(
            *[F.col(kk).alias(kk) for kk in k],
            *[F.col(src)[v].alias(v) for v in values],
            start.cast("date").alias(vf),
            end.cast("date").alias(vt),
        )

    closing = row("_cur", F.col("_cur")[vf], F.date_sub(s, 1))
    successor = row("_src", s, F.lit(spec.open_end))
    close_it = single_cur & (F.col("_src_n").isNull() | (single_src & changed))
    open_it = single_src & (F.col("_cur_n").isNull() | changed)
    arr = F.filter(F.array(F.when(close_it, closing), F.when(open_it, successor)), lambda x: x.isNotNull())
    return c.where(ok).select(F.explode(arr).alias("_r")).select("_r.*")


def _numbers(bits: Column, first: int) -> Column:
    """The places of the bits that are set, counted from ``first``."""
    return F.filter(F.sequence(F.lit(first), F.lit(first + WORD_BITS - 1)), lambda n: F.getbit(bits, n - first) == 1)


def history_from_extracts(extracts: DataFrame, dates: Sequence, extract_date: str = "extract_date", updated_at: str = "updated_at",
                          spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """A type-2 history from full extracts alone, for a source that never kept one.

    ``extracts`` has the rows of all extracts with the date of theirs, ``dates``
    the dates of all extracts, also of empty ones.  Consecutive extracts that
    hold an entity with equal values make one version: from the first of them
    to the day before the next extract, or open if the last extract has it.  Only ``updated_at``
    may differ; it comes from the last of them.  An entity that was missing starts anew when it returns.

    Repeated rows of an extract count once.  If an extract has different rows for an entity,
    the one updated last counts (of several, the greatest).  Rows without key or with another date are left out.
    """
    k, dates = list(spec.keys), sorted(set(dates))
    values = [c for c in extracts.columns if c not in (*k, extract_date, updated_at, spec.valid_from, spec.valid_to, *spec.month_columns)]
    on = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    rows = extracts.dropna(subset=k).select(*[qcol(c) for c in k], F.struct(*[qcol(c) for c in values]).alias("_v"), qcol(updated_at).alias("_u"),
                                            (F.array_position(on, qcol(extract_date).cast("date")) - 1).cast("int").alias("_n")).where("_n >= 0")
    # Equal rows of an entity become one, with a bit for each extract that has them: what is sorted grows with the versions, not with the extracts.
    words = {f"_b{w}": w for w in range(0, max(1, len(dates)), WORD_BITS)}
    bit = lambda w: F.when(F.col("_n").between(w, w + WORD_BITS - 1), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_n") - w))
    rows = rows.groupBy(*k, "_v", "_u").agg(*[F.coalesce(F.bit_or(bit(w)), F.lit(0)).alias(b) for b, w in words.items()])
    greater = Window.partitionBy(*k).orderBy(F.desc("_u"), F.desc("_v")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"{b}_taken": F.coalesce(F.bit_or(b).over(greater), F.lit(0)) for b in words})
    at = [_numbers(F.col(b).bitwiseAND(F.bitwise_not(f"{b}_taken")), w) for b, w in words.items()]
    rows = rows.select(*[qcol(c) for c in k], "_v", "_u", F.concat(*at).alias("_at"))
    begins = F.filter("_at", lambda n, i: ~F.get("_at", i - 1).eqNullSafe(n - 1))
    ends = F.filter("_at", lambda n, i: ~F.get("_at", i + 1).eqNullSafe(n + 1))
    rows = rows.select(*[qcol(c) for c in k], "_v", "_u", F.explode(F.arrays_zip(begins.alias("first"), ends.alias("last"))).alias("_span"))
    # Rows that differ in updated_at alone go on as one version.
    rows = rows.select(*[qcol(c) for c in k], "_v", "_u", F.col("_span.first").alias("_first"), F.col("_span.last").alias("_end"))
    order = Window.partitionBy(*k).orderBy("_first")
    goes_on = (F.lag("_end").over(order) == F.col("_first") - 1) & F.lag("_v").over(order).eqNullSafe(F.col("_v"))
    rows = rows.withColumn("_new", ~F.coalesce(goes_on, F.lit(False)))
    start = F.max(F.when(F.col("_new"), F.col("_first"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    last = F.coalesce(F.lead("_new").over(order), F.lit(True))
    runs = rows.withColumns({"_start": start, "_last": last}).where("_last")
    begin = F.get(on, F.col("_start"))
    end = F.coalesce(F.date_sub(F.get(on, F.col("_end") + 1), 1), F.lit(spec.open_end))
    made = {updated_at: F.col("_u"), spec.valid_from: begin, spec.valid_to: end, spec.from_month: month_end(begin), spec.to_month: month_end(end)}
    kept = [c for c in extracts.columns if c in (*k, *values, updated_at)]
    return runs.select(*[qcol(c) if c in k else made.get(c, F.col("_v").getField(c)).alias(c) for c in kept],
                       *[made[c].alias(c) for c in (spec.valid_from, spec.valid_to, spec.from_month, spec.to_month)])


def deleted_entities(base: DataFrame, source: DataFrame, column: str = "acct_no", spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Entities with an open base row and no row at all in the extract."""
    k = list(spec.keys)
    open_rows = base.where(qcol(spec.valid_to) == F.lit(spec.open_end)).select(*[qcol(c) for c in k], qcol(column))
    return open_rows.join(source.select(*[qcol(c) for c in k]), k, "left_anti").groupBy(*k).agg(F.min(column).alias(column))
