"""The SCD2 merge rule as DataFrame transforms.

For one increment::

    closing = valid increment rows whose end date is not the sentinel
    result  = replica rows, less the open ones whose version key equals a
              closing row's (all copies), UNION ALL every valid increment row

Applying several increments in turn is the same as tagging every row with
the sequence number of the load that wrote it (0 for the replica) and
removing an open row exactly when a *later* load holds a closing row for its
version key.  :func:`apply_increments` computes that with one aggregation of
the closing keys and one join of the open rows, whatever the number of loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_open, qcol
from tidemark.operators.increment import closing_keys
from tidemark.operators.lookup import rows_without, short_list
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

_SEQ = "_tm_seq"
_CLOSE_SEQ = "_tm_close_seq"
_MATCHED = "_tm_matched"


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def collect_months(keys: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> list:
    """Touched start months, ascending, as Python dates.

    The list is bounded by the number of months in the calendar, not by the
    data, and turns into a partition filter on the replica scan.
    """
    return sorted(r[0] for r in keys.select(spec.from_month).distinct().collect())


def open_rows(target: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    return target.where(is_open(spec))


def touched_open_rows(target: DataFrame, months: Sequence, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Open rows of the touched start months: both filters are on partition
    columns, so only those directories are listed and read."""
    return target.where(is_open(spec) & qcol(spec.from_month).isin(list(months)))


def surviving_open_rows(target: DataFrame, keys: DataFrame, months: Sequence, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Open rows of touched months that no closing key matches.

    Null keys never match and repeated closing keys change nothing.  The rows
    that stay aren't shuffled, so they come in the order of their files.
    """
    return rows_without(touched_open_rows(target, months, spec), keys, spec.version_key)


def union_versions(survivors: DataFrame, prepared_valid: DataFrame) -> DataFrame:
    """What a touched-partition rewrite writes: survivors plus every valid
    increment row, repeats kept."""
    return survivors.unionByName(prepared_valid.select(*survivors.columns))


def _matched_flags(touched: DataFrame, keys: DataFrame, spec: Scd2Spec) -> DataFrame:
    k = keys.select(*[qcol(c) for c in spec.version_key]).distinct().withColumn(_MATCHED, F.lit(True))
    return touched.join(short_list(k), spec.version_key, "left").withColumn(_MATCHED, F.coalesce(F.col(_MATCHED), F.lit(False)))


def effects_by_month(target: DataFrame, keys: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> list:
    """For each start month of ``target``, open rows read from files, how many
    rows a closing key matches (``removed``) and how many stay (``remain``).

    ``files`` names the files that lose rows if they are less than half of the
    month's, else it is null; ``rewritten`` are the rows that stay in files
    to be written anew.  Reads key columns only.
    """
    narrow = target.select(*[qcol(c) for c in spec.version_key], qcol(spec.from_month), F.col("_metadata.file_name").alias("_file"))
    by_file = _matched_flags(narrow, keys, spec).groupBy(spec.from_month, "_file").agg(
        F.count_if(F.col(_MATCHED)).alias("gone"), F.count_if(~F.col(_MATCHED)).alias("stay"))
    hit = F.col("gone") > 0
    months = by_file.groupBy(spec.from_month).agg(
        F.sum("gone").alias("removed"), F.sum("stay").alias("remain"), F.count_if(hit).alias("hit"), F.count("*").alias("all"),
        F.coalesce(F.sum(F.when(hit, F.col("stay"))), F.lit(0)).alias("in_hit"), F.collect_list(F.when(hit, F.col("_file"))).alias("names"))
    few = F.col("hit") * 2 < F.col("all")
    return months.select(qcol(spec.from_month).alias("month"), "removed", "remain", F.when(few, F.col("names")).alias("files"),
                         F.when(few, F.col("in_hit")).otherwise(F.col("remain")).alias("rewritten")).where("removed > 0").collect()


def emptied_partitions(target: DataFrame, keys: DataFrame, months: Sequence, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Touched open partitions in which every row is matched by a closing key.

    A dynamic overwrite with the survivors cannot remove them (there is
    nothing to write there), so a merge must drop them explicitly.
    """
    touched = touched_open_rows(target, months, spec).select(*[qcol(c) for c in spec.version_key], qcol(spec.from_month))
    return (
        _matched_flags(touched, keys, spec)
        .groupBy(spec.from_month)
        .agg(F.count_if(~F.col(_MATCHED)).alias("_left"))
        .where(F.col("_left") == 0)
        .select(spec.from_month)
    )


def partition_effects(target: DataFrame, prepared_valid: DataFrame, months: Sequence, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Dry run of a merge, per partition it would write.

    ``removed_rows`` are open rows matched by a closing key; ``surviving_rows``
    the other rows of a partition that loses rows (0 elsewhere);
    ``appended_rows`` the increment rows filed there.  ``action`` is ``drop``,
    ``rewrite`` or ``append``.  Partitions that neither lose nor gain rows are
    omitted.  Nothing is written.
    """
    to_m, from_m = spec.to_month, spec.from_month
    keys = closing_keys(prepared_valid, spec)
    touched = touched_open_rows(target, months, spec).select(
        *[qcol(c) for c in spec.version_key], qcol(to_m), qcol(from_m)
    )
    effects = (
        _matched_flags(touched, keys, spec)
        .groupBy(to_m, from_m)
        .agg(F.count_if(F.col(_MATCHED)).alias("removed_rows"), F.count_if(~F.col(_MATCHED)).alias("_others"))
        .where(F.col("removed_rows") > 0)
        .select(to_m, from_m, "removed_rows", F.col("_others").alias("surviving_rows"))
    )
    appended = prepared_valid.groupBy(to_m, from_m).agg(F.count(F.lit(1)).alias("appended_rows"))
    j = effects.join(appended, [to_m, from_m], "full")
    removed = F.coalesce(F.col("removed_rows"), F.lit(0))
    surviving = F.coalesce(F.col("surviving_rows"), F.lit(0))
    return j.select(
        to_m,
        from_m,
        removed.cast("bigint").alias("removed_rows"),
        surviving.cast("bigint").alias("surviving_rows"),
        F.coalesce(F.col("appended_rows"), F.lit(0)).cast("bigint").alias("appended_rows"),
        F.when((removed > 0) & (surviving == 0), F.lit("drop"))
        .when(removed > 0, F.lit("rewrite"))
        .otherwise(F.lit("append"))
        .alias("action"),
    )


def apply_increments(target: DataFrame, increments: Sequence[DataFrame], spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """The replica after merging each prepared, valid increment in turn.

    ``increments`` are already in the replica's columns (see
    :func:`tidemark.operators.increment.prepare_increment`) and hold valid
    rows only.  Closed rows pass straight through; open rows are joined once
    against the latest load that closes their version key and kept unless a
    later load closes them.  The join side is de-duplicated, so no row is
    multiplied.
    """
    cols = target.columns
    if not increments:
        return target
    tagged = [target.withColumn(_SEQ, F.lit(0))] + [
        inc.select(*[qcol(c) for c in cols]).withColumn(_SEQ, F.lit(i + 1)) for i, inc in enumerate(increments)
    ]
    closes = union_all(
        [closing_keys(inc, spec).select(*[qcol(c) for c in spec.version_key]).withColumn(_SEQ, F.lit(i + 1)) for i, inc in enumerate(increments)]
    )
    latest_close = closes.groupBy(*spec.version_key).agg(F.max(_SEQ).alias(_CLOSE_SEQ))

    rows = union_all(tagged)
    closed = rows.where(~is_open(spec))
    current = (
        rows.where(is_open(spec))
        .join(latest_close, spec.version_key, "left")
        .where(F.col(_CLOSE_SEQ).isNull() | (F.col(_CLOSE_SEQ) <= F.col(_SEQ)))
    )
    return closed.select(*[qcol(c) for c in cols]).unionByName(current.select(*[qcol(c) for c in cols]))


SEQ_COLUMN = _SEQ
UNTIL_COLUMN = "_tm_until"


def open_row_lifetimes(target: DataFrame, increments: Sequence[DataFrame], spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Every open row of the replica and of the increments, with the load
    that wrote it (``_tm_seq``: 0 for the replica, i for the i-th increment)
    and the first later load that closes it (``_tm_until``, null if none).

    The open rows after load i are those with ``_tm_seq <= i`` and
    ``_tm_until`` null or above i, so one pass gives the state after every
    load.  The closing loads of a version key are gathered per key (at most
    one entry per load), then joined once to the open rows.
    """
    cols = target.columns
    tagged = [target.withColumn(_SEQ, F.lit(0))] + [
        inc.select(*[qcol(c) for c in cols]).withColumn(_SEQ, F.lit(i + 1)) for i, inc in enumerate(increments)
    ]
    opens = union_all(tagged).where(is_open(spec))
    if not increments:
        return opens.withColumn(UNTIL_COLUMN, F.lit(None).cast("int"))
    closes = union_all(
        [closing_keys(inc, spec).select(*[qcol(c) for c in spec.version_key]).withColumn(_SEQ, F.lit(i + 1)) for i, inc in enumerate(increments)]
    )
    by_key = closes.groupBy(*spec.version_key).agg(F.array_sort(F.collect_set(_SEQ)).alias("_tm_closers"))
    j = opens.join(by_key, spec.version_key, "left")
    later = F.filter(F.col("_tm_closers"), lambda x: x > F.col(_SEQ))
    return j.select(*[qcol(c) for c in cols], F.col(_SEQ), F.element_at(later, 1).alias(UNTIL_COLUMN))


def open_rows_after(lifetimes: DataFrame, step: int) -> DataFrame:
    """Open rows after the ``step``-th load, from :func:`open_row_lifetimes`."""
    alive = (F.col(_SEQ) <= F.lit(step)) & (F.col(UNTIL_COLUMN).isNull() | (F.col(UNTIL_COLUMN) > F.lit(step)))
    return lifetimes.where(alive).drop(_SEQ, UNTIL_COLUMN)


def change_feed(target: DataFrame, loads: Sequence[tuple[int, DataFrame]], spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """What merging each load in turn removes (``change`` is ``delete``) and
    appends (``insert``), with the load's id and the replica's columns.

    ``loads`` are pairs of an id and its prepared, valid rows.  A copy of the
    replica that applies the feed load by load, deletes first, stays equal to it.
    """
    cols = [qcol(c) for c in target.columns]
    ids = F.array(*[F.lit(n) for n, _ in loads]).cast("array<bigint>")
    removed = open_row_lifetimes(target, [rows for _, rows in loads], spec).where(F.col(UNTIL_COLUMN).isNotNull())
    feed = [removed.select(F.get(ids, F.col(UNTIL_COLUMN) - 1).alias(spec.load_id), F.lit("delete").alias("change"), *cols)]
    feed += [rows.select(F.lit(n).cast("bigint").alias(spec.load_id), F.lit("insert").alias("change"), *cols) for n, rows in loads]
    return union_all(feed)
