"""Reading the history: point-in-time views, version numbering, changes
between consecutive versions and collapsing versions that change nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import changed_columns, differs, is_open, month_end, qcol, same
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

# Business columns whose change makes a new version (everything but the key,
# the validity dates, their months and updated_at).
PAYLOAD_COLUMNS = (
    "acct_no",
    "party_id",
    "holder_name",
    "segment",
    "status",
    "currency",
    "balance",
    "rate",
    "opened_on",
    "tags",
    "contact",
    "remark",
)

# Columns reported by :func:`version_changes` (the account number is fixed
# per account, so it is not reported).
CHANGE_COLUMNS = PAYLOAD_COLUMNS[1:]


def as_of(replica: DataFrame, day, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Rows in force on ``day``: start on or before it, end on or after it.

    The same bounds on the month columns let a stored replica skip
    partitions; they also hold for rows filed under the first of a month."""
    d = F.lit(day).cast("date")
    months = (qcol(spec.from_month) <= F.last_day(d)) & (qcol(spec.to_month) >= F.trunc(d, "month"))
    return replica.where(months & (qcol(spec.valid_from) <= d) & (qcol(spec.valid_to) >= d))


def entity_history(replica: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Every row with ``version_no`` (dense rank of its start date within the
    entity, from 1) and ``is_current``."""
    w = Window.partitionBy(*spec.keys).orderBy(spec.valid_from)
    return replica.withColumn("version_no", F.dense_rank().over(w).cast("int")).withColumn("is_current", is_open(spec))


def predecessor_pairs(replica: DataFrame, columns: Sequence[str], spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Pairs (p, r) of distinct rows of one entity where p starts on the
    greatest start date below r's.

    The distinct rows of each (entity, start) are gathered with
    ``collect_set`` -- partial aggregation drops exact copies before the
    shuffle -- and a ``lag`` window over the entity's starts hands each group
    the group before it; exploding both gives the pairs.  The input is
    computed once.  Columns of r keep their names, those of p are prefixed
    ``p_``.
    """
    k = list(spec.keys)
    vf = spec.valid_from
    cols = replica.columns
    groups = replica.groupBy(*[qcol(c) for c in k], qcol(vf)).agg(
        F.collect_set(F.struct(*[qcol(c) for c in cols])).alias("_rows")
    )
    w = Window.partitionBy(*k).orderBy(vf)
    linked = groups.withColumn("_prev_rows", F.lag("_rows").over(w)).where(F.col("_prev_rows").isNotNull())
    pairs = linked.select(*k, F.explode("_rows").alias("_r"), "_prev_rows").select(
        *k, "_r", F.explode("_prev_rows").alias("_p")
    )
    return pairs.select(
        *k,
        F.col("_p")[vf].alias("prev_" + vf),
        F.col("_r")[vf].alias(vf),
        *[F.col("_r")[c].alias(c) for c in columns],
        *[F.col("_p")[c].alias("p_" + c) for c in columns],
    )


def version_changes(replica: DataFrame, columns: Sequence[str] = CHANGE_COLUMNS, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """For each (predecessor, version) pair, the business columns that differ,
    in column order (null equals null, text compared exactly)."""
    p = predecessor_pairs(replica, columns, spec)
    pairs = [(qcol("p_" + c), qcol(c)) for c in columns]
    return p.select(
        *spec.keys, "prev_" + spec.valid_from, spec.valid_from, changed_columns(list(columns), pairs).alias("changed_columns")
    )


def status_transitions(replica: DataFrame, status: str = "status", spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Counts of status changes between consecutive versions (null statuses
    kept; 'ACTIVE' and 'active' differ)."""
    p = predecessor_pairs(replica, [status], spec)
    return (
        p.where(~same(qcol("p_" + status), qcol(status)))
        .groupBy(F.col("p_" + status).alias("from_status"), F.col(status).alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def collapse_noop_versions(replica: DataFrame, columns: Sequence[str] = PAYLOAD_COLUMNS, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Merge chains of consecutive versions that change nothing but dates and
    ``updated_at`` into their first version, ending where the chain ends.

    Works on distinct rows.  A chain link is a row that starts the day after
    the previous row (in start order) ends, with equal business columns.
    Entities with two rows sharing a start date are left as they are.  One
    window pass over the entity, then an aggregation on (entity, chain) that
    reuses the window's partitioning, so no further shuffle.
    """
    k = list(spec.keys)
    vf, vt, tm = spec.valid_from, spec.valid_to, spec.to_month
    cols = replica.columns
    rows = replica.distinct()
    w = Window.partitionBy(*k).orderBy(vf)
    whole = Window.partitionBy(*k)
    prev = {c: F.lag(qcol(c)).over(w) for c in [vf, vt, *columns]}
    link = (F.date_add(prev[vt], 1) == qcol(vf)) & ~differs([(prev[c], qcol(c)) for c in columns])
    marked = (
        rows.withColumn("_dup", F.coalesce(prev[vf] == qcol(vf), F.lit(False)))
        .withColumn("_link", F.coalesce(link, F.lit(False)))
        .withColumn("_any_dup", F.max(F.col("_dup").cast("int")).over(whole))
        .withColumn("_start", ~F.col("_link") | (F.col("_any_dup") == 1))
        .withColumn("_chain", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    agg = marked.groupBy(*k, "_chain").agg(
        F.min_by(F.struct(*[qcol(c) for c in cols]), qcol(vf)).alias("_first"),
        F.max_by(qcol(vt), qcol(vf)).alias("_last_to"),
        F.count(F.lit(1)).alias("_n"),
    )
    out = []
    for c in cols:
        if c == vt:
            out.append(F.when(F.col("_n") > 1, F.col("_last_to")).otherwise(F.col("_first." + vt)).alias(c))
        elif c == tm:
            out.append(F.when(F.col("_n") > 1, month_end(F.col("_last_to"))).otherwise(F.col("_first." + tm)).alias(c))
        else:
            out.append(F.col("_first")[c].alias(c))
    return agg.select(*out)


def current_rows(replica: DataFrame, columns: Sequence[str], updated_at: str = "updated_at", spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """One open row per entity: the latest start date, then the latest
    ``updated_at`` (nulls last), if there is such a column; among rows still tied, any one.

    An aggregation (``max_by`` on a struct ordering), so partial aggregation
    runs before the shuffle and no full-row sort is needed."""
    k = list(spec.keys)
    order = F.struct(*[qcol(c) for c in (spec.valid_from, updated_at) if c in replica.columns])
    rest = [c for c in columns if c not in k]
    return (
        replica.where(is_open(spec))
        .groupBy(*[qcol(c) for c in k])
        .agg(F.max_by(F.struct(*[qcol(c) for c in rest]), order).alias("_r"))
        .select(*k, *[F.col("_r")[c].alias(c) for c in rest])
    )


def version_in_force(facts: DataFrame, replica: DataFrame, day: str = "fact_date", columns: Sequence[str] = ("party_id", "segment", "status"),
                     updated_at: str = "updated_at", spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Every fact with the start date and ``columns`` of its entity's version
    in force on ``day``; nulls if there is none.

    Of several versions the latest start wins, then the latest update, then
    the smallest values.  Each (entity, day) is looked up once, however many
    facts share it, so neither busy entities nor repeated versions multiply rows.
    """
    k, vf = list(spec.keys), spec.valid_from
    wanted = facts.select(*[qcol(c) for c in k], qcol(day)).distinct()
    best_first = [(-F.unix_date(qcol(vf))).alias("start"), F.col(updated_at).isNull().alias("no_update"),
                  (-F.unix_micros(F.col(updated_at).cast("timestamp"))).alias("update")]
    for c in columns:
        best_first += [qcol(c).isNull().alias(f"no_{c}"), qcol(c).alias(c)]
    versions = replica.select(*[qcol(c) for c in k], qcol(vf), qcol(spec.valid_to), F.struct(*best_first).alias("_version"))
    found = versions.join(wanted, k).where((qcol(vf) <= qcol(day)) & (qcol(spec.valid_to) >= qcol(day)))
    found = found.groupBy(*k, day).agg(F.min("_version").alias("_version"))
    return facts.join(found, [*k, day], "left").select(
        *[qcol(c) for c in facts.columns], F.date_from_unix_date(-F.col("_version.start")).alias(vf),
        *[F.col("_version")[c].alias(c) for c in columns])


def _chosen_versions(replica: DataFrame, updated_at: str, spec: Scd2Spec) -> DataFrame:
    """The rows to keep, each once with its number of ``_copies``, the end
    date it gets (``_end``), and whether its entity is ambiguous (``_ambiguous``).
    One shuffle by entity serves all windows."""
    k, vf, vt = list(spec.keys), spec.valid_from, spec.valid_to
    values = [c for c in replica.columns if c not in spec.month_columns]
    rows = replica.repartition(*k).groupBy(*replica.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    # Rows that differ in their months alone count once.
    same_values = Window.partitionBy(*values).orderBy(*spec.month_columns)
    rows = rows.withColumn("_counts", (F.row_number().over(same_values) == 1) & (qcol(vf) <= qcol(vt)))
    start, entity = Window.partitionBy(*k, vf), Window.partitionBy(*k)
    latest = start.orderBy(F.desc("_counts"), F.col(updated_at).desc_nulls_last(), F.desc(vt))
    rows = rows.withColumn("_chosen", F.col("_counts") & (F.rank().over(latest) == 1))
    rows = rows.withColumn("_ties", F.count_if("_chosen").over(start)).withColumn("_ambiguous", F.max("_ties").over(entity) > 1)
    later = entity.orderBy(F.unix_date(qcol(vf))).rangeBetween(1, Window.unboundedFollowing)
    following = F.min(F.when(F.col("_chosen"), qcol(vf))).over(later)
    rows = rows.withColumn("_next", following).where("_chosen or _ambiguous")
    return rows.withColumn("_end", F.when(qcol(vt) >= F.col("_next"), F.date_sub("_next", 1)).otherwise(qcol(vt)))


def repair_history(replica: DataFrame, updated_at: str = "updated_at", spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """The history without overlaps: one version per entity and start date,
    each ending before the next one starts.

    The latest update wins, then the latest end.  Where different rows still
    tie nothing is guessed: all rows of that entity stay as they are.  Rows
    that end before they start are left out.
    """
    rows = _chosen_versions(replica, updated_at, spec)
    times = F.when(F.col("_ambiguous"), F.col("_copies")).otherwise(1)
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
    new = {spec.valid_to: F.col("_end"), spec.from_month: month_end(qcol(spec.valid_from)), spec.to_month: month_end(F.col("_end"))}
    return rows.select(*[F.when(F.col("_ambiguous"), qcol(c)).otherwise(new[c]).alias(c) if c in new else qcol(c)
                         for c in replica.columns])


def repair_findings(replica: DataFrame, updated_at: str = "updated_at", spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Entities that :func:`repair_history` leaves ambiguous or without an open version."""
    found = _chosen_versions(replica, updated_at, spec).groupBy(*spec.keys).agg(
        F.max("_ambiguous").alias("ambiguous"), F.max(F.col("_end") == F.lit(spec.open_end)).alias("has_open_version"))
    return found.where("ambiguous or not has_open_version")
