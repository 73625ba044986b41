"""Ready-made jobs over a folder of Parquet tables.

Each function takes a Spark session and a folder holding
``base_versions.parquet``, ``incr_batch.parquet``, ``incr_batch2.parquet`` and
``source_state.parquet``, runs one job end to end and returns its result as
a DataFrame.  Jobs that write put their replicas, stages and quarantines in
a fresh directory under the session's scratch root
(:func:`tidemark.sources.scratch.new_dir`), which outlives the returned
DataFrame.

Read-only reports over "the replica after the merge" compute that replica
with :func:`tidemark.operators.merge.apply_increments`, which yields the same
rows as the written merge without writing; jobs whose point is the writing
(loads, merges, restarts, maintenance, reconciliation of what was stored)
write and read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import qcol
from tidemark.operators import history, increment as inc, mart, merge, quality, reconcile, snapshot
from tidemark.plans import current as current_table
from tidemark.plans import clustering, ledger, load, maintenance, monthly_mart, partitions, pending, tuning
from tidemark.plans.merge import MergeStopped, merge_dynamic, merge_staged, merge_statistics, undo_merge
from tidemark.sources import files
from tidemark.sources.scratch import new_dir
from tidemark.sources.stage import stage_replica_rows
from tidemark.sources.tables import read_replica, read_table, write_replica, write_table
from tidemark.spec import DEFAULT_SPEC
from tidemark.streaming import increments as streams

BASE = "base_versions"
INCR = "incr_batch"
INCR2 = "incr_batch2"
SOURCE = "source_state"

SPEC = DEFAULT_SPEC


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _base(spark, folder):
    return table(spark, folder, BASE)


def _valid(spark, folder, name=INCR):
    """Valid rows of an increment in the replica's columns."""
    schema = _base(spark, folder).schema
    return inc.prepare_increment(inc.valid_rows(table(spark, folder, name), SPEC), schema, SPEC)


def _history(spark, folder, loads=(INCR, INCR2)):
    return merge.apply_increments(_base(spark, folder), [_valid(spark, folder, n) for n in loads], SPEC)


def _load_replica(spark, folder, fmt="parquet", label="replica"):
    path = new_dir(spark, label)
    load.initial_load(spark, table_path(folder, BASE), path, fmt)
    return path


def _read_replica(spark, folder, path, fmt="parquet"):
    return read_table(spark, path, fmt, _base(spark, folder).schema)


def _both(spark, folder):
    return table(spark, folder, INCR).unionByName(table(spark, folder, INCR2))


def _months(spark, folder, name=INCR):
    return merge.collect_months(inc.closing_keys(_valid(spark, folder, name), SPEC), SPEC)


# Loads and storage ----------------------------------------------------------

def initial_load_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Load the base snapshot into a Parquet replica and read it back."""
    path = _load_replica(spark, folder, "parquet")
    return _read_replica(spark, folder, path, "parquet")


def initial_load_orc(spark: SparkSession, folder: str) -> DataFrame:
    """Load the base snapshot into an ORC replica and read it back."""
    path = _load_replica(spark, folder, "orc")
    return _read_replica(spark, folder, path, "orc")


def write_compressed(spark: SparkSession, folder: str, fmt: str = "parquet", codec: str = "snappy") -> DataFrame:
    """Write the base as a replica with a chosen format and codec, read back."""
    path = load.write_compressed(_base(spark, folder), new_dir(spark, f"{fmt}-{codec}"), fmt, codec)
    return _read_replica(spark, folder, path, fmt)


def format_codec_study(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, bytes, files and write time per format and codec."""
    return load.format_codec_study(spark, _base(spark, folder), new_dir(spark, "study"))


def convert_replica_format(spark: SparkSession, folder: str) -> DataFrame:
    """Convert an ORC replica of the base into a Parquet replica."""
    src = _load_replica(spark, folder, "orc", "orc-replica")
    dst = load.convert_replica(spark, src, new_dir(spark, "parquet-replica"), "orc", "parquet")
    return _read_replica(spark, folder, dst, "parquet")


def stage_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the prepared valid increment and read it back; the stage is removed when the process ends."""
    stage = stage_replica_rows(spark, _valid(spark, folder))
    files.delete_at_exit(spark, stage.path)
    return stage.read()


def append_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Append the prepared valid increment to the base replica."""
    path = _load_replica(spark, folder)
    write_replica(_valid(spark, folder), path, "parquet", "append")
    return _read_replica(spark, folder, path)


def dynamic_partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Dynamic overwrite of the base replica with the survivors alone: touched
    partitions without survivors keep their old rows."""
    path = _load_replica(spark, folder)
    schema = _base(spark, folder).schema
    keys = inc.closing_keys(_valid(spark, folder), SPEC)
    months = merge.collect_months(keys, SPEC)
    survivors = merge.surviving_open_rows(read_table(spark, path, "parquet", schema), keys, months, SPEC)
    write_replica(survivors, path, "parquet", "overwrite", dynamic=True)
    return _read_replica(spark, folder, path)


def replace_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the touched open partitions of the base replica with their
    survivors; partitions left empty are removed."""
    path = _load_replica(spark, folder)
    schema = _base(spark, folder).schema
    keys = inc.closing_keys(_valid(spark, folder), SPEC)
    months = merge.collect_months(keys, SPEC)
    survivors = merge.surviving_open_rows(read_table(spark, path, "parquet", schema), keys, months, SPEC)
    named = [(SPEC.open_end, m) for m in months]
    partitions.replace_partitions(spark, path, survivors, named, "parquet", spec=SPEC)
    return _read_replica(spark, folder, path)


def compact_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both increments, then compact partitions with several files."""
    path = _load_replica(spark, folder)
    for name in (INCR, INCR2):
        merge_dynamic(spark, path, table(spark, folder, name), "parquet")
    maintenance.compact(spark, path, "parquet", _base(spark, folder).schema)
    return _read_replica(spark, folder, path)


def cluster_replica_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both increments, give the files of each partition separate id
    ranges, and report them, so that one account's history is found in few files."""
    path = _load_replica(spark, folder)
    for name in (INCR, INCR2):
        merge_dynamic(spark, path, table(spark, folder, name), "parquet")
    clustering.cluster_by_key(spark, path, spec=SPEC)
    return clustering.key_ranges(spark, path, spec=SPEC)


# Merges ---------------------------------------------------------------------

def scd2_merge_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the first increment by rewriting touched open partitions."""
    path = _load_replica(spark, folder)
    merge_dynamic(spark, path, table(spark, folder, INCR), "parquet")
    return _read_replica(spark, folder, path)


def scd2_merge_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the first increment into an ORC replica through a stage."""
    path = _load_replica(spark, folder, "orc")
    merge_staged(spark, path, table(spark, folder, INCR), "orc", stage_path=new_dir(spark, "stage"))
    return _read_replica(spark, folder, path, "orc")


def merge_two_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the first increment, then the second into that result."""
    path = _load_replica(spark, folder)
    for name in (INCR, INCR2):
        merge_dynamic(spark, path, table(spark, folder, name), "parquet")
    return _read_replica(spark, folder, path)


def resume_staged_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a staged merge after each step in turn and resume it: the
    replica must end as an uninterrupted merge leaves it.  Shown here for a
    stop after the touched partitions were dropped."""
    path = _load_replica(spark, folder)
    increment = table(spark, folder, INCR)
    try:
        merge_staged(spark, path, increment, "parquet", merge_id="first-load", stop_after="dropped")
    except MergeStopped:
        pass
    merge_staged(spark, path, increment, "parquet", merge_id="first-load")
    return _read_replica(spark, folder, path)


def idempotent_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the first increment twice; the second delivery is skipped."""
    path = _load_replica(spark, folder)
    for _ in range(2):
        ledger.merge_new_loads(spark, path, table(spark, folder, INCR), "parquet")
    return _read_replica(spark, folder, path)


def replay_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every load of both increments one at a time, in load order."""
    path = _load_replica(spark, folder)
    both = table(spark, folder, INCR).unionByName(table(spark, folder, INCR2))
    ledger.replay_loads(spark, path, both, "parquet")
    return _read_replica(spark, folder, path)


def undo_last_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the first increment with undo information, then undo it: the
    replica returns to the base."""
    path = _load_replica(spark, folder)
    merge_staged(spark, path, table(spark, folder, INCR), "parquet", keep_undo=True)
    undo_merge(spark, path)
    return _read_replica(spark, folder, path)


def snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the increment from the full source extract, stage it, report
    ambiguous ids, and merge it into the base replica."""
    base, source = _base(spark, folder), table(spark, folder, SOURCE)
    day = source.agg(F.max("snapshot_dt")).first()[0]
    derived = snapshot.increment_from_snapshot(base, source, day, spec=SPEC)
    stage_dir = new_dir(spark, "derived-increment")
    derived.write.mode("errorifexists").parquet(stage_dir)
    skipped = snapshot.ambiguous_keys(snapshot.compare_snapshot(
        base.where(qcol(SPEC.valid_to) == F.lit(SPEC.open_end)), source), SPEC)
    skipped.write.mode("errorifexists").parquet(new_dir(spark, "ambiguous-ids"))
    path = _load_replica(spark, folder)
    merge_dynamic(spark, path, spark.read.schema(derived.schema).parquet(stage_dir), "parquet")
    return _read_replica(spark, folder, path)


def _landing(spark, folder, name):
    """Where a stream of the table's files lands: the table's own directory,
    or the folder filtered to the table's single file."""
    p = table_path(folder, name)
    return (p, None) if files.is_dir(spark, p) else (folder, f"{name}.parquet")


def streaming_increment_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the first increment into the base replica, one load at a time."""
    path = _load_replica(spark, folder)
    schema = table(spark, folder, INCR).schema
    landing, glob = _landing(spark, folder, INCR)
    q = streams.start_increment_merge(
        spark, landing, schema, path, new_dir(spark, "merge-checkpoint"), "parquet", file_glob=glob
    )
    q.awaitTermination()
    return _read_replica(spark, folder, path)


def load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per-load statistics of the first increment read as a stream."""
    schema = table(spark, folder, INCR).schema
    sink = new_dir(spark, "load-facts")
    landing, glob = _landing(spark, folder, INCR)
    q = streams.start_load_monitor(spark, landing, schema, sink, new_dir(spark, "monitor-checkpoint"), file_glob=glob)
    q.awaitTermination()
    return streams.load_statistics(spark.read.parquet(sink), SPEC)


def current_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the flat current table from the history after both loads."""
    cols = [c for c in _base(spark, folder).columns if c not in (SPEC.valid_to, *SPEC.month_columns)]
    path = current_table.refresh_current_table(_history(spark, folder), new_dir(spark, "current"), cols, spec=SPEC)
    return spark.read.parquet(path).select(*cols)


def current_table_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the current table up to date while both increments are merged load by load."""
    path, current = _load_replica(spark, folder), new_dir(spark, "current")
    pending.run_pending(spark, path, _both(spark, folder), current_table=current)
    return current_table.read_current_table(spark, current)


def run_pending_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all loads of both increments into the base replica, check each
    merge, keep the current table and the statistics of every merge."""
    path = _load_replica(spark, folder)
    pending.run_pending(spark, path, _both(spark, folder), current_table=new_dir(spark, "current"))
    return pending.load_statistics(spark, path, SPEC)


def refresh_monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the monthly figures up to date while both increments are merged
    load by load, and list the figures that each load changed."""
    path, mart_path = _load_replica(spark, folder), new_dir(spark, "monthly-mart")
    pending.run_pending(spark, path, _both(spark, folder), monthly_mart=mart_path)
    return monthly_mart.figure_changes(spark, mart_path)


def overlapping_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the second increment while the merge of the first stands
    unfinished, then start that of the first again."""
    path = _load_replica(spark, folder)
    try:
        merge_staged(spark, path, table(spark, folder, INCR), merge_id="first", stop_after="staged")
    except MergeStopped:
        pass
    merge_dynamic(spark, path, table(spark, folder, INCR2), merge_id="second")
    merge_staged(spark, path, table(spark, folder, INCR), merge_id="first")
    return _read_replica(spark, folder, path)


def merge_with_new_column(spark: SparkSession, folder: str) -> DataFrame:
    """Take the load id into the replica while merging both increments, so
    that every version tells where it came from."""
    path = _load_replica(spark, folder)
    for name in (INCR, INCR2):
        merge_dynamic(spark, path, table(spark, folder, name), new_columns=[SPEC.load_id])
    return read_replica(spark, path, "parquet", SPEC).select(*_base(spark, folder).columns, SPEC.load_id)


def purge_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the accounts that the source no longer has from the replica after both increments."""
    path = _load_replica(spark, folder)
    for name in (INCR, INCR2):
        merge_dynamic(spark, path, table(spark, folder, name))
    gone = snapshot.deleted_entities(_base(spark, folder), table(spark, folder, SOURCE), spec=SPEC).select(*SPEC.keys)
    partitions.purge(spark, path, gone)
    return _read_replica(spark, folder, path)


def correct_past_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Give all versions of an account the name and contact that the source has now."""
    path = _load_replica(spark, folder)
    partitions.correct_versions(spark, path, table(spark, folder, SOURCE), ["holder_name", "contact"])
    return _read_replica(spark, folder, path)


def replica_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish what each load of both increments changes in the replica,
    written by load, so that copies can follow without reading the replica."""
    base = _base(spark, folder)
    both = table(spark, folder, INCR).unionByName(table(spark, folder, INCR2))
    valid = inc.valid_rows(both, SPEC)
    loads = [(n, inc.prepare_increment(valid.where(F.col(SPEC.load_id) == F.lit(n)), base.schema, SPEC))
             for n in ledger.load_ids(both, SPEC)]
    feed, path = merge.change_feed(base, loads, SPEC), new_dir(spark, "change-feed")
    write_table(feed, path, "parquet", "errorifexists", partition_cols=[SPEC.load_id])
    return read_table(spark, path, "parquet", feed.schema)


def repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history after both loads as a replica without overlapping
    versions, and beside it the accounts that stay ambiguous or closed."""
    merged = new_dir(spark, "merged-history")
    write_table(_history(spark, folder), merged, "parquet", "errorifexists", cluster=False)
    rows = read_table(spark, merged, "parquet", _base(spark, folder).schema)
    write_table(history.repair_findings(rows, spec=SPEC), new_dir(spark, "repair-findings"), "parquet", "errorifexists", cluster=False)
    path = new_dir(spark, "repaired-history")
    write_replica(history.repair_history(rows, spec=SPEC), path, "parquet", "errorifexists")
    return _read_replica(spark, folder, path)


# Steps of a merge -----------------------------------------------------------

def prepare_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Every increment row in the replica's columns, months derived."""
    return inc.prepare_increment(table(spark, folder, INCR), _base(spark, folder).schema, SPEC)


def validate_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid increment rows with the first rule they break, written to a
    quarantine and read back."""
    from tidemark.plans.merge import quarantine

    increment = table(spark, folder, INCR)
    path = quarantine(increment, new_dir(spark, "quarantine"), SPEC)
    return spark.read.schema(inc.invalid_rows(increment, SPEC).schema).parquet(path)


def closing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return inc.closing_keys(inc.valid_rows(table(spark, folder, INCR), SPEC), SPEC)


def touched_months(spark: SparkSession, folder: str) -> DataFrame:
    return inc.touched_months(closing_keys(spark, folder), SPEC)


def open_versions(spark: SparkSession, folder: str) -> DataFrame:
    return merge.open_rows(_base(spark, folder), SPEC)


def touched_open_rows(spark: SparkSession, folder: str) -> DataFrame:
    return merge.touched_open_rows(_base(spark, folder), _months(spark, folder), SPEC)


def new_entities(spark: SparkSession, folder: str) -> DataFrame:
    return inc.new_entity_rows(inc.valid_rows(table(spark, folder, INCR), SPEC), _base(spark, folder), SPEC)


def surviving_open_rows(spark: SparkSession, folder: str) -> DataFrame:
    keys = inc.closing_keys(_valid(spark, folder), SPEC)
    return merge.surviving_open_rows(_base(spark, folder), keys, merge.collect_months(keys, SPEC), SPEC)


def union_versions(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid(spark, folder)
    keys = inc.closing_keys(valid, SPEC)
    survivors = merge.surviving_open_rows(_base(spark, folder), keys, merge.collect_months(keys, SPEC), SPEC)
    return merge.union_versions(survivors, valid)


def emptied_partitions(spark: SparkSession, folder: str) -> DataFrame:
    keys = inc.closing_keys(_valid(spark, folder), SPEC)
    return merge.emptied_partitions(_base(spark, folder), keys, merge.collect_months(keys, SPEC), SPEC)


def merge_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of merging the first increment into the base replica."""
    return merge.partition_effects(_base(spark, folder), _valid(spark, folder), _months(spark, folder), SPEC)


def increment_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return inc.schema_check(spark, _base(spark, folder).schema, table(spark, folder, INCR).schema, SPEC)


# Increment findings ---------------------------------------------------------

def classify_increment_rows(spark: SparkSession, folder: str) -> DataFrame:
    c = inc.classify_rows(table(spark, folder, INCR), _base(spark, folder), SPEC)
    return c.select("id", "load_id", "eff_from_dt", "eff_to_dt", "kind")


def increment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return inc.increment_profile(inc.classify_rows(table(spark, folder, INCR), _base(spark, folder), SPEC), SPEC)


def duplicate_increment_rows(spark: SparkSession, folder: str) -> DataFrame:
    return inc.duplicate_rows(table(spark, folder, INCR))


def orphan_closing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return inc.orphan_closing_rows(inc.valid_rows(table(spark, folder, INCR), SPEC), _base(spark, folder), SPEC)


def late_arriving_rows(spark: SparkSession, folder: str, lag_days: int = 31) -> DataFrame:
    return inc.late_rows(table(spark, folder, INCR), lag_days, SPEC)


# Checks of the merged replica ------------------------------------------------

def _merged_first_load(spark, folder):
    path = _load_replica(spark, folder)
    merge_dynamic(spark, path, table(spark, folder, INCR), "parquet")
    return _read_replica(spark, folder, path)


def replica_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.replica_counts(_merged_first_load(spark, folder), SPEC)


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = _merged_first_load(spark, folder)
    return r.groupBy(*SPEC.partition_columns).agg(F.count(F.lit(1)).alias("rows"))


def reconcile_open(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_counts(spark, _base(spark, folder), _valid(spark, folder),
                                      _merged_first_load(spark, folder), ("open",), spec=SPEC)


def reconcile_closed(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_counts(spark, _base(spark, folder), _valid(spark, folder),
                                      _merged_first_load(spark, folder), ("closed",), spec=SPEC)


def reconcile_counts_literal(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_counts_literal(spark, _base(spark, folder), table(spark, folder, INCR),
                                              _merged_first_load(spark, folder), SPEC)


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level check of the written merge against the merge rule."""
    expected = merge.apply_increments(_base(spark, folder), [_valid(spark, folder)], SPEC)
    return reconcile.replica_diff(expected, _merged_first_load(spark, folder), SPEC)


def compare_replicas(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet dynamic merge against ORC staged merge, per partition."""
    a = scd2_merge_dynamic(spark, folder)
    b = scd2_merge_staged(spark, folder)
    return reconcile.compare_partitions(a, b, SPEC)


def multiple_open_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.multiple_open_versions(_history(spark, folder, (INCR,)), SPEC)


def overlapping_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.overlapping_versions(_history(spark, folder, (INCR,)), SPEC)


def version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.version_gaps(_history(spark, folder, (INCR,)), SPEC)


def duplicate_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(_history(spark, folder, (INCR,)), SPEC.version_key)


def month_column_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.month_column_mismatch(_base(spark, folder), SPEC)


def approx_distinct_ids_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return mart.approx_distinct_per_month(_history(spark, folder, (INCR,)), spec=SPEC)


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return mart.approx_balance_quantiles(_history(spark, folder, (INCR,)), spec=SPEC)


# Source extract -------------------------------------------------------------

def increment_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    source = table(spark, folder, SOURCE)
    day = source.agg(F.max("snapshot_dt")).first()[0]
    return snapshot.increment_from_snapshot(_base(spark, folder), source, day, spec=SPEC)


def deleted_entities(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.deleted_entities(_base(spark, folder), table(spark, folder, SOURCE), spec=SPEC)


def snapshot_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(table(spark, folder, SOURCE), list(SPEC.keys), "rows")


# History after both loads ---------------------------------------------------

def as_of_snapshot(spark: SparkSession, folder: str, as_of: _dt.date = _dt.date(2024, 7, 15)) -> DataFrame:
    return history.as_of(_history(spark, folder), as_of, SPEC)


def entity_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.entity_history(_history(spark, folder), SPEC)


def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.version_changes(_history(spark, folder), spec=SPEC)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return history.status_transitions(_history(spark, folder), spec=SPEC)


def collapse_noop_versions(spark: SparkSession, folder: str) -> DataFrame:
    return history.collapse_noop_versions(_history(spark, folder), spec=SPEC)


def monthly_open_counts(spark: SparkSession, folder: str) -> DataFrame:
    return mart.monthly_open_counts(_history(spark, folder), spec=SPEC)


def closings_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return mart.closings_per_month(_history(spark, folder), SPEC)


def party_current_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return mart.party_holdings(_history(spark, folder), spec=SPEC)


def party_holdings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and total balance of each owner over time, after both loads."""
    return mart.holdings_history(_history(spark, folder), spec=SPEC)


def heavy_parties(spark: SparkSession, folder: str) -> DataFrame:
    return mart.heavy_parties(_history(spark, folder), spec=SPEC)


def learned_merge_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the increment's loads with either strategy in turn, learn from
    the statistics what each costs, and advise settings for loads like them."""
    path, increment = _load_replica(spark, folder), table(spark, folder, INCR)
    for i, load in enumerate(ledger.load_ids(increment, SPEC)):
        pending.run_pending(spark, path, increment.where(F.col(SPEC.load_id) == F.lit(load)), merge=(merge_dynamic, merge_staged)[i % 2])
    return tuning.recommend(spark, _base(spark, folder), increment, SPEC, merge_statistics(spark, path))
