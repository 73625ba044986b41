"""The regular run: merge every load that has arrived, one after the other.

Each merge is checked by counting the rows of the partitions it wrote, then the
current table follows.  What each merge did is kept with the replica, also as the
record of which loads are in it, so a run may stop anywhere and be started again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import is_open, qcol
from tidemark.operators.increment import valid_rows
from tidemark.plans import current
from tidemark.plans import monthly_mart as mart
from tidemark.plans.ledger import applied_loads, load_ids, merge_id_of
from tidemark.plans.merge import finish_merges, merge_dynamic, merge_statistics
from tidemark.sources.tables import read_replica
from tidemark.spec import DEFAULT_SPEC, Scd2Spec


def replica_totals(spark: SparkSession, replica: str, fmt: str, spec: Scd2Spec = DEFAULT_SPEC) -> tuple[int, int]:
    """Open and closed rows, as the last merge left them if it knew, else counted."""
    last = merge_statistics(spark, replica).orderBy("finished", ascending=False).first()
    if last is not None and last["open_rows"] is not None:
        return last["open_rows"], last["closed_rows"]
    counts = read_replica(spark, replica, fmt, spec).agg(F.count_if(is_open(spec)), F.count_if(~is_open(spec))).first()
    return counts[0], counts[1]


def load_statistics(spark: SparkSession, replica: str, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """One row for each merged load, in the order of loads: rows rejected, removed and appended, months touched and
    emptied, open and closed rows afterwards, and seconds."""
    done = merge_statistics(spark, replica).where("loads != 'null'")
    return done.select(F.explode(F.from_json("loads", "array<bigint>")).alias(spec.load_id), "invalid_rows", "removed_rows", "appended_rows",
                       "touched_months", "emptied_months", "open_rows", "closed_rows", "seconds").orderBy(spec.load_id)


def run_pending(spark: SparkSession, replica: str, increment: DataFrame, fmt: str = "parquet", current_table: str | None = None, monthly_mart: str | None = None,
                merge: Callable = merge_dynamic, spec: Scd2Spec = DEFAULT_SPEC, **options) -> list:
    """Merge the loads of ``increment`` that aren't in the replica yet, by
    ascending load id, and return their ids.

    A wrong count stops the run with :class:`tidemark.plans.merge.CountMismatch`;
    later loads then wait.  ``current_table`` names the table of current rows to keep up to date,
    ``monthly_mart`` the monthly figures.
    """
    finish_merges(spark, replica, spec)
    done = applied_loads(spark, replica)
    todo = [x for x in load_ids(increment, spec) if x not in done]
    if current_table:
        current.follow_replica(spark, current_table, replica, fmt, spec=spec)
    if monthly_mart:
        mart.follow(spark, monthly_mart, replica, fmt, spec)
    for load in todo:
        rows = increment.where(qcol(spec.load_id) == F.lit(load))
        totals = replica_totals(spark, replica, fmt, spec)
        if monthly_mart:
            mart.prepare(spark, monthly_mart, replica, rows, load, merge_id_of([load]), fmt, spec)
        merge(spark, replica, rows, fmt, loads=[load], merge_id=merge_id_of([load]), check=totals, spec=spec, **options)
        if current_table:
            current.follow_replica(spark, current_table, replica, fmt, valid_rows(rows, spec), merge_id_of([load]), spec)
        if monthly_mart:
            mart.follow(spark, monthly_mart, replica, fmt, spec)
    return todo
