"""Merging an SCD2 increment into a replica on plain files.

Both strategies start alike:

1. finish what a stopped merge has left (see below);
2. check the replica's layout and the increment's columns;
3. quarantine invalid increment rows, keep the valid ones prepared in the
   replica's columns;
4. persist the closing keys and count, from the key columns of the touched
   open partitions, how many rows each of them loses;
5. list the files of the partitions that gain rows, then set what loses rows
   aside: single files where they are less than half of a partition's, else its directory.

They differ in how they write the survivors (an anti join of the rows set
aside with the closing keys) and the increment:

* ``dynamic`` (default): append both to the replica in one write.
* ``staged``: write both to a stage before anything is set aside, then move
  it in.  Suited to storage on which a failed write may leave files behind.

Neither is atomic on plain files: there must be a single writer and no reader
while a merge runs.  But a merge may stop at any point.  The next one, whatever its
strategy, first completes a merge whose rows are staged, and takes back one that
stopped while it was writing, so that no merge ever works on half of another.
With ``keep_undo`` the files set aside are kept and :func:`undo_merge` restores them.

Partitions that lose no row are only appended to.  Rerunning a merge appends
its rows again unless it is named; use :mod:`tidemark.plans.ledger` for loads.
"""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.operators.increment import closing_keys, invalid_rows, prepare_increment, require_columns, valid_rows
from tidemark.operators.merge import collect_months, effects_by_month, surviving_open_rows, union_versions
from tidemark.plans.progress import ProgressLog
from tidemark.sources import files, tables
from tidemark.sources.layout import require_layout
from tidemark.sources.scratch import unique_child
from tidemark.sources.tables import DEFAULT_CODEC, STATE_DIR, cluster_for_write, write_replica, write_table
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

log = logging.getLogger(__name__)

RUNNING, FINISHED = f"{STATE_DIR}/running", f"{STATE_DIR}/merges"
QUARANTINE = "quarantine"
PLAIN_NAME = re.compile(r"[\w.=-]+")       # of a file that Spark can be told to read alone
STEPS = ("started", "staged", "dropped", "moved", "done")


class MergeStopped(RuntimeError):
    """Raised when a merge is asked to stop after a given step."""


class CountMismatch(RuntimeError):
    """A partition doesn't hold the rows that the merge should have left in it."""


class UndoError(RuntimeError):
    pass


@dataclass
class MergeReport:
    replica: str
    strategy: str
    touched_months: list = field(default_factory=list)
    emptied_months: list = field(default_factory=list)
    quarantine: str | None = None
    merge_id: str | None = None
    steps: list = field(default_factory=list)
    numbers: dict = field(default_factory=dict)


def replica_schema(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None,
                   spec: Scd2Spec = DEFAULT_SPEC) -> StructType:
    """The given schema, or else the replica's.  A merge rewrites rows with
    this schema, so one that lacks a stored column is refused."""
    try:
        stored = tables.replica_schema(spark, path, fmt, spec)
    except FileNotFoundError:
        if schema is None:
            raise
        return schema
    if schema is None:
        return stored
    lost = sorted({f.name.lower() for f in stored.fields} - {f.name.lower() for f in schema.fields})
    if lost:
        raise ValueError(f"the schema lacks columns that replica {path} holds: {', '.join(lost)}")
    return schema


def quarantine(increment: DataFrame, path: str, spec: Scd2Spec = DEFAULT_SPEC) -> str:
    """Write the increment's invalid rows, with their reason, to the new
    location ``path`` (an existing one is an error, never replaced)."""
    write_table(invalid_rows(increment, spec), path, "parquet", "errorifexists", DEFAULT_CODEC, cluster=False)
    return path


def rows_to_write(survivors: DataFrame | None, valid: DataFrame, spec: Scd2Spec) -> DataFrame:
    """What stays of the files that lose rows, and the increment, to be written as they come.

    Only the increment is clustered by partition.  The survivors are written by the tasks that read
    them: as each file holds one partition, that makes no more files than before, and no row is shuffled.
    """
    added = cluster_for_write(valid, spec.partition_columns)
    return added if survivors is None else union_versions(survivors, added)


@dataclass
class _Merge:
    """One merge: what it works on and the record of its steps."""
    spark: SparkSession
    replica: str
    merge_id: str
    spec: Scd2Spec
    began: float = field(default_factory=time.time)

    @property
    def log(self) -> ProgressLog:
        return ProgressLog(self.spark, f"{self.replica}/{RUNNING}/{self.merge_id}")

    def partition(self, root: str, to_month, from_month) -> str:
        return files.partition_path(root, [(self.spec.to_month, to_month), (self.spec.from_month, from_month)])

    def prepare(self, increment, strategy, fmt, codec, schema, new_columns, quarantine_path, keep_undo, check, loads):
        """Everything that changes no row of the replica.  Returns the valid rows and the persisted closing keys."""
        spark, replica, spec = self.spark, self.replica, self.spec
        require_layout(spark, replica, spec)
        schema = tables.with_columns(replica_schema(spark, replica, fmt, schema, spec), increment.schema, new_columns, spec)
        require_columns(schema, increment.schema, spec)
        months = collect_months(closing_keys(valid_rows(increment, spec), spec), spec)
        dirs = tables.open_partition_dirs(spark, replica, months, spec)
        held = tables.stored_columns(spark, replica, fmt, dirs)     # a column that something else has written
        schema = tables.with_columns(schema, held, [f.name for f in held.fields if f.name not in schema.names], spec)
        require_columns(schema, increment.schema, spec)
        tables.record_schema(spark, replica, schema)
        qpath = quarantine(increment, unique_child(quarantine_path or self.log.path, QUARANTINE), spec)
        valid = prepare_increment(valid_rows(increment, spec), schema, spec)
        keys = closing_keys(valid, spec).persist(StorageLevel.MEMORY_AND_DISK)
        effects = effects_by_month(tables.read_partitions(spark, replica, fmt, schema, dirs), keys, spec) if dirs else []
        gains = {tuple(map(str, r[:2])): r[2] for r in valid.groupBy(*spec.partition_columns).count().collect()}
        opened_in = str(spec.open_end)
        losing = {(opened_in, str(e["month"])): e["remain"] for e in effects}
        single = {(opened_in, str(e["month"])): e["files"] for e in effects if e["files"] and all(map(PLAIN_NAME.fullmatch, e["files"]))}
        rewritten = [p for p in losing if p not in single]
        expected = None
        if check:
            before = self.counts([k for k in gains if k not in losing], fmt, schema) | losing
            expected = [[*k, gains.get(k, 0) + before.get(k, 0)] for k in {*gains, *losing}]
        removed = sum(e["removed"] for e in effects)
        opened = sum(n for (to, _), n in gains.items() if to == opened_in)
        self.log.record("started", strategy=strategy, fmt=fmt, codec=codec, keep_undo=keep_undo, loads=loads, schema=schema.json(),
                        began=self.began, quarantine=qpath if quarantine_path else qpath.rsplit("/", 1)[1], months=[str(m) for m in months], rewritten=sorted(rewritten),
                        emptied=sorted(m for (_, m), left in losing.items() if not left), gaining=sorted({*gains, *single}), expected=expected, numbers={
                            "invalid_rows": spark.read.parquet(qpath).count(), "removed_rows": removed,
                            "appended_rows": sum(gains.values()), "touched_months": len(losing),
                            "emptied_months": sum(n == 0 for n in losing.values()),
                            "rewritten_rows": sum(e["rewritten"] if (opened_in, str(e["month"])) in single else e["remain"] for e in effects),
                            "open_rows": check and check[0] - removed + opened,
                            "closed_rows": check and check[1] + sum(gains.values()) - opened})
        if single:
            self.log.record("files", files=[[*p, name] for p, names in sorted(single.items()) for name in names])
        return valid, keys

    def apart(self, plog: ProgressLog, *roots: str) -> list[tuple[str, ...]]:
        """What loses rows, under each of the given roots: directories, then single files."""
        alone = plog.info("files")["files"] if "files" in plog.done() else []
        return [tuple(self.partition(r, *p) for r in roots) for p in plog.info("started")["rewritten"]] + [
            tuple(f"{self.partition(r, to, start)}/{name}" for r in roots) for to, start, name in alone]

    def dirs(self, partitions) -> list[str]:
        """The partitions' directories in the replica, as far as they exist; one listing for each end month."""
        found = {to: set(files.list_dirs(self.spark, f"{self.replica}/{self.spec.to_month}={to}")) for to in {p[0] for p in partitions}}
        return [self.partition(self.replica, *p) for p in partitions if f"{self.spec.from_month}={p[1]}" in found[p[0]]]

    def counts(self, partitions, fmt: str, schema: StructType) -> dict:
        rows = tables.read_partitions(self.spark, self.replica, fmt, schema, self.dirs(partitions))
        return {tuple(map(str, r[:2])): r[2] for r in rows.groupBy(*self.spec.partition_columns).count().collect()}

    def survivors(self, root: str, keys: DataFrame) -> DataFrame | None:
        """The open rows under ``root`` that stay, of the files that lose some."""
        info = self.log.info("started")
        paths = [path for path, in self.apart(self.log, root)]
        if not paths:
            return None
        target = tables.read_partitions(self.spark, root, info["fmt"], StructType.fromJson(json.loads(info["schema"])), paths)
        return surviving_open_rows(target, keys, [date.fromisoformat(m) for m in info["months"]], self.spec)

    def set_aside(self, step: str) -> str:
        """List the files that are there, then move what loses rows out of the replica."""
        info, plog = self.log.info("started"), self.log
        if "listed" not in plog.done():
            grown = self.dirs([p for p in info["gaining"] if p not in info["rewritten"]])
            path = unique_child(plog.path, "present")
            if grown:
                files.inventory(self.spark, grown).select("path").write.parquet(path)
            plog.record("listed", present=path.rsplit("/", 1)[1] if grown else None)
        if step == "rewriting":
            plog.record(step)
        aside = f"{plog.path}/undo"
        for source, target in self.apart(plog, self.replica, aside):
            if files.exists(self.spark, source) and not files.exists(self.spark, target):
                files.rename(self.spark, source, target)
        if step != "rewriting":
            plog.record(step)
        return aside

    def move_in(self, stage: str) -> None:
        """Move staged partitions into the replica: whole where it has none,
        else file by file.  What has been moved is no longer in the stage, so this can be repeated."""
        staged = files.by_directory(self.spark, stage)
        for directory, paths in staged.items():
            target = f"{self.replica}/{directory}"
            if not files.exists(self.spark, target):
                files.rename(self.spark, f"{stage}/{directory}", target)
                continue
            for path in paths:
                files.rename(self.spark, path, f"{target}/{path.rsplit('/', 1)[1]}")

    def take_back(self, path: str) -> None:
        """Return the replica to its state before this merge: remove the files
        that weren't there and move what was set aside back."""
        spark, plog = self.spark, ProgressLog(self.spark, path)
        info, aside = plog.info("started"), f"{path}/undo"
        for source, target in self.apart(plog, aside, self.replica):
            if files.exists(spark, source):
                files.delete(spark, target)
                files.rename(spark, source, target)
        grown = self.dirs([p for p in info["gaining"] if p not in info["rewritten"]])
        if grown:
            new, present = files.inventory(spark, grown).select("path"), plog.info("listed")["present"]
            if present:
                new = new.join(spark.read.parquet(f"{path}/{present}"), "path", "left_anti")
            left = set()
            for row in new.toLocalIterator():
                files.delete(spark, row[0])
                left.add(row[0].rsplit("/", 1)[0])
            for directory in left:
                if not files.list_files(spark, directory):
                    files.delete(spark, directory)
        files.delete(spark, path)

    def finish(self) -> MergeReport:
        """Check the partitions' row counts if asked to, and close the record."""
        plog = self.log
        info = plog.info("started")
        if "done" not in plog.done():
            if info["expected"] is not None:
                found = self.counts([p[:2] for p in info["expected"]], info["fmt"], StructType.fromJson(json.loads(info["schema"])))
                wrong = [(*p, found.get(tuple(p[:2]), 0)) for p in info["expected"] if found.get(tuple(p[:2]), 0) != p[2]]
                if wrong:
                    raise CountMismatch(f"merge {self.merge_id} into {self.replica}: (end month, start month, expected, found) {wrong[:5]}")
            plog.record("done", merge_id=self.merge_id, strategy=info["strategy"], loads=json.dumps(info["loads"]),
                        seconds=time.time() - info["began"], finished=time.time(), **info["numbers"])
        if not info["keep_undo"]:
            files.delete(self.spark, f"{plog.path}/undo")
        files.rename(self.spark, plog.path, f"{self.replica}/{FINISHED}/{self.merge_id}")
        report = self.report()
        log.info("%s merge %s into %s: %s", report.strategy, self.merge_id, self.replica, report.numbers)
        return report

    def report(self) -> MergeReport | None:
        """What a finished merge did; None if it hasn't finished."""
        plog = ProgressLog(self.spark, f"{self.replica}/{FINISHED}/{self.merge_id}")
        if "done" not in plog.done():
            return None
        info = plog.info("started")
        rejected = info["quarantine"]
        if rejected and "/" not in rejected:
            rejected = f"{plog.path}/{rejected}"
        days = lambda months: [date.fromisoformat(m) for m in months]
        return MergeReport(self.replica, info["strategy"], days(info["months"]), days(info["emptied"]), rejected,
                           self.merge_id, [s for _, s in plog.steps()], plog.info("done"))

    def swap_in(self, stop_after: str | None = None) -> MergeReport:
        """Continue a staged merge from the last recorded step."""
        def stop(step: str) -> None:
            if stop_after == step:
                raise MergeStopped(step)

        plog = self.log
        stage = plog.info("staged")["stage"]
        if "dropped" not in plog.done():
            self.set_aside("dropped")
            stop("dropped")
        if "moved" not in plog.done():
            self.move_in(stage)
            plog.record("moved")
            stop("moved")
        files.delete(self.spark, stage)
        return self.finish()


def finish_merges(spark: SparkSession, replica: str, spec: Scd2Spec = DEFAULT_SPEC) -> None:
    """Deal with merges that have stopped: complete those whose rows are
    staged, take back those that were writing, and forget those that hadn't changed anything."""
    for merge_id in files.list_dirs(spark, f"{replica}/{RUNNING}"):
        merge = _Merge(spark, replica, merge_id, spec)
        done = merge.log.done()
        if "done" in done:
            merge.finish()
        elif "staged" in done:
            merge.swap_in()
        elif "rewriting" in done:
            merge.take_back(merge.log.path)
        else:
            files.delete(spark, merge.log.path)


def merge_dynamic(spark: SparkSession, replica: str, increment: DataFrame, fmt: str = "parquet", codec: str = DEFAULT_CODEC,
                  schema: StructType | None = None, quarantine_path: str | None = None, new_columns: Sequence[str] = (),
                  keep_undo: bool = False, check: tuple[int, int] | None = None, loads: list | None = None,
                  merge_id: str | None = None, spec: Scd2Spec = DEFAULT_SPEC) -> MergeReport:
    """Merge by writing survivors and increment straight into the replica.

    ``new_columns`` names columns of the increment that the replica is to take
    in; rows from before have nulls there, and their files stay as they are.
    ``check`` has the replica's open and closed rows before the merge: then the rows of every
    partition written are counted too, and a wrong count is an error.
    A named merge that has finished isn't repeated.
    """
    merge = _Merge(spark, replica.rstrip("/"), merge_id or uuid.uuid4().hex[:16], spec)
    finish_merges(spark, merge.replica, spec)
    if merge_id and (report := merge.report()):
        return report
    valid, keys = merge.prepare(increment, "dynamic", fmt, codec, schema, new_columns, quarantine_path, keep_undo, check, loads)
    try:
        aside = merge.set_aside("rewriting")
        survivors = merge.survivors(aside, keys)
        write_replica(rows_to_write(survivors, valid, spec), merge.replica, fmt, "append", codec, spec, cluster=False)
    finally:
        keys.unpersist()
    return merge.finish()


def merge_staged(spark: SparkSession, replica: str, increment: DataFrame | None, fmt: str = "parquet", codec: str = DEFAULT_CODEC,
                 schema: StructType | None = None, stage_path: str | None = None, quarantine_path: str | None = None,
                 merge_id: str | None = None, keep_undo: bool = False, stop_after: str | None = None, loads: list | None = None,
                 new_columns: Sequence[str] = (), check: tuple[int, int] | None = None, spec: Scd2Spec = DEFAULT_SPEC) -> MergeReport:
    """Merge through a stage of survivors plus increment; resumable.

    Each call is a merge of its own unless it names a ``merge_id``.  Calling it
    again with the same ``merge_id`` never appends a row twice; once rows are
    staged, ``increment`` is no longer read.  ``loads`` are recorded as applied
    when the merge is done.  ``stop_after`` names a step after which to stop
    (raising :class:`MergeStopped`), for step-by-step runs.  For the other
    options see :func:`merge_dynamic`.
    """
    merge = _Merge(spark, replica.rstrip("/"), merge_id or uuid.uuid4().hex[:16], spec)
    finish_merges(spark, merge.replica, spec)
    if merge_id and (report := merge.report()):
        return report
    valid, keys = merge.prepare(increment, "staged", fmt, codec, schema, new_columns, quarantine_path, keep_undo, check, loads)
    try:
        if stop_after == "started":
            raise MergeStopped("started")
        stage = unique_child(stage_path or merge.log.path, "stage")
        survivors = merge.survivors(merge.replica, keys)
        write_replica(rows_to_write(survivors, valid, spec), stage, fmt, "errorifexists", codec, spec, cluster=False)
    finally:
        keys.unpersist()
    merge.log.record("staged", stage=stage)
    if stop_after == "staged":
        raise MergeStopped("staged")
    return merge.swap_in(stop_after)


def rewrite_partitions(spark: SparkSession, replica: str, rows: DataFrame, partitions: Sequence[tuple], kind: str = "replace",
                       fmt: str = "parquet", codec: str = DEFAULT_CODEC, spec: Scd2Spec = DEFAULT_SPEC, arranged: bool = False, **numbers) -> MergeReport:
    """Put ``rows`` in place of the ``(to_month, from_month)`` partitions named.

    The rows may come from the replica itself.  They are staged and swapped in
    like those of a staged merge, so the next merge completes a change that has
    stopped.  Rows are expected to fall in the named partitions.  ``arranged`` rows
    are written by the tasks they are in, one file for each partition there.
    """
    change = _Merge(spark, replica.rstrip("/"), f"{kind}-{uuid.uuid4().hex[:16]}", spec)
    named = sorted({(str(a), str(b)) for a, b in partitions})
    change.log.record("started", strategy=kind, fmt=fmt, codec=codec, keep_undo=False, loads=None, schema=rows.schema.json(), began=time.time(),
                      quarantine=None, months=[], rewritten=named, emptied=[], gaining=[], expected=None, numbers=numbers)
    stage = unique_child(change.log.path, "stage")
    write_table(rows, stage, fmt, "errorifexists", codec, spec.partition_columns, cluster=not arranged)
    change.log.record("staged", stage=stage)
    return change.swap_in()


STATISTICS = ("merge_id string, strategy string, loads string, invalid_rows long, removed_rows long, appended_rows long, "
              "touched_months long, emptied_months long, rewritten_rows long, open_rows long, closed_rows long, seconds double, finished double")


def merge_statistics(spark: SparkSession, replica: str) -> DataFrame:
    """One row for each finished merge that hasn't been undone, kept with the replica."""
    pattern = f"{replica.rstrip('/')}/{FINISHED}/*/*-done.json"
    if not files.glob_count(spark, pattern):
        return spark.createDataFrame([], STATISTICS)
    return spark.read.schema(STATISTICS).json(pattern)


def undo_merge(spark: SparkSession, replica: str, merge_id: str | None = None, spec: Scd2Spec = DEFAULT_SPEC) -> str:
    """Return the replica to its state before a merge run with ``keep_undo``.
    Only the last merge can be undone.  Its loads then count as not applied."""
    finish_merges(spark, replica, spec)
    last = merge_statistics(spark, replica).orderBy("finished", ascending=False).first()
    if last is None:
        raise UndoError(f"no finished merge recorded in {replica}")
    if merge_id not in (None, last["merge_id"]):
        raise UndoError(f"merge {last['merge_id']} has changed {replica} since merge {merge_id}")
    path = f"{replica.rstrip('/')}/{FINISHED}/{last['merge_id']}"
    if not ProgressLog(spark, path).info("started")["keep_undo"]:
        raise UndoError(f"merge {last['merge_id']} kept no undo information")
    _Merge(spark, replica.rstrip("/"), last["merge_id"], spec).take_back(path)
    return last["merge_id"]
