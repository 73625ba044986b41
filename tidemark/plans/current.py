"""The flat current-state table: one row per entity, derived from the history.

:func:`refresh_current_table` rebuilds it whole, as a plain table.  :func:`follow_replica` keeps
it up to date merge by merge and writes only the entities that a load touches: each
load adds a layer with their new rows, and a mark for those that have no open version left.
:func:`read_current_table` gives the latest row of every entity.  When the layers hold more than
half as many rows as the table, they are folded into one, so reading stays cheap.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from tidemark.functions import is_open, qcol
from tidemark.operators.history import current_rows
from tidemark.operators.lookup import rows_with, rows_without
from tidemark.plans.merge import merge_statistics
from tidemark.plans.progress import ProgressLog
from tidemark.sources.tables import DEFAULT_CODEC, STATE_DIR, read_replica, read_table, write_table
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

LAYER, GONE = "key_layer", "key_gone"
FOLDS = ("a", "b")          # a fold is written beside the table that readers still use


def refresh_current_table(replica: DataFrame, path: str, columns: Sequence[str], fmt: str = "parquet",
                          codec: str = DEFAULT_CODEC, spec: Scd2Spec = DEFAULT_SPEC) -> str:
    """Rebuild the current table from the replica, replacing it whole."""
    write_table(current_rows(replica, columns, spec=spec), path, fmt, "overwrite", codec, cluster=False)
    return path


def create_current_table(replica: DataFrame, path: str, columns: Sequence[str], codec: str = DEFAULT_CODEC, spec: Scd2Spec = DEFAULT_SPEC) -> None:
    """Write the current rows as the table's first layer.  Only entities with
    several open rows are grouped; the rows of all others are written as they are read."""
    k = list(spec.keys)
    replica = replica.where(is_open(spec))
    repeated = replica.groupBy(*[qcol(c) for c in k]).count().where("count > 1").select(*k).persist(StorageLevel.MEMORY_AND_DISK)
    nameless = F.greatest(*[qcol(c).isNull() for c in k], F.lit(False))
    once = rows_without(replica.where(~nameless), repeated, k).select(*[qcol(c) for c in columns])
    several = current_rows(rows_with(replica, repeated, k).unionByName(replica.where(nameless)), columns, spec=spec).select(*[qcol(c) for c in columns])
    _write_whole(once.unionByName(several), path, codec)
    repeated.unpersist()


def _write_whole(rows: DataFrame, path: str, codec: str = DEFAULT_CODEC) -> None:
    write_table(rows.withColumns({GONE: F.lit(False), LAYER: F.lit(0)}), path, "parquet", "overwrite", codec, [LAYER], cluster=False)


def update_current_table(path: str, replica: DataFrame, touched: DataFrame, columns: Sequence[str], layer: int,
                         codec: str = DEFAULT_CODEC, spec: Scd2Spec = DEFAULT_SPEC) -> int:
    """Write the entities in ``touched`` (a frame of keys) as a layer of the table; returns how many they are.

    ``replica`` is the history after the load.  A layer that a stopped run has left is replaced.
    """
    k = list(spec.keys)
    kinds = replica.select(*[qcol(c) for c in k]).schema
    ids = touched.select(*[qcol(c).cast(f.dataType).alias(c) for c, f in zip(k, kinds)]).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    fresh = current_rows(rows_with(replica, ids, k), columns, spec=spec).withColumn("_there", F.lit(True))
    rows = ids.join(fresh, k, "left").select(*[qcol(c) for c in columns], F.col("_there").isNull().alias(GONE))
    write_table(rows, f"{path}/{LAYER}={layer}", "parquet", "overwrite", codec, cluster=False)
    count = ids.count()
    ids.unpersist()
    return count


def follow_replica(spark: SparkSession, path: str, replica: str, fmt: str = "parquet", touched: DataFrame | None = None,
                   merge_id: str | None = None, spec: Scd2Spec = DEFAULT_SPEC) -> None:
    """Bring the current table to the state of the replica.

    The table knows which merge it has followed last.  If just one has come
    since, ``merge_id``, only the entities in ``touched`` are updated; a table
    that has missed others, or that doesn't exist yet, is built anew.
    """
    state = ProgressLog(spark, f"{path}/{STATE_DIR}")
    merges = [r[0] for r in merge_statistics(spark, replica).orderBy("finished", ascending=False).select("merge_id").limit(2).collect()] + [None, None]
    at = state.info("followed") if "followed" in state.done() else None
    if at and at["merge"] == merges[0]:
        return
    rows = read_replica(spark, replica, fmt, spec).where(is_open(spec))
    columns = [c for c in rows.columns if c not in (spec.valid_to, *spec.month_columns)]
    known = {"merge": merges[0], "columns": columns, "keys": list(spec.keys), "schema": rows.select(*columns).schema.json()}
    other = FOLDS[at is not None and at["fold"] == FOLDS[0]]
    if at and touched is not None and merge_id == merges[0] and at["merge"] == merges[1] and at["columns"] == columns:
        layer = at["layers"] + 1
        changed = at["changed"] + update_current_table(f"{path}/{at['fold']}", rows, touched, columns, layer, spec=spec)
        state.record("followed", **known, fold=at["fold"], layers=layer, rows=at["rows"], changed=changed)
        if changed * 2 <= at["rows"]:
            return
        _write_whole(read_current_table(spark, path), f"{path}/{other}")
    else:
        create_current_table(rows, f"{path}/{other}", columns, spec=spec)
    state.record("followed", **known, fold=other, layers=0, rows=_layers(spark, f"{path}/{other}", known["schema"]).count(), changed=0)


def _layers(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_table(spark, path, "parquet", StructType.fromJson(json.loads(schema)).add(GONE, BooleanType()).add(LAYER, IntegerType()))


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`follow_replica` keeps, also if no entity is left in it."""
    at = ProgressLog(spark, f"{path}/{STATE_DIR}").info("followed")
    k, columns = at["keys"], [qcol(c) for c in at["columns"]]
    table = _layers(spark, f"{path}/{at['fold']}", at["schema"])
    first = table.where(F.col(LAYER) == 0).select(*columns)
    if not at["layers"]:
        return first
    later = table.where(F.col(LAYER).between(1, at["layers"]))
    newest = later.groupBy(*[qcol(c) for c in k]).agg(F.max_by(F.struct(*columns, GONE), LAYER).alias("_r")).select("_r.*")
    return rows_without(first, later, k).unionByName(newest.where(~F.col(GONE)).select(*columns))
