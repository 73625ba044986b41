"""Applying and monitoring increments as they arrive.

Both jobs read a landing directory of increment files with
``readStream`` and a fixed schema, and keep their progress in a streaming
checkpoint, so a restart neither skips nor repeats input files.

* :func:`start_increment_merge` applies each micro-batch with
  ``foreachBatch``: the loads in the batch are merged one at a time in load id
  order, one replica write cycle each.  The replica's load ledger makes a
  replayed batch (after a failure between the merge and the checkpoint
  commit) skip the loads it already applied, so the effect is exactly once.
  A load is expected to land whole (one commit of the landing directory).
* :func:`start_load_monitor` writes per-row load facts to a Parquet sink
  (exactly once through the sink's own log); :func:`load_statistics` reads
  them back as running per-load statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.functions import is_closed_end, is_valid, qcol
from tidemark.plans.ledger import replay_loads
from tidemark.spec import DEFAULT_SPEC, Scd2Spec


def read_increment_stream(spark: SparkSession, landing: str, schema: StructType, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format("parquet").schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing)


def merge_batch(spark: SparkSession, replica: str, fmt: str, spec: Scd2Spec = DEFAULT_SPEC, **merge_args):
    """A ``foreachBatch`` function merging each load of a micro-batch in turn."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        replay_loads(spark, replica, batch, fmt, spec, **merge_args)

    return apply


def start_increment_merge(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    replica: str,
    checkpoint: str,
    fmt: str = "parquet",
    file_glob: str | None = None,
    available_now: bool = True,
    spec: Scd2Spec = DEFAULT_SPEC,
    **merge_args,
) -> StreamingQuery:
    """Start the streaming merge; with ``available_now`` it drains what has
    landed and stops."""
    stream = read_increment_stream(spark, landing, schema, file_glob)
    w = stream.writeStream.foreachBatch(merge_batch(spark, replica, fmt, spec, **merge_args)).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def load_facts(stream: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Per increment row, what the load monitor needs."""
    valid = is_valid(spec)
    return stream.select(
        qcol(spec.load_id),
        *[qcol(k) for k in spec.keys],
        (~valid).alias("invalid"),
        (valid & is_closed_end(spec)).alias("closing"),
        (valid & ~is_closed_end(spec)).alias("open"),
        qcol(spec.loaded_at),
    )


def start_load_monitor(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    file_glob: str | None = None,
    available_now: bool = True,
    spec: Scd2Spec = DEFAULT_SPEC,
) -> StreamingQuery:
    facts = load_facts(read_increment_stream(spark, landing, schema, file_glob), spec)
    w = facts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def load_statistics(facts: DataFrame, spec: Scd2Spec = DEFAULT_SPEC) -> DataFrame:
    """Per load: rows, invalid, closing and open rows, distinct non-null
    entities, first and last arrival."""
    return facts.groupBy(spec.load_id).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("invalid").alias("invalid_rows"),
        F.count_if("closing").alias("closing_rows"),
        F.count_if("open").alias("open_rows"),
        F.countDistinct(*[qcol(k) for k in spec.keys]).alias("distinct_ids"),
        F.min(spec.loaded_at).alias("first_loaded_at"),
        F.max(spec.loaded_at).alias("last_loaded_at"),
    )
