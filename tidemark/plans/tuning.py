"""Merge settings derived from load statistics.

For each load of an increment the statistics that drive a merge's cost are
measured with Spark aggregations -- rows, closing rows, touched start months,
and the open rows those months hold (the rows a merge must read, shuffle and
rewrite) -- and turned into settings:

* ``strategy``: the one that past merges of this size took less time with; see
  :func:`learn_costs`.  Without such records ``dynamic``, or ``staged`` when the rewrite would touch more
  than half the open rows, where staging keeps a restartable copy;
* ``shuffle_partitions``: rewritten bytes over a 128 MiB target per task;
* ``broadcast_keys``: whether the closing keys fit the broadcast threshold,
  so the anti join can avoid shuffling the replica side.

Bytes are estimated from the on-disk size per row of the base table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import is_closed_end, is_valid, month_end, qcol
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

TARGET_TASK_BYTES = 128 * 1024 * 1024
KEY_BYTES = 24


def _bytes_per_row(df: DataFrame) -> float:
    """Size of the files that Spark has listed for the table, over its rows."""
    total = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    n = df.count()
    return total / n if n else 0.0


def learn_costs(statistics: DataFrame) -> dict[str, tuple[float, float]]:
    """For each strategy the seconds a merge takes at all and for each row it
    writes, by least squares over past merges (see :func:`tidemark.plans.merge.merge_statistics`)."""
    x, y = F.col("rewritten_rows") + F.col("appended_rows"), F.col("seconds")
    rows = statistics.where("appended_rows is not null").groupBy("strategy").agg(
        F.avg(x).alias("x"), F.avg(y).alias("y"), F.covar_pop(x, y).alias("xy"), F.var_pop(x).alias("xx")).collect()
    per_row = {r["strategy"]: max(0.0, r["xy"] / r["xx"]) if r["xx"] else 0.0 for r in rows}
    return {r["strategy"]: (max(0.0, r["y"] - per_row[r["strategy"]] * r["x"]), per_row[r["strategy"]]) for r in rows}


def recommend(spark: SparkSession, base: DataFrame, increment: DataFrame, spec: Scd2Spec = DEFAULT_SPEC,
              statistics: DataFrame | None = None) -> DataFrame:
    """Settings for merging each load of ``increment``, and the seconds to
    expect if ``statistics`` of past merges are given."""
    costs = learn_costs(statistics) if statistics is not None else {}
    vf = spec.valid_from
    open_per_month = (
        base.where(qcol(spec.to_month) == F.lit(spec.open_end))
        .groupBy(spec.from_month)
        .agg(F.count(F.lit(1)).alias("_open"))
    )
    total_open = open_per_month.agg(F.sum("_open")).first()[0] or 0
    rows = increment.select(
        qcol(spec.load_id),
        is_valid(spec).alias("_valid"),
        (is_valid(spec) & is_closed_end(spec)).alias("_closing"),
        month_end(qcol(vf)).alias(spec.from_month),
    )
    per_load = rows.groupBy(spec.load_id).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_closing").alias("closing_rows"),
    )
    months = rows.where("_closing").select(spec.load_id, spec.from_month).distinct()
    touched = (
        months.join(open_per_month, spec.from_month, "left")
        .groupBy(spec.load_id)
        .agg(F.count(F.lit(1)).alias("touched_months"), F.sum(F.coalesce("_open", F.lit(0))).alias("rewrite_rows"))
    )
    stats = per_load.join(touched, spec.load_id, "left").fillna(0, ["touched_months", "rewrite_rows"])
    bpr = _bytes_per_row(base)
    threshold_bytes = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    out = []
    for r in stats.orderBy(spec.load_id).collect():
        rewrite_bytes = (r["rewrite_rows"] + r["rows"]) * bpr
        frac = r["rewrite_rows"] / total_open if total_open else 0.0
        seconds = {s: fixed + per_row * (r["rewrite_rows"] + r["rows"]) for s, (fixed, per_row) in costs.items()}
        strategy = min(seconds, key=seconds.get) if len(seconds) > 1 else "staged" if frac > 0.5 else "dynamic"
        out.append(
            (
                r[spec.load_id],
                int(r["rows"]),
                int(r["closing_rows"]),
                int(r["touched_months"]),
                int(r["rewrite_rows"]),
                float(frac),
                strategy,
                max(1, math.ceil(rewrite_bytes / TARGET_TASK_BYTES)),
                bool(r["closing_rows"] * KEY_BYTES <= threshold_bytes),
                seconds.get(strategy),
            )
        )
    schema = (
        f"{spec.load_id} bigint, rows bigint, closing_rows bigint, touched_months bigint, rewrite_rows bigint, "
        "rewrite_fraction double, strategy string, shuffle_partitions int, broadcast_keys boolean, expected_seconds double"
    )
    return spark.createDataFrame(out, schema)
