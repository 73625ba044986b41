"""Mixing sources to target weights by entropy balancing.

A corpus is mixed by repeating some documents and leaving out others.  Of all
rates at which documents could be taken, entropy balancing picks those that
stay closest to taking each document once, in relative entropy weighted by
size, while the words taken meet every target.  These rates are exponential
in one multiplier for each target a document counts towards, and the
multipliers minimise a convex function, which Newton's method solves: each
iteration is one aggregation in Spark and one small linear system.  The
rates are then rounded to whole copies so that the targets still hold.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import document_key, free_name, keep, one_of_each, table
from tidemark.llm.words import word_count

ROUNDING_BINS = 4096


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, with no share above ``most`` times its size;
    what a full source can't take goes to the others by weight."""
    shares, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            shares[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        total -= sum(shares[i] for i in full)
        open_ -= full
    return shares


def balance(docs: DataFrame, size: str, targets: dict[str, dict[object, float]], most_copies: int = 2,
            tolerance: float = 1e-9, most_rounds: int = 100) -> DataFrame:
    """``docs`` with ``rate``: how often to take each document, 0 to ``most_copies``.

    ``targets`` names one or more columns and, for each of their values (null
    too), the words to take from the documents with that value.  Documents of
    a value without target are only held by their other columns.  Targets
    that contradict each other or exceed what ``most_copies`` allows are met
    as nearly as the method gets.
    """
    columns = list(targets)
    cells = docs.groupBy(*columns).agg(F.sum(size).cast("double").alias("words"))
    cells = keep(cells, "mixing-cells")
    names = [(c, v) for c in columns for v in targets[c]]
    goal = np.array([float(targets[c][v]) for c, v in names])
    marks = [F.col(c).eqNullSafe(F.lit(v)).cast("double") for c, v in names]
    multipliers = np.zeros(len(names))

    def rate() -> Column:
        tilt = F.lit(0.0)
        for c in columns:
            of = [(v, multipliers[i]) for i, (name, v) in enumerate(names) if name == c]
            known = [x for x in of if x[0] is not None]
            if known:
                lookup = F.create_map(*[F.lit(y) for v, m in known for y in (v, float(m))])
                part = F.coalesce(F.try_element_at(lookup, F.col(c)), F.lit(0.0))
            else:
                part = F.lit(0.0)
            at_null = next((float(m) for v, m in of if v is None), 0.0)
            tilt += F.when(F.col(c).isNull(), F.lit(at_null)).otherwise(part)
        return F.exp(F.least(tilt, F.lit(50.0)))

    for _ in range(most_rounds):
        free = rate()
        taken = F.least(free, F.lit(float(most_copies))) * F.col("words")
        # The cells are as few as the combinations of the target values.
        sums = cells.select("words", taken.alias("taken"), (free * F.col("words")).alias("curve"),
                            F.array(*marks).alias("marks"))
        sums = sums.groupBy("marks").agg(F.sum("taken"), F.sum("curve")).collect()
        member = np.array([r[0] for r in sums]).reshape(-1, len(names))
        gap = member.T @ np.array([r[1] for r in sums]) - goal
        if np.all(np.abs(gap) <= tolerance * np.maximum(goal, 1.0)):
            break
        curve = member.T @ (member * np.array([r[2] for r in sums])[:, None])
        step = np.linalg.lstsq(curve, gap, rcond=None)[0]
        multipliers -= np.clip(step, -2.0, 2.0)
        if len(columns) == 1:   # beyond this the rate is capped and a larger multiplier changes nothing
            multipliers = np.minimum(multipliers, math.log(most_copies))
    return docs.withColumn("rate", F.least(rate(), F.lit(float(most_copies))))


def round_to_copies(rated: DataFrame, group: str, size: str, key: str, seed: int = 11) -> DataFrame:
    """``rated`` with ``copies``: the whole part of its rate, and one more for
    documents picked by a draw that the key decides, until the group's words
    come within one document of what the rates ask for.

    The draw is spread over bins so that no task has to order a whole group;
    each bin knows what those before it add.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    part = F.col("rate") - F.floor("rate")
    rows = rated.withColumn("_part", part).withColumn("_place", F.when(part > 0, F.least(chance / part, F.lit(1e9))))
    rows = rows.withColumn("_bin", F.when(part > 0, F.least(F.floor(F.col("_place") * (ROUNDING_BINS // 4)),
                                                            F.lit(ROUNDING_BINS - 1))).otherwise(-1).cast("int"))
    bins = rows.groupBy(F.col(group).alias("_group"), "_bin").agg(
        F.sum(F.when(F.col("_bin") >= 0, F.col(size)).otherwise(0)).alias("_words"),
        F.sum(F.col("_part") * F.col(size)).alias("_wanted"))
    of_group = Window.partitionBy("_group")
    bins = bins.select("_group", "_bin", F.sum("_wanted").over(of_group).alias("_wanted"),
                       (F.sum("_words").over(of_group.orderBy("_bin")) - F.col("_words")).alias("_before"))
    rows = rows.withColumnRenamed("_bin", "_row_bin").join(
        bins, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_row_bin") == F.col("_bin")))
    # Documents that take a whole number of copies need no place in the order; they are spread by key.
    spread = F.when(F.col("_bin") < 0, F.pmod(F.xxhash64(key), F.lit(ROUNDING_BINS)))
    order = Window.partitionBy(group, "_bin", spread).orderBy("_place", F.xxhash64(key))
    sooner = F.col("_before") + F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size) / 2
    extra = (F.col("_bin") >= 0) & (sooner <= F.col("_wanted"))
    return rows.select(*rated.columns, (F.floor("rate") + extra.cast("int")).cast("int").alias("copies"))


def source_targets(sizes: DataFrame, source: str, size: str, weights: tuple[float, ...], epochs: float,
                   most_copies: int) -> tuple[dict[str | None, float], dict[str | None, int]]:
    """Target and size of each source.  Sources in order of code points, null
    last, take the weights in turn and share ``epochs`` times all words."""
    found = {r[0]: int(r[1] or 0) for r in sizes.groupBy(source).agg(F.sum(size)).collect()}
    names = sorted((s for s in found if s is not None)) + ([None] if None in found else [])
    own = [found[s] for s in names]
    shares = share_out(own, [weights[i % len(weights)] for i in range(len(names))], epochs * sum(own), most_copies)
    return dict(zip(names, shares)), found


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), epochs: float = 1.5, most_copies: int = 2,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, source, ``size`` in words, ``source_size``,
    ``target`` of its source, ``rate`` and ``copies``.

    Null texts have size 0; null is a source like any other.
    """
    sized = keep(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                             word_count(F.col(text_col)).alias("size")), "sizes")
    targets, sizes = source_targets(sized, "source", "size", weights, epochs, most_copies)
    if not targets:
        targets, sizes = {None: 0.0}, {None: 0}
    rated = balance(sized, "size", {"source": targets}, most_copies)
    mixed = round_to_copies(rated, "source", "size", "doc_id")
    facts = F.array(*[F.struct(F.lit(s).cast("string").alias("name"), F.lit(sizes[s]).cast("long").alias("source_size"),
                               F.lit(float(t)).alias("target")) for s, t in targets.items()])
    facts = docs.sparkSession.range(1).select(F.inline(facts))
    return mixed.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("name"))).drop("name")


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.  Rows
    without id can't be counted out and stay once.  Of rows that repeat an id
    and its text, one is taken as often as all of them together."""
    key, times = free_name(docs, "key"), free_name(docs, "times")
    keyed = docs.withColumn(key, document_key(id_col, text_col))
    known = keyed.where(F.col(key).isNotNull())
    copies = mix(known, id_col=key, text_col=text_col, **how).groupBy(F.col("doc_id").alias(key)).agg(
        F.sum("copies").cast("int").alias(times)).where(F.col(times) > 0)
    taken = one_of_each(known, key).join(copies, key).withColumn(times, F.explode(F.sequence(F.lit(1), times)))
    return taken.select(docs.columns).unionByName(keyed.where(F.col(key).isNull()).select(docs.columns))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of a folder to one and a half times their words,
    with sources weighed 3, 1, 2 in turn and no document taken more than twice."""
    mixed = mix(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "rate", "copies")
