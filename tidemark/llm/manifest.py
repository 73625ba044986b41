"""A manifest that proves which records a dataset holds: hash trees over its documents.

Every document is a leaf.  The leaves of a source, in the order of their ids,
are hashed in runs of up to ``arity`` into parents, these into theirs, until
one digest is left for the source; the digests of all sources are hashed in the
same way into the root.  With the digests beside its path, a document can be
checked against the root alone, without any other document.

Nodes are numbered along each level, so a run's first node knows the numbers of
its siblings.  Each level is one equality join on these numbers: the first node
of every run meets its siblings and emits the parent.  Going down again, each
run meets its parent's path to the root.  No step gathers more than a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import qcol
from tidemark.llm.tables import keep

ARITY = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each preceded by its number of bytes, so that no
    two records share their input; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings along its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings along a path, from the leaf up, each run from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Adds ``position`` (from 0 in every tree) and ``total``, the tree's number of rows.

    Rows are dealt into blocks of consecutive rows and numbered within them,
    so a tree with most of the rows is spread like the others.
    """
    blocks = keep(rows.repartitionByRange(tree, *order).withColumn("block", F.spark_partition_id()), "ordered")
    counts = blocks.groupBy(tree, "block").count()
    in_tree = Window.partitionBy(tree)
    starts = counts.select(tree, "block", F.sum("count").over(in_tree).alias("total"),
                           (F.sum("count").over(in_tree.orderBy("block")) - F.col("count")).alias("start"))
    within = F.row_number().over(Window.partitionBy(tree, "block").orderBy(*order)) - 1
    return blocks.join(starts, [tree, "block"]).withColumn("position", F.col("start") + within).drop("block", "start")


def runs(nodes: DataFrame, arity: int) -> DataFrame:
    """One row for each run of siblings: ``tree``, ``position`` and ``total`` of
    the parent, ``digest`` of the parent, and ``members``, ordered by position."""
    last = F.least(F.col("position") + arity, F.col("total")) - 1
    first = nodes.where(F.col("position") % arity == 0).select(
        "tree", F.col("position").alias("first"), F.explode(F.sequence("position", last)).alias("position"))
    members = F.array_sort(F.collect_list(F.struct("position", *[c for c in nodes.columns if c not in ("tree", "position", "total")])))
    return first.join(nodes, ["tree", "position"]).groupBy("tree", "first", "total").agg(members.alias("members")).select(
        "tree", F.floor(F.col("first") / arity).alias("position"), F.ceil(F.col("total") / arity).alias("total"),
        F.sha2(F.array_join("members.digest", ""), 256).alias("digest"), "members")


def climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The runs of every level, and for every level the nodes that are the last of their tree."""
    levels, tops = [], []
    most = nodes.agg(F.max("total")).first()[0] or 0
    while True:
        tops.append(nodes.where("total = 1"))
        if most <= 1:
            return levels, tops
        levels.append(keep(runs(nodes.where("total > 1"), arity), "siblings"))
        nodes = levels[-1].drop("members")
        most = -(-most // arity)


def descend(levels: list[DataFrame], tops: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the lowest level, each with its ``path`` to the root and
    what else ``above`` (one row for each tree) tells about its tree."""
    named = [c for c in above.columns if c not in ("tree", "path")]
    paths = None
    for level in reversed(range(len(tops))):
        ended = tops[level].join(above, "tree")
        if paths is not None:
            beside = F.struct(
                F.array_join(F.transform(F.filter("members", lambda m: m["position"] < F.col("own.position")), lambda m: m["digest"]), "").alias("left"),
                F.array_join(F.transform(F.filter("members", lambda m: m["position"] > F.col("own.position")), lambda m: m["digest"]), "").alias("right"))
            met = levels[level].select("tree", "position", "members").join(paths.select("tree", "position", "path", *named), ["tree", "position"])
            members = met.select("tree", "path", *named, "members", F.explode("members").alias("own"))
            lower = members.select("tree", "own.*", *named, F.concat(F.array(beside), "path").alias("path"))
            ended = lower.unionByName(ended.select(lower.columns))
        paths = ended
    return paths


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", tree_col: str = "source",
             carry: Sequence[str] = (), arity: int = ARITY) -> DataFrame:
    """One row per document: ``id_col``, the columns named in ``carry``, ``leaf``
    (digest of the ``fields``), ``subroot`` (of its source), ``root`` (of
    everything) and ``path``, the siblings on the way from leaf to root.

    Sources ascend bytewise, a null source first; in each, documents ascend
    by id, those without id first, and rows that share an id by their digest.
    Rows repeated exactly are leaves of their own.  An empty table has no root
    and gives no row.
    """
    # A sign before the name sets a source with an empty name apart from none.
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), qcol(tree_col).cast("string")), F.lit("")).alias("tree"),
                         F.struct(qcol(id_col).alias("id"), *[qcol(c) for c in carry]).alias("item"),
                         record_digest([qcol(c) for c in fields]).alias("digest")).withColumn("id", F.col("item.id"))
    levels, tops = climb(numbered(keep(leaves, "leaves"), "tree", ["id", "digest"]).drop("id"), arity)
    subroots = keep(_all(tops), "subroots")
    upper = numbered(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"])
    upper_levels, upper_tops = climb(upper, arity)
    root = _all(upper_tops).select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = descend(upper_levels, upper_tops, root).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return descend(levels, tops, keep(above, "source-paths")).select(
        F.col("item.id").alias(id_col), *[F.col("item")[c].alias(c) for c in carry],
        F.col("digest").alias("leaf"), "subroot", "root", "path")


def _all(tops: list[DataFrame]) -> DataFrame:
    """Last digest of each tree, on whatever level it is."""
    found = tops[0].select("tree", "digest")
    for more in tops[1:]:
        found = found.unionByName(more.select("tree", "digest"))
    return found
