"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import keep


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of a link.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller neighbours too.  Each
    step is an aggregation and a join, so that no node's links have to meet
    in one task, and the number of rounds grows with the logarithm of the
    longest chain.  Links with a null end and links of a node to itself are
    ignored.
    """
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    links, before = keep(links, "links"), None
    while (now := _signature(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least")).withColumn("least", F.least("hi", "least"))
        links = both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        least = links.groupBy("hi").agg(F.min("lo").alias("least"))
        links = links.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        links = keep(links.unionByName(least.withColumnRenamed("least", "lo")).distinct(), "links")
    nodes = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.xxhash64("lo", "hi") % 1000003)).first())
