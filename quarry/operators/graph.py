"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_folder


def _links_to_smallest(edges: DataFrame) -> DataFrame:
    """One round over edges ``(hi, lo)`` with ``hi > lo``: first every node links its larger
    neighbours to the smallest node it sees, then every node links its smaller neighbours,
    and itself, to the smallest of them. Both steps keep the components as they are."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    lower = large.join(lowest, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return lower.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``), where the
    component is its smallest node.

    Rounds repeat until the edges stay the same; their number grows with the logarithm of the
    longest chain, not with its length. Each round is written to the shared folder and read
    back, so neither lineage nor planning time grows and a lost executor repeats one round at
    most. A node with many neighbours is a skewed join key, which adaptive execution splits.
    Edges with a null end and loops are ignored, except that a loop keeps its node.
    """
    folder = new_run_folder(spark, "components")
    ends = edges.where("a IS NOT NULL AND b IS NOT NULL")
    ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().write.parquet(f"{folder}/all")
    everything = spark.read.parquet(f"{folder}/all")
    current, before, n = everything.where("hi > lo"), None, 0
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            break
        before, n = now, n + 1
        _links_to_smallest(current).write.parquet(f"{folder}/{n}")
        current = spark.read.parquet(f"{folder}/{n}")
    roots = everything.select(F.col("lo").alias("node")).union(everything.select("hi")).distinct()
    return roots.join(current.select(F.col("hi").alias("node"), "lo"), "node", "left").select(
        "node", F.coalesce("lo", "node").alias("component")
    )
