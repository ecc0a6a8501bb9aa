"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstats.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger neighbours to
    its smallest one, then its smaller neighbours. Both are an aggregate and a join on
    the node, so a node with many links is combined before it is shuffled, and the graph
    turns into stars within a few rounds. Links are checkpointed each round, since the
    next one would otherwise recompute all earlier ones.
    """
    work_dir(links.sparkSession)

    def linked_to_least(pairs: DataFrame, with_self: bool) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        moved = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        if with_self:
            moved = moved.union(least.select("u", F.col("m").alias("v")))
        return moved.filter("u > v").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    edges = edges.checkpoint()
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        edges = both.join(larger, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = linked_to_least(edges.filter("u > v").distinct(), with_self=True).checkpoint()
        before, now = now, state(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
