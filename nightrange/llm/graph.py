"""Connected components of large graphs, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.sources.tables import stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node around: the larger neighbours, or the smaller ones and the node itself."""
    if large:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = around.join(least, "u")
    if large:
        out = linked.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    return out.filter("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (u, v) but the smallest ones.

    Large-star and small-star steps alternate until nothing changes, so the number of
    rounds grows with the logarithm of the longest path. Nodes that no edge names, and
    the smallest node of each component, have no row.
    """
    last = None
    while True:
        edges = stage(_star(_star(edges, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        last = state
