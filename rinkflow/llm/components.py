"""Connected components of a link table, computed with joins and group-bys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id; component is the smallest id reachable.

    `links` has columns a and b. Every round points each id's larger neighbours
    and then its smaller ones at the smallest id seen (large star, small star),
    until nothing changes; long chains shrink by a constant factor per round.
    """
    edges = (links.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = stored(edges, "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(small.select("a", F.col("low").alias("b"))
                       .union(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
