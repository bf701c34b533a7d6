"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", folder: str | None = None) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of an edge.

    Large-star and small-star steps alternate until nothing changes: each node passes
    its neighbours to the smallest node it knows, so paths shrink by about half a round
    and no node ever gathers its neighbours in memory. The links of each round are written to ``folder``.
    """
    both = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    links = stored(both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links", folder)
    seen = None
    while True:
        # Large star: every greater neighbour of u points to the least node around u.
        around = links.union(links.select("v", "u"))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        links = around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        # Small star: u and its smaller neighbours point to the least of them.
        low = links.groupBy("u").agg(F.min("v").alias("low"))
        joined = links.join(low, "u")
        links = stored(joined.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
                       .union(low.select("u", F.col("low").alias("v"))).distinct(), "links", folder)
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
