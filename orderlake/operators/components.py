"""Connected components of a graph that is held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.staging import stage


def _to_lowest(links: DataFrame) -> DataFrame:
    """The lowest of each node ``u``'s neighbours and itself."""
    return links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest node) for every linked node.

    Each round links larger neighbours to a node's lowest neighbour, then does
    the same for the smaller ones, until every component is a star around its
    smallest node. That takes a number of rounds logarithmic in the longest
    chain. Loops and nulls are ignored; no links give no rows.
    """
    links = stage(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_to_lowest(both), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        ).distinct()
        small = large.join(_to_lowest(large), "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("x")
        )
        links = stage(small.select("x.u", "x.v").where(F.col("u") != F.col("v")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
