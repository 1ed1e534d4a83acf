"""Connected components of a large table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (a, b); the component is its smallest node.

    Alternates two contractions until nothing changes: every node hangs its larger neighbours under
    the smallest node it knows, then its smaller ones. The number of passes grows with the logarithm of
    the longest chain. Minima are combined before they are shuffled, so a node may have any number of
    neighbours. Links of a node with itself and repeated links are allowed; no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    edges, before = edges.checkpoint(), None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _hang(both, both.filter("v > u"), keep_self=False)
        edges = _hang(edges, edges, keep_self=True).checkpoint()
    return nodes.join(edges.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )


def _hang(known: DataFrame, moved: DataFrame, keep_self: bool) -> DataFrame:
    """Link the moved neighbours of each node u, and u itself if asked, to the smallest node known to u."""
    lowest = known.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    hung = moved.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    if keep_self:
        hung = hung.unionByName(lowest.withColumnRenamed("low", "v"))
    return hung.filter("u > v").distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
