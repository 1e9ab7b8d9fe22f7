"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finspark.sources.files import shared_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of ``links``
    (``a``, ``b``; bigint). Links from a node to itself only name it; nodes
    without a link are not listed; null ends are passed over.

    Every round hangs each node's larger neighbours, then its smaller ones, on the
    smallest node near it, until all links end at their component's smallest node.
    Minima are taken with partial aggregation and links are joined to them, so a
    node with very many links is never gathered in one place."""
    spark = links.sparkSession
    shared_work_dir(spark)
    links = links.where("a is not null and b is not null")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.where("a != b")
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.union(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
