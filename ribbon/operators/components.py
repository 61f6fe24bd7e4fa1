"""Connected components by repeated shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ribbon.session import checkpoint_root


def linked_components(links: DataFrame) -> DataFrame:
    """Components of the graph of ``links`` (two columns of node keys).

    Returns ``node`` and ``component``, the smallest node of its component,
    for every node that a link names.  Each round moves all links of a node to
    its smallest neighbour, first those to larger nodes, then those to smaller
    ones, until every node is linked to its component's smallest one alone.
    The number of rounds grows with the logarithm of the longest chain.  All
    minimums are combined before a shuffle, and rounds are checkpointed to the
    shared folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    named = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = named.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = named.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = moved.unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Components of the graph whose ``node`` values are linked through a
    shared ``via`` value.

    Returns one row per node: ``node`` and ``group_id`` = the smallest node in
    its component.  Each ``via`` value links its nodes to the smallest of them,
    so one that many nodes share adds no more links than it has nodes.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).where(F.col("n").isNotNull() & F.col("v").isNotNull()).distinct()
    links = pairs.join(pairs.groupBy("v").agg(F.min("n").alias("m")), "v").select("n", "m").distinct()
    return linked_components(links).select(F.col("node").alias(node), F.col("component").alias("group_id"))
