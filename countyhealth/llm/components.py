"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyhealth.session import materialize


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("a"), F.col("least").alias("b")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    moved = down.join(least, "node").where("other > least").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("node", "least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of `edges` (a, b), component being its smallest node.

    Self-links, repeated links and links with a null end are ignored; nodes that have no other link are not
    returned.  Each round's links are written to the shared checkpoint folder.  Rounds go on until nothing
    changes, however long the chains are.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        edges = materialize(small_star(large_star(edges)), "links")
