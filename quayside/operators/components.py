"""Connected components by alternating large-star and small-star steps.

Each step re-hangs neighbours on the smallest node they know, so long chains
shorten by a constant factor and the rounds grow with the logarithm of the
graph's size. The edge list never grows, and each round is written to the
checkpoint folder: lineage stays short and lost executors cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import checkpointed


def large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.union(edges.select("parent", "node")).toDF("node", "neighbour")
    smallest = both.groupBy("node").agg(F.least(F.min("neighbour"), F.col("node")).alias("parent"))
    return (
        both.where(F.col("neighbour") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("neighbour").alias("node"), "parent")
        .distinct()
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("parent").alias("least"))
    neighbours = edges.join(smallest, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return (
        neighbours.where(F.col("node") != F.col("parent"))
        .union(smallest.select("node", "least"))
        .distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``edges`` links the values of columns ``left`` and ``right``, of one type;
    ``component`` is the smallest node reachable. A node that is not listed is its
    own component's smallest. Edges with a NULL end, loops and repeats add
    nothing. The rounds go on until none changes an edge.
    """
    a, b = F.col(left), F.col(right)
    current = checkpointed(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct()
    )
    seen = _fingerprint(current)
    while True:
        current = checkpointed(small_star(large_star(current)))
        now = _fingerprint(current)
        if now == seen:
            return current.withColumnRenamed("parent", "component")
        seen = now


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and hash sum of the edges: equal for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))).first())


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every ``left`` value with the smallest ``left`` value it is tied to through ``right`` values.

    Returns ``(l, label)`` for all left values, and the distinct ``(l, r)`` edges.
    """
    e = checkpointed(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct())
    hub = e.groupBy("r").agg(F.min("l").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = connected_components(e.join(hub, "r"), "l", "hub")
    labels = (
        e.select("l").distinct()
        .join(found.withColumnRenamed("node", "l"), "l", "left")
        .select("l", F.coalesce("component", "l").alias("label"))
    )
    return labels, e
