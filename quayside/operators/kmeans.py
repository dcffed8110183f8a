"""Lloyd's k-means on two coordinates with deterministic initial centers.

Points stay distributed; each round assigns every point to the nearest
of the k centers, and one aggregation yields the new centers, the only data that comes
back to the driver. A round also counts how many assignments changed, which
decides when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import checkpointed


def assign(df: DataFrame, centers: list[tuple[float, float]], out: str) -> DataFrame:
    """Add ``out``: the number of the nearest center, the lowest of equally near ones.

    The centers are one array value, so every round runs the same generated code.
    """
    points = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in centers])
    away = F.transform(points, lambda c: F.pow(F.col("x") - c["x"], 2) + F.pow(F.col("y") - c["y"], 2))
    nearest = df.withColumn("__away", away)
    return nearest.withColumn(out, F.array_position("__away", F.array_min("__away")).cast("int") - 1).drop("__away")


def kmeans(points: DataFrame, key: str, x: str, y: str, k: int, max_rounds: int = 100):
    """Cluster ``points`` (key, x, y); initial centers are the points with the k smallest keys.

    Returns (assignments with ``cluster``, list of final centers). An empty
    cluster keeps its center. Stops when no assignment changes or after
    ``max_rounds`` rounds.
    """
    pts = checkpointed(points.select(key, F.col(x).alias("x"), F.col(y).alias("y")))
    seeds = pts.orderBy(key).limit(k).collect()
    centers = [(float(r["x"]), float(r["y"])) for r in seeds]
    if not centers:
        return pts.withColumn("cluster", F.lit(None).cast("int")), []
    previous = None
    for _ in range(max_rounds):
        current = assign(pts, centers, "cluster")
        before = assign(current, previous, "before") if previous else current.withColumn("before", F.lit(-1))
        sums = before.groupBy("cluster").agg(
            F.avg("x").alias("x"), F.avg("y").alias("y"), F.count_if(F.col("cluster") != F.col("before")).alias("changed")
        ).collect()
        previous = centers
        if not any(row["changed"] for row in sums):
            break
        moved = {row["cluster"]: (row["x"], row["y"]) for row in sums}
        centers = [moved.get(i, center) for i, center in enumerate(centers)]
    # The clusters of the last round that ran, not those of the centers it led to.
    return assign(pts, previous, "cluster"), centers
