"""Global ranks and running totals without funnelling all rows into one task.

A window with an ORDER BY and no PARTITION BY sorts every row in a single
task. Instead the rows are range-partitioned on the sort key, each partition
ranks and sums its own rows, and one small table of per-partition counts and
sums (one row per partition) supplies the offsets, joined back by partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import checkpointed


def global_running_total(
    df: DataFrame, order_by: list[Column], value: str, partitions: int | None = None
) -> DataFrame:
    """Add ``rank`` (1-based position in ``order_by``) and ``running`` (sum of ``value``
    over rows up to and including this one). ``order_by`` must be a total order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).withColumn("__pid", F.spark_partition_id())
    # Pin the partition assignment so offsets and rows agree on recomputation.
    ranged = checkpointed(ranged)
    stats = (
        ranged.groupBy("__pid")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__s"))
        .orderBy("__pid")
        .collect()
    )
    offsets, rows_before, sum_before = [], 0, 0
    for r in stats:
        offsets.append((r["__pid"], rows_before, sum_before))
        rows_before += r["__n"]
        sum_before += r["__s"] or 0
    value_type = df.schema[value].dataType.simpleString()
    offset_df = spark.createDataFrame(
        [(p, r, str(s)) for p, r, s in offsets], "__pid int, __rows_before long, __sum_text string"
    ).select("__pid", "__rows_before", F.col("__sum_text").cast(value_type).alias("__sum_before"))
    w = Window.partitionBy("__pid").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("__local_rank", F.row_number().over(w)).withColumn(
        "__local_sum", F.sum(F.coalesce(F.col(value), F.lit(0))).over(w)
    )
    return (
        local.join(F.broadcast(offset_df), "__pid")
        .withColumn("rank", F.col("__rows_before") + F.col("__local_rank"))
        .withColumn("running", F.col("__sum_before") + F.col("__local_sum"))
        .drop("__pid", "__rows_before", "__sum_before", "__local_rank", "__local_sum")
    )


def top_k_per_group(df: DataFrame, group: list[str], order_by: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group, with ``rank`` 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so even a group holding a third of the rows sends at most k
    rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def scalar(df: DataFrame, expr: Column):
    """One aggregate value computed on the cluster and returned to the driver."""
    return df.agg(expr.alias("v")).first()["v"]
