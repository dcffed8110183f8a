"""Row-level differences between two full deliveries of a dataset, and their application.

A feed holds one row per key that was inserted, updated or deleted. Applied to a
table with the earlier delivery it gives the later one; applied again it changes
nothing, so an interrupted job can simply run once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sinks import tables

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def change_feed(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """``key``, ``change``, ``changed_columns`` and the other columns, for every key that differs.

    ``key`` is unique and never NULL in both deliveries, which have the same columns;
    NULL equals NULL. Values are the later delivery's, for a delete the earlier's.
    ``changed_columns`` lists an update's differing columns in table order and is
    empty otherwise. Deliveries already grouped by ``key`` are compared without
    another shuffle.
    """
    others = [c for c in later.columns if c != key]
    old = earlier.select(key, F.struct(*others).alias("__old"))
    new = later.select(key, F.struct(*others).alias("__new"))
    inserted, deleted = F.col("__old").isNull(), F.col("__new").isNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}")), F.lit(c)) for c in others
    ]))
    nothing = F.array().cast("array<string>")
    return (
        old.join(new, key, "full_outer")
        .withColumn("change", F.when(inserted, INSERT).when(deleted, DELETE).otherwise(UPDATE))
        .withColumn("changed_columns", F.when(inserted | deleted, nothing).otherwise(differing))
        .where((F.col("change") != UPDATE) | (F.size("changed_columns") > 0))
        .withColumn("__row", F.coalesce("__new", "__old"))
        .select(key, "change", "changed_columns", *[F.col(f"__row.{c}").alias(c) for c in others])
    )


def apply_changes(spark: SparkSession, feed: DataFrame, table: str, key: str) -> int:
    """Bring ``table`` up to the delivery that ``feed`` leads to; returns its rows afterwards.

    Readers see the table as it was until the complete new one takes its place.
    """
    held = spark.table(table)
    untouched = held.join(feed.select(key), key, "left_anti").select(*held.columns)
    written = feed.where(F.col("change") != DELETE).select(*held.columns)
    return tables.replace_rows(untouched.union(written), table)
