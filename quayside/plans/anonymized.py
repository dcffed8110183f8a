"""Customers and their orders, payments and reviews without what tells who the customers are.

Every id is replaced by a keyed hash (HMAC-SHA-256): equal ids stay equal, and nobody
without the key can compute a reference from an id. Addresses are widened to areas that at
least ``LEAST_PERSONS`` persons share.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.typed import ORDER_TIMES
from quayside.plans.model import Model
from quayside.session import checkpointed, work_database

LEAST_PERSONS = 10
ZIP_DIGITS = 5
HASH_BLOCK = 64


class References:
    """Turns ids into references with a secret ``key`` of at most 64 bytes.

    The key reaches the query as the value of a subquery, so neither plans nor
    event logs show it.
    """

    def __init__(self, spark: SparkSession, key: bytes):
        if not 16 <= len(key) <= HASH_BLOCK:
            raise ValueError("the key must have 16 to 64 bytes")
        padded = key.ljust(HASH_BLOCK, b"\0")
        pads = [(bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded))]
        self.pads = spark.createDataFrame(pads, "inner_pad binary, outer_pad binary")

    def of(self, column: str) -> Column:
        """The reference of the id in ``column``; NULL for NULL."""
        inner, outer = (self.pads.select(c).scalar() for c in self.pads.columns)
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(column).cast("binary")), 256))), 256)


def areas(customers: DataFrame, least_persons: int = LEAST_PERSONS) -> DataFrame:
    """``(zip5, area)`` for every zip whose customers can be released, NULL zips included.

    An area is the longest beginning of the zip that at least ``least_persons`` persons share,
    counting only zips that no longer beginning has placed. All customers of a zip are
    therefore placed together, and the result has at most one row per zip: 100,001.
    """
    addresses = checkpointed(customers.select("customer_unique_id", "zip5").distinct())
    placed = None
    for length in range(ZIP_DIGITS, -1, -1):
        area = F.substring("zip5", 1, length) if length else F.lit("")
        left = addresses
        if placed is not None:
            left = addresses.join(F.broadcast(placed.select(F.col("zip5").alias("done"))), F.col("zip5").eqNullSafe(F.col("done")), "left_anti")
        left = left.withColumn("area", area).where("area is not null")
        shared = left.groupBy("area").agg(F.count_distinct("customer_unique_id").alias("persons")).where(F.col("persons") >= least_persons)
        found = left.select("zip5", "area").distinct().join(shared, "area", "left_semi").select("zip5", "area")
        placed = checkpointed(found if placed is None else placed.union(found))
    return placed


def release_tables(m: Model, refs: References) -> dict[str, DataFrame]:
    """The tables to share: released customers and their orders, lines, payments and reviews.

    Customers without a person or with an address that too few share are left out, and so is
    all that belongs to them. City, state and review texts are in no table.
    """
    people = m.customers.where("customer_unique_id is not null").select("customer_id", "customer_unique_id", "zip5")
    placed = F.broadcast(areas(people).withColumnRenamed("zip5", "placed"))
    released = people.join(placed, F.col("zip5").eqNullSafe(F.col("placed")))
    orders = m.orders.join(released.select("customer_id"), "customer_id", "left_semi")
    order_ref = refs.of("order_id").alias("order_ref")

    def theirs(rows: DataFrame) -> DataFrame:
        return rows.join(orders.select("order_id"), "order_id", "left_semi")

    return {
        "customers": released.select(
            refs.of("customer_id").alias("customer_ref"), refs.of("customer_unique_id").alias("person_ref"), "area"
        ),
        "orders": orders.select(order_ref, refs.of("customer_id").alias("customer_ref"), "order_status", *ORDER_TIMES),
        "order_items": theirs(m.items).select(order_ref, *[c for c in m.items.columns if c != "order_id"]),
        "order_payments": theirs(m.payments).select(order_ref, *[c for c in m.payments.columns if c != "order_id"]),
        "order_reviews": theirs(m.reviews).select(refs.of("review_id").alias("review_ref"), order_ref, "score", "answered"),
    }


def anonymized_release(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Write the tables to share into one database and return its customers.

    With the same ``key`` later releases use the same references; without one, a fresh key
    is made and forgotten, so that releases can't be tied together.
    """
    database = work_database(spark, "anonymized")
    for name, rows in release_tables(Model(spark, folder), References(spark, key or secrets.token_bytes(32))).items():
        rows.write.saveAsTable(f"{database}.{name}")
    return spark.table(f"{database}.customers")
