"""How orders and persons stood at earlier times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.plans.model import Model

STAGES = ("awaiting_approval", "awaiting_carrier", "in_transit")
ADDRESS = ("zip5", "city_key", "state_key")


def waiting_by_day(orders: DataFrame) -> DataFrame:
    """Orders waiting in each of ``STAGES`` at the end of every day, from typed orders.

    An order adds one to its stage on the day it enters and takes one away on the day
    it leaves, so it is never copied to the days in between. Orders that are
    canceled or unavailable, or delivered without a delivery time, are left out,
    since nobody knows when they closed.
    """
    status = F.coalesce("order_status", F.lit(""))
    known = orders.where(
        F.col("order_purchase_timestamp").isNotNull() & ~status.isin("canceled", "unavailable")
        & ((status != "delivered") | F.col("order_delivered_customer_date").isNotNull())
    )
    never = F.lit("9999-12-31").cast("date")

    def day(column: str):
        return F.coalesce(F.to_date(column), never)

    bought, approved = day("order_purchase_timestamp"), day("order_approved_at")
    shipped, delivered = day("order_delivered_carrier_date"), day("order_delivered_customer_date")
    # A stage ends as soon as any later one begins, even if the order skipped stages.
    stays = [
        (bought, F.least(approved, shipped, delivered)),
        (F.greatest(bought, approved), F.least(shipped, delivered)),
        (F.greatest(bought, shipped), delivered),
    ]
    steps = [F.struct(bought.alias("day"), F.lit(-1).alias("stage"), F.lit(0).alias("step"))]
    for stage, (start, end) in enumerate(stays):
        for at, step in ((start, 1), (end, -1)):
            steps.append(F.when(start < end, F.struct(at.alias("day"), F.lit(stage).alias("stage"), F.lit(step).alias("step"))))
    changes = known.select(F.inline(F.array_compact(F.array(*steps)))).groupBy("day").agg(
        F.bool_or(F.col("stage") == -1).alias("bought"),
        *[F.sum(F.when(F.col("stage") == i, F.col("step")).otherwise(0)).alias(name) for i, name in enumerate(STAGES)],
    )
    # One row per calendar day from here on.
    bought_on = F.when(F.col("bought"), F.col("day"))
    days = changes.agg(F.min(bought_on).alias("first"), F.max(bought_on).alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in STAGES]
    )


def open_orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders waiting for approval, for the carrier or in transit at the end of each day."""
    return waiting_by_day(Model(spark, folder).orders)


def joined_runs(stays: DataFrame, within: list[str]) -> DataFrame:
    """Join neighbouring rows of one person with the same address, taken by ``since``.

    ``stays`` holds ``customer_unique_id``, ``ADDRESS``, ``since`` (time, order id) and
    ``orders``. Only rows that agree on ``within`` are joined; NULL equals NULL.
    """
    ordered = Window.partitionBy(*within).orderBy("since")
    address = F.struct(*ADDRESS)
    moved = (~address.eqNullSafe(F.lag(address).over(ordered))).cast("int")
    run = F.sum("moved").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        stays.withColumn("moved", moved).withColumn("run", run)
        .groupBy(*within, "run")
        .agg(F.min("since").alias("since"), F.sum("orders").alias("orders"), *[F.first(c).alias(c) for c in ADDRESS])
        .drop("run")
    )


def address_periods(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's addresses over time, one row per unbroken run of orders from one address.

    ``valid_to`` is the start of the next period, NULL for the last. Each day's orders are
    joined first, so that a person with very many orders brings only runs together.
    """
    stays = (
        orders.where("order_purchase_timestamp is not null")
        .join(customers.where("customer_unique_id is not null"), "customer_id")
        .select(
            "customer_unique_id", *ADDRESS, F.to_date("order_purchase_timestamp").alias("day"),
            F.struct("order_purchase_timestamp", "order_id").alias("since"), F.lit(1).cast("long").alias("orders"),
        )
    )
    runs = joined_runs(joined_runs(stays, ["customer_unique_id", "day"]), ["customer_unique_id"])
    by_time = Window.partitionBy("customer_unique_id").orderBy("since")
    start = F.col("since.order_purchase_timestamp")
    return runs.select(
        "customer_unique_id", F.row_number().over(by_time).alias("version"), *ADDRESS,
        start.alias("valid_from"), F.lead(start).over(by_time).alias("valid_to"), "orders",
    )


def person_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Where each person lived when, as told by the addresses on their orders."""
    m = Model(spark, folder)
    return address_periods(m.orders, m.customers)


def totals_before(events: DataFrame, key: str, counts: list[str]) -> DataFrame:
    """``key``, ``at`` and the sums of ``counts`` over the key's events strictly before ``at``, for every time of an event.

    Events are summed per second, then per day. Each running total therefore passes over a key's
    days or over the seconds of one day, however many events the key has.
    """
    moments = events.groupBy(key, "at").agg(*[F.sum(c).alias(c) for c in counts]).withColumn("day", F.to_date("at"))
    days = moments.groupBy(key, "day").agg(*[F.sum(c).alias(c) for c in counts])

    def earlier(rows: DataFrame, within: list[str], order: str, suffix: str) -> DataFrame:
        so_far = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.select(key, "day", *([order] if order != "day" else []), *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c + suffix) for c in counts])

    both = earlier(moments, [key, "day"], "at", "_today").join(earlier(days, [key], "day", "_until_today"), [key, "day"])
    return both.select(key, "at", *[(F.col(c + "_until_today") + F.col(c + "_today")).alias(c) for c in counts])


def seller_records(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """What was known about each seller of an order when the order was placed.

    One row per order and seller. An order counts once it was placed, a delivery or review once it
    had also happened; what carries the very time of the purchase is not known yet.
    """
    sold = items.where("seller_id is not null").select("order_id", "seller_id").distinct().join(
        orders.where("order_purchase_timestamp is not null").select(
            "order_id", F.col("order_purchase_timestamp").alias("purchased_at"),
            F.col("order_delivered_customer_date").alias("delivered_at"),
            (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"),
        ), "order_id",
    )
    counts = ["orders", "delivered", "late", "reviews", "scores"]

    def events(rows: DataFrame, at, **values) -> DataFrame:
        # A date before the purchase is an error in the data; the event is known from the purchase on.
        known = F.greatest("purchased_at", at)
        return rows.select("seller_id", known.alias("at"), *[values.get(c, F.lit(0)).cast("long").alias(c) for c in counts])

    scored = reviews.where("score is not null and answered is not null").groupBy("order_id", "answered").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("score").alias("scores")
    )
    one = F.lit(1)
    known = (
        events(sold, "purchased_at", orders=one)
        .union(events(sold.where("delivered_at is not null"), "delivered_at", delivered=one, late=F.coalesce("late", F.lit(False))))
        .union(events(sold.join(scored, "order_id"), "answered", reviews=F.col("reviews"), scores=F.col("scores")))
    )
    before = totals_before(known, "seller_id", counts).withColumnRenamed("at", "purchased_at")
    return sold.select("order_id", "seller_id", "purchased_at").join(before, ["seller_id", "purchased_at"]).select(
        "order_id", "seller_id", "purchased_at", *[F.col(c).alias(f"{c}_before") for c in counts[:4]],
        F.try_divide(F.col("scores").cast("double"), F.col("reviews")).alias("avg_score_before"),
    )


def seller_history_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's orders, deliveries and review scores as known when an order was placed."""
    m = Model(spark, folder)
    return seller_records(m.orders, m.items, m.reviews)
