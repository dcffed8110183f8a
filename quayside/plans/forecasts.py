"""Models that look ahead: delivery times to promise and weekly demand to stock for."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.quantile_regression import fit_quantile
from quayside.operators.ranking import scalar
from quayside.plans.analytics import delivered_orders, located_lines, seconds_between
from quayside.plans.model import Model
from quayside.session import checkpointed, work_folder

PROMISE_FROM = "2018-07-01 00:00:00"
KEPT_PROMISES = 0.9
LEAST_DAYS = 0.5
FEATURES = ("estimated_days", "distance_km", "weight_kg", "order_lines", "route_days")

FORECAST_WEEKS = 8
#: Weeks of history that the level of all sales and each category's share of them are taken from.
LEVEL_WEEKS, SHARE_WEEKS = 8, 52


def known_at_purchase(m: Model, orders: DataFrame, cutoff: Column) -> DataFrame:
    """``orders`` with ``FEATURES``: what is known when each is placed, and past delivery days on its route.

    Only orders delivered before ``cutoff`` count as the past. What is missing takes the mean of the rows that have it.
    """
    goods = m.items.join(m.products.select("product_id", "product_weight_g"), "product_id", "left").join(
        m.sellers.select("seller_id", F.col("state_key").alias("seller_state")), "seller_id", "left"
    ).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("order_lines"), (F.sum("product_weight_g") / 1000.0).alias("weight_kg"), F.min("seller_state").alias("seller_state")
    )
    far = located_lines(m).groupBy("order_id").agg(F.max("distance_km").alias("distance_km"))
    rows = checkpointed(
        orders.join(goods, "order_id", "left").join(far, "order_id", "left")
        .withColumn("estimated_days", seconds_between(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")) / 86400.0)
    )
    past = rows.where(F.col("order_delivered_customer_date") < cutoff)
    route = past.groupBy("seller_state", "state_key").agg(F.avg("days").alias("route_days")).toDF("from_state", "to_state", "route_days")
    rows = rows.join(route, F.col("seller_state").eqNullSafe(F.col("from_state")) & F.col("state_key").eqNullSafe(F.col("to_state")), "left")
    means = past.agg(F.avg("days").alias("route_days"), *[F.avg(c).alias(c) for c in FEATURES if c != "route_days"]).first().asDict()
    return rows.fillna({name: means[name] or 0.0 for name in FEATURES})


def promised_days(m: Model, since: str = PROMISE_FROM, kept: float = KEPT_PROMISES) -> DataFrame:
    """``(order_id, promised_days)`` for delivered orders purchased at or after ``since``.

    The model learns from orders delivered before ``since`` and is saved in the session's shared folder. About
    ``kept`` of all orders should arrive within the promise.
    """
    cutoff = F.lit(since).cast("timestamp_ntz")
    rows = checkpointed(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        .transform(known_at_purchase(m, delivered_orders(m), cutoff))
        .select("order_id", "order_purchase_timestamp", "order_delivered_customer_date", F.col("days").alias("label"), "features")
    )
    model = fit_quantile(rows.where(F.col("order_delivered_customer_date") < cutoff).select("features", "label"), kept)
    model.write().save(work_folder(m.spark, "delivery_promise_model"))
    asked = rows.where(F.col("order_purchase_timestamp") >= cutoff)
    return model.transform(asked).select("order_id", F.greatest("prediction", F.lit(LEAST_DAYS)).alias("promised_days"))


def delivery_promise_model(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery days to promise each recent order, so that nine in ten arrive in time."""
    return promised_days(Model(spark, folder))


def weekly_forecast(lines: DataFrame) -> DataFrame:
    """``(category_en, week_start, units_forecast)`` for the last ``FORECAST_WEEKS`` full weeks in ``lines``.

    ``lines`` has ``category_en`` and ``order_purchase_timestamp``. All sales are expected to stay at the level of the
    last weeks before, and to spread over categories as they did in the last year: a single category sells
    too little in a few weeks to tell its own level. Weeks without sales count 0.
    """
    lines = lines.where("category_en is not null and order_purchase_timestamp is not null")
    latest = scalar(lines, F.date_trunc("week", F.max("order_purchase_timestamp")).cast("date"))
    first = F.date_sub(F.lit(latest).cast("date"), 7 * FORECAST_WEEKS)
    day = F.to_date("order_purchase_timestamp")

    def units(weeks: int) -> Column:
        return F.count_if(day >= F.date_sub(first, 7 * weeks)).cast("double")

    sold = checkpointed(lines.where(day < first).groupBy("category_en").agg(units(LEVEL_WEEKS).alias("recent"), units(SHARE_WEEKS).alias("units")))
    total = sold.agg(F.sum("recent").alias("recent"), F.sum("units").alias("units")).first()
    per_unit = total["recent"] / LEVEL_WEEKS / total["units"] if total["units"] else 0.0
    weeks = F.explode(F.transform(F.sequence(F.lit(0), F.lit(FORECAST_WEEKS - 1)), lambda week: F.date_add(first, week * 7)))
    return sold.select("category_en", weeks.alias("week_start"), (F.col("units") * per_unit).alias("units_forecast"))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units to expect per English category in each of the last eight full weeks, from the weeks before them."""
    return weekly_forecast(Model(spark, folder).facts)
