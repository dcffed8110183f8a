"""Typed, deduplicated views of the raw datasets.

Picking one row per key uses ``max`` over a struct (fields compared left to
right, NULL smallest). That is an aggregation, so Spark combines partial
results map-side and a key holding a large share of the rows never lands on
one task whole, unlike a window with ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import normalize_nulls
from quayside.functions.parsing import (
    city_key,
    parse_digits,
    parse_money,
    parse_timestamp,
    parse_whole_number,
    state_key,
    status_key,
    zip5,
)

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def greatest_row_per_key(df: DataFrame, key: str, rank_first=()) -> DataFrame:
    """One row per non-NULL ``key``: the greatest by ``rank_first`` then by all columns.

    Columns compare left to right as text with NULL smallest; ``rank_first``
    holds (name, expression) pairs compared before them.
    """
    cols = df.columns
    fields = [expr.alias(name) for name, expr in rank_first] + [
        F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(cols)
    ]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__key"))
        .agg(F.max(F.struct(*fields)).alias("__best"))
    )
    # The grouping column itself tells Spark that keys are unique, so that it can drop unused joins.
    return picked.select(*[F.col("__key" if c == key else f"__best.c{i}").alias(c) for i, c in enumerate(cols)])


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order_id with parsed lifecycle times and a normalized status.

    Among rows sharing an order_id the one with the latest parsed purchase time
    wins (NULL earliest), then the greatest row as text.
    """
    data = normalize_nulls(raw_orders)
    best = greatest_row_per_key(
        data,
        "order_id",
        rank_first=[("__purchase", parse_timestamp(F.col("order_purchase_timestamp")))],
    )
    return best.select(
        "order_id",
        "customer_id",
        status_key(F.col("order_status")).alias("order_status"),
        *[parse_timestamp(F.col(c)).alias(c) for c in ORDER_TIMES],
    )


def typed_order_items(raw_items: DataFrame) -> DataFrame:
    """Distinct order lines with integer line numbers, decimal money and a parsed limit."""
    data = normalize_nulls(raw_items).where(F.col("order_id").isNotNull()).distinct()
    return data.select(
        "order_id",
        parse_digits(F.col("order_item_id")).alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_timestamp(F.col("shipping_limit_date")).alias("shipping_limit_date"),
        parse_money(F.col("price")).alias("price"),
        parse_money(F.col("freight_value")).alias("freight_value"),
    )


def typed_order_payments(raw_payments: DataFrame) -> DataFrame:
    """Distinct payments with integer sequence and instalments and a decimal value."""
    data = normalize_nulls(raw_payments).where(F.col("order_id").isNotNull()).distinct()
    return data.select(
        "order_id",
        parse_digits(F.col("payment_sequential")).alias("payment_sequential"),
        status_key(F.col("payment_type")).alias("payment_type"),
        parse_digits(F.col("payment_installments")).alias("payment_installments"),
        parse_money(F.col("payment_value")).alias("payment_value"),
    )


PRODUCT_NUMBERS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def typed_products(raw_products: DataFrame) -> DataFrame:
    """One row per product_id with integer counts and dimensions and a package volume."""
    best = greatest_row_per_key(normalize_nulls(raw_products), "product_id")
    typed = best.select(
        "product_id",
        "product_category_name",
        *[parse_whole_number(F.col(c)).alias(c) for c in PRODUCT_NUMBERS],
    )
    volume = (
        F.col("product_length_cm").cast("bigint")
        * F.col("product_height_cm").cast("bigint")
        * F.col("product_width_cm").cast("bigint")
    )
    return typed.withColumn("volume_cm3", volume)


def typed_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer_id with canonical zip prefix, city key and state."""
    best = greatest_row_per_key(normalize_nulls(raw_customers), "customer_id")
    return best.select(
        "customer_id",
        "customer_unique_id",
        zip5(F.col("customer_zip_code_prefix")).alias("zip5"),
        city_key(F.col("customer_city")).alias("city_key"),
        state_key(F.col("customer_state")).alias("state_key"),
    )


def typed_sellers(raw_sellers: DataFrame) -> DataFrame:
    """One row per seller_id (greatest row) with canonical zip prefix, city key and state."""
    best = greatest_row_per_key(normalize_nulls(raw_sellers), "seller_id")
    return best.select(
        "seller_id",
        zip5(F.col("seller_zip_code_prefix")).alias("zip5"),
        city_key(F.col("seller_city")).alias("city_key"),
        state_key(F.col("seller_state")).alias("state_key"),
    )


def category_lookup(raw_translation: DataFrame) -> DataFrame:
    """Portuguese category name to its (smallest) English name."""
    data = normalize_nulls(raw_translation)
    return (
        data.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.min("product_category_name_english").alias("english"))
    )


def product_category_english(products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Every typed product with its English category, or the Portuguese name as fallback.

    The lookup holds one row per category, a small dimension Spark broadcasts
    when its measured size is under the broadcast threshold.
    """
    lookup = category_lookup(raw_translation)
    joined = products.select("product_id", "product_category_name").join(
        lookup, "product_category_name", "left"
    )
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce(F.col("english"), F.col("product_category_name")).alias("category_en"),
        (F.col("english").isNotNull()).alias("translated"),
    )
