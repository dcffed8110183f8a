"""What is bought together, and who could have sold it from nearer by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.nearest_site import nearest_sites
from quayside.plans.analytics import located_lines, located_sellers
from quayside.plans.model import Model
from quayside.session import checkpointed


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products sharing a basket, with how often and how much more often than chance.

    ``lines`` holds ``order_id`` and ``product_id``; a basket is an order's set of
    products. Pairs are formed within baskets and counted map-side, so a product
    that is in a third of all baskets never gathers its rows in one task.
    """
    baskets = checkpointed(lines.where("product_id is not null").select("order_id", "product_id").distinct())
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = (
        baskets.toDF("order_id", "product_a").join(baskets.toDF("order_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    share = F.col("orders").cast("double")
    return (
        pairs.join(per_product.toDF("product_a", "baskets_a"), "product_a")
        .join(per_product.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a", "product_b", "orders",
            (share / F.col("baskets_a")).alias("share_a"),
            (share / F.col("baskets_b")).alias("share_b"),
            (share * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
        )
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products that were bought in one order, for cross-selling."""
    return bought_together(Model(spark, folder).items)


def nearest_product_seller(spark: SparkSession, folder: str) -> DataFrame:
    """For each order line, the seller of the same product nearest to the customer.

    The search runs once per product and customer zip prefix, not per line.
    """
    m = Model(spark, folder)
    m.store_located_zips()
    lines = checkpointed(located_lines(m).where("product_id is not null").select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_zip5", "c_lat", "c_lng", "distance_km"
    ))
    sellers = m.items.select("product_id", "seller_id").distinct().join(located_sellers(m), "seller_id").select(
        "product_id", F.col("seller_id").alias("site_id"), F.col("s_lat").alias("lat"), F.col("s_lng").alias("lng")
    )
    customers = lines.select("product_id", "customer_zip5", F.col("c_lat").alias("lat"), F.col("c_lng").alias("lng"))
    nearest = nearest_sites(customers, sellers, "product_id", "customer_zip5")
    return lines.join(nearest, ["product_id", "customer_zip5"]).select(
        "order_id", "order_item_id", "product_id", "seller_id", "distance_km",
        F.col("site_id").alias("nearest_seller_id"), F.col("km").alias("nearest_km"),
    )
