"""The typed e-commerce model built from the raw datasets.

``Model`` names each typed view once; every query function takes
(spark, folder) where ``folder`` holds the raw tables. Views are lazy plans,
so a query only reads the tables and columns it needs, and Spark reuses a
shared shuffle when one view feeds a query twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.geo import haversine_km, in_country
from quayside.functions.nulls import normalize_nulls
from quayside.functions.parsing import city_key, parse_decimal_number, parse_timestamp, score_value, state_key, zip5
from quayside.operators import typed
from quayside.session import checkpointed, work_database
from quayside.sources.raw import read_normalized, read_raw


class Model:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def normalized(self, name: str) -> DataFrame:
        return read_normalized(self.spark, self.folder, name)

    @cached_property
    def orders(self) -> DataFrame:
        return typed.typed_orders(self.raw("raw_orders"))

    @cached_property
    def items(self) -> DataFrame:
        return typed.typed_order_items(self.raw("raw_order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return typed.typed_order_payments(self.raw("raw_order_payments"))

    @cached_property
    def products(self) -> DataFrame:
        return typed.typed_products(self.raw("raw_products"))

    @cached_property
    def customers(self) -> DataFrame:
        return typed.typed_customers(self.raw("raw_customers"))

    @cached_property
    def reviews(self) -> DataFrame:
        """Reviews, exact repeated rows once, with their score and the time of the answer."""
        return self.normalized("raw_order_reviews").distinct().select(
            "review_id", "order_id", score_value(F.col("review_score")).alias("score"),
            parse_timestamp(F.col("review_answer_timestamp")).alias("answered"),
        )

    @cached_property
    def sellers(self) -> DataFrame:
        return typed.typed_sellers(self.raw("raw_sellers"))

    @cached_property
    def categories(self) -> DataFrame:
        return typed.product_category_english(self.products, self.raw("raw_category_translation"))

    @cached_property
    def lines(self) -> DataFrame:
        """Typed order lines whose order exists in the typed orders."""
        return self.items.join(self.orders.select("order_id"), "order_id", "left_semi")

    @cached_property
    def facts(self) -> DataFrame:
        """One row per known-order line with its order, customer, seller and category."""
        o = self.orders.select(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp"
        )
        c = self.customers.select(
            "customer_id", "customer_unique_id", F.col("state_key").alias("customer_state")
        )
        s = self.sellers.select("seller_id", F.col("state_key").alias("seller_state"))
        p = self.categories.select("product_id", "category_en")
        joined = (
            self.items.join(o, "order_id", "inner")
            .join(c, "customer_id", "left")
            .join(s, "seller_id", "left")
            .join(p, "product_id", "left")
        )
        return joined.select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "customer_unique_id",
            "customer_state",
            "seller_state",
            "category_en",
            "order_status",
            "order_purchase_timestamp",
            "price",
            "freight_value",
        )

    @cached_property
    def geo_rows(self) -> DataFrame:
        """Geolocation rows with canonical zip, parsed coordinates and state key."""
        g = self.normalized("raw_geolocation")
        lat = parse_decimal_number(F.col("geolocation_lat"))
        lng = parse_decimal_number(F.col("geolocation_lng"))
        return g.select(
            zip5(F.col("geolocation_zip_code_prefix")).alias("zip5"),
            F.col("geolocation_lat").alias("lat_text"),
            F.col("geolocation_lng").alias("lng_text"),
            lat.alias("lat"),
            lng.alias("lng"),
            state_key(F.col("geolocation_state")).alias("state_key"),
        )

    @cached_property
    def centroids(self) -> DataFrame:
        """One row per canonical zip: row and point counts, mean point and main state.

        Rows are first counted per distinct (zip, point), which folds the many
        exact copies map-side; points outside the country count as one without place.
        States are counted apart, so that Spark leaves them out where nobody asks for them.
        """
        rows = self.geo_rows.where(F.col("zip5").isNotNull())
        valid = in_country(F.col("lat"), F.col("lng"))
        points = (
            rows.select("zip5", *[F.when(valid, F.col(c)).alias(c) for c in ("lat", "lng")])
            .groupBy("zip5", "lat", "lng")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("zip5")
            .agg(
                F.sum("n").alias("raw_rows"),
                F.count("lat").alias("points"),
                F.avg("lat").alias("lat"),
                F.avg("lng").alias("lng"),
            )
        )
        states = (
            rows.where(F.col("state_key").isNotNull())
            .groupBy("zip5", "state_key")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("zip5")
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), "state_key")).alias("top"))
            .select("zip5", F.col("top.state_key").alias("state_key"))
        )
        return points.join(states, "zip5", "left").select("zip5", "raw_rows", "points", "lat", "lng", "state_key")

    @cached_property
    def located_zips(self) -> DataFrame:
        """``(zip5, lat, lng)`` of every zip prefix with a centroid."""
        return self.centroids.where("lat is not null and lng is not null").select("zip5", "lat", "lng")

    def store_located_zips(self) -> None:
        """Compute ``located_zips`` now, for queries that look places up in several jobs, and broadcast it to joins.

        Five digits make at most 100,000 prefixes, so it stays small however many rows there are.
        """
        self.located_zips = F.broadcast(checkpointed(self.located_zips))


def _model(spark, folder) -> Model:
    return Model(spark, folder)


def typed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders written as a table; one row per order_id."""
    return write_table(spark, _model(spark, folder).orders, "typed_orders")


def typed_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines written as a table; exact repeats removed."""
    return write_table(spark, _model(spark, folder).items, "typed_order_items")


def typed_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).payments


def typed_products(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).products


def typed_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).customers


def product_category_english(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).categories


def order_line_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The wide line fact table, written as a table and read back."""
    return write_table(spark, _model(spark, folder).facts, "order_line_facts")


def facts_per_order(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One wide row per order with its customer, goods, payments, delivery and last answered review.

    Lines, payments and reviews are summed up per order before they are joined, so an
    order with very many of them is one row like any other.
    """
    def total(*amounts: str):
        return F.sum(sum(F.coalesce(a, F.lit(0)) for a in amounts)).cast("decimal(18,2)")

    goods = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_lines"), total("price").alias("goods_value"), total("freight_value").alias("freight_value")
    )
    paid = payments.groupBy("order_id").agg(total("payment_value").alias("paid"))
    reviewed = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.max(F.struct("answered", "review_id", "score")).alias("last_review")
    )
    people = customers.select("customer_id", "customer_unique_id", "state_key")
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    joined = orders
    for part, key in ((goods, "order_id"), (paid, "order_id"), (reviewed, "order_id"), (people, "customer_id")):
        joined = joined.join(part, key, "left")
    return joined.select(
        "order_id", "customer_unique_id", "state_key", "order_status", "order_purchase_timestamp",
        F.coalesce("order_lines", F.lit(0)).cast("long").alias("order_lines"),
        *[F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("goods_value", "freight_value", "paid")],
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.col("last_review.score").alias("review_score"),
        (F.timestamp_diff("MICROSECOND", bought, delivered) / 86_400e6).alias("delivery_days"),
        (F.to_date(delivered) > F.to_date("order_estimated_delivery_date")).alias("late"),
    )


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The wide order fact table, written as a table and read back."""
    m = _model(spark, folder)
    return write_table(spark, facts_per_order(m.orders, m.customers, m.items, m.payments, m.reviews), "order_facts")


def geolocation_zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).centroids


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh work database and return it."""
    db = work_database(spark, name)
    df.write.format("parquet").saveAsTable(f"`{db}`.`{name}`")
    return spark.table(f"`{db}`.`{name}`")


def zip_prefix_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct zip spelling in customers, sellers and geolocation, with its zip5."""
    m = _model(spark, folder)
    sources = [
        ("customers", "raw_customers", "customer_zip_code_prefix"),
        ("sellers", "raw_sellers", "seller_zip_code_prefix"),
        ("geolocation", "raw_geolocation", "geolocation_zip_code_prefix"),
    ]
    parts = [
        m.normalized(t).select(F.col(c).alias("raw_zip"), F.lit(label).alias("src"))
        for label, t, c in sources
    ]
    allz = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        allz.where(F.col("raw_zip").isNotNull())
        .groupBy("raw_zip")
        .agg(*[F.count_if(F.col("src") == label).alias(label) for label, _, _ in sources])
        .select("raw_zip", zip5(F.col("raw_zip")).alias("zip5"), "customers", "sellers", "geolocation")
    )


def city_name_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """One canonical name per (state, folded city): spelling count, rows, preferred spelling."""
    m = _model(spark, folder)
    sources = [
        ("raw_customers", "customer_city", "customer_state"),
        ("raw_sellers", "seller_city", "seller_state"),
        ("raw_geolocation", "geolocation_city", "geolocation_state"),
    ]
    parts = [
        m.normalized(t).select(F.col(c).alias("city"), F.col(s).alias("state"))
        for t, c, s in sources
    ]
    allc = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("city").isNotNull())
    per_spelling = allc.groupBy(
        state_key(F.col("state")).alias("state_key"),
        city_key(F.col("city")).alias("city_key"),
        "city",
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("state_key", "city_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("city"))).getField("city").alias(
            "preferred"
        ),
    )


def customer_person_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per person (customer_unique_id): customer ids, orders and first and last purchase."""
    m = _model(spark, folder)
    per_customer = m.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    people = m.customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id"
    )
    return (
        people.join(per_customer, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("customer_ids"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )


def geolocation_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable geolocation points with the first reason that applies.

    Reasons: no_zip, unparsed, outside (the country box), far (over 50 km
    from the zip's centroid). ``copies`` counts raw rows per (zip5, lat, lng text).
    """
    m = _model(spark, folder)
    grouped = m.geo_rows.groupBy("zip5", "lat_text", "lng_text").agg(
        F.count(F.lit(1)).alias("copies"), F.first("lat").alias("lat"), F.first("lng").alias("lng")
    )
    cent = m.centroids.select("zip5", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    joined = grouped.join(cent, "zip5", "left")
    dist = haversine_km(F.col("lat"), F.col("lng"), F.col("c_lat"), F.col("c_lng"))
    reason = (
        F.when(F.col("zip5").isNull(), F.lit("no_zip"))
        .when(F.col("lat").isNull() | F.col("lng").isNull(), F.lit("unparsed"))
        .when(~in_country(F.col("lat"), F.col("lng")), F.lit("outside"))
        .when(F.col("c_lat").isNotNull() & (dist > 50.0), F.lit("far"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "zip5",
            F.col("lat_text").alias("lat"),
            F.col("lng_text").alias("lng"),
            "reason",
            "copies",
        )
    )


def orders_by_month_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders written partitioned by purchase month ('unknown' without a time).

    The table is replaced as a whole on every run; the result lists each
    partition with its order count, read back from the written table.
    """
    from quayside.sinks import tables

    db = work_database(spark, "orders_by_month")
    table = f"{db}.orders_by_month"
    month = F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM"), F.lit("unknown"))
    tables.replace_rows(
        _model(spark, folder).orders.withColumn("purchase_month", month),
        table,
        partition_by=["purchase_month"],
    )
    return spark.table(f"`{db}`.`orders_by_month`").groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders")
    )
