"""Checks and profiles of the raw datasets, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.nulls import normalize_nulls
from quayside.operators import profile, quality
from quayside.operators.components import bipartite_components
from quayside.operators.profile import union_all
from quayside.schemas import MANIFEST, spec_for
from quayside.sources.raw import read_normalized, read_raw
from quayside.plans.model import Model


def null_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The reviews dataset with every token cell as NULL; nothing else changes."""
    return normalize_nulls(read_raw(spark, folder, "raw_order_reviews"))


def _each_raw(spark, folder, build, specs=MANIFEST) -> DataFrame:
    return union_all([build(read_raw(spark, folder, s.raw_table), s) for s in specs])


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of every column of the nine raw datasets."""
    return _each_raw(spark, folder, lambda df, s: profile.infer_types(df, s.raw_table))


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and per-column position, non-NULL count and type of the nine datasets."""
    return _each_raw(spark, folder, lambda df, s: profile.schema_profile(df, s.raw_table))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact non-NULL counts and approximate distinct counts for every raw column."""
    return _each_raw(spark, folder, lambda df, s: profile.approx_column_profile(df, s.raw_table))


def null_token_census(spark: SparkSession, folder: str) -> DataFrame:
    """How missing values are spelt in every raw column."""
    return _each_raw(spark, folder, lambda df, s: profile.null_token_census(df, s.raw_table))


def to_text(spark: SparkSession, folder: str) -> DataFrame:
    """The products dataset rendered as canonical text of each column's inferred type."""
    df = read_normalized(spark, folder, "raw_products")
    types = profile.inferred_type_map(df, normalized=True)
    return profile.to_text(df, types, normalized=True)


def staging_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first n orders rows by order_id (then the other columns), values as they are."""
    return profile.preview(read_raw(spark, folder, "raw_orders"), n, ["order_id"])


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fully repeated rows per raw dataset."""
    return _each_raw(spark, folder, lambda df, s: quality.exact_duplicates(df, s.raw_table))


def key_uniqueness_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, repeated and conflicting keys of each keyed dataset."""
    keyed = [s for s in MANIFEST if s.natural_key]
    return union_all(
        [
            quality.key_uniqueness(read_raw(spark, folder, s.raw_table), s.raw_table, list(s.natural_key))
            for s in keyed
        ]
    )


# Relations implied by column names: (child table, column, parent table, column).
RELATIONS = (
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ("raw_order_payments", "order_id", "raw_orders", "order_id"),
    ("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_products", "product_category_name", "raw_category_translation", "product_category_name"),
    ("raw_customers", "customer_zip_code_prefix", "raw_geolocation", "geolocation_zip_code_prefix"),
    ("raw_sellers", "seller_zip_code_prefix", "raw_geolocation", "geolocation_zip_code_prefix"),
)


def relation_name(child: str, child_col: str, parent: str) -> str:
    """``child_column__parent_table`` with the raw_ prefixes dropped."""
    strip = lambda t: t[4:] if t.startswith("raw_") else t
    return f"{strip(child)}_{child_col}__{strip(parent)}"


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan rows and values along each implied relation."""
    return union_all(
        [
            quality.orphans(
                read_raw(spark, folder, c), cc, read_raw(spark, folder, p), pc,
                relation_name(c, cc, p),
            )
            for c, cc, p, pc in RELATIONS
        ]
    )


TIME_COLUMNS = (
    ("raw_orders", ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date")),
    ("raw_order_items", ("shipping_limit_date",)),
    ("raw_order_reviews", ("review_creation_date", "review_answer_timestamp")),
)


def timestamp_validity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Standard, alternative, invalid and missing cells of each time column."""
    return union_all(
        [quality.timestamp_validity(read_raw(spark, folder, t), t, list(cols)) for t, cols in TIME_COLUMNS]
    )


def money_format_check(spark: SparkSession, folder: str) -> DataFrame:
    """Forms of money text in order lines and payments."""
    return union_all(
        [
            quality.money_format(read_raw(spark, folder, "raw_order_items"), "raw_order_items",
                                 ["price", "freight_value"]),
            quality.money_format(read_raw(spark, folder, "raw_order_payments"),
                                 "raw_order_payments", ["payment_value"]),
        ]
    )


def order_lifecycle_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Orders breaking each status and lifecycle-time rule."""
    o = Model(spark, folder).orders
    p, a = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    c, d = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    est, status = F.col("order_estimated_delivery_date"), F.col("order_status")
    delivered = F.coalesce(status == "delivered", F.lit(False))
    rules = [
        ("approved_before_purchase", a.isNotNull() & p.isNotNull(), a < p),
        ("carrier_before_approval", c.isNotNull() & a.isNotNull(), c < a),
        ("delivered_before_carrier", d.isNotNull() & c.isNotNull(), d < c),
        ("delivered_without_date", F.lit(True), delivered & d.isNull()),
        ("date_without_delivery", F.lit(True), d.isNotNull() & ~delivered),
        ("delivered_late", d.isNotNull() & est.isNotNull(), F.to_date(d) > F.to_date(est)),
    ]
    aggs = []
    for i, (_, checked, broken) in enumerate(rules):
        aggs += [
            F.count_if(checked).alias(f"c{i}"),
            F.count_if(checked & F.coalesce(broken, F.lit(False))).alias(f"v{i}"),
        ]
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"c{i}").alias("checked"),
                     F.col(f"v{i}").alias("violations"))
            for i, (name, _, _) in enumerate(rules)
        ]
    )
    return o.agg(*aggs).select(F.inline(entries))


def _review_edges(spark, folder) -> DataFrame:
    return read_normalized(spark, folder, "raw_order_reviews").where(
        F.col("review_id").isNotNull() & F.col("order_id").isNotNull()
    )


def review_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids attached to more than one order, with the sorted order ids."""
    r = _review_edges(spark, folder)
    per_pair = r.groupBy("review_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.array_sort(F.collect_list("order_id")).alias("order_ids"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.col("n_orders") > 1)
    )


def review_order_components(spark: SparkSession, folder: str) -> DataFrame:
    """Orders grouped into components through shared review ids."""
    edges = _review_edges(spark, folder).select("order_id", "review_id")
    labels, e = bipartite_components(edges, "order_id", "review_id")
    orders_per = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_orders"))
    reviews_per = (
        e.join(labels, "l").select("r", "label").distinct()
        .groupBy("label").agg(F.count(F.lit(1)).alias("component_reviews"))
    )
    return labels.join(orders_per, "label").join(reviews_per, "label").select(
        F.col("l").alias("order_id"),
        F.col("label").alias("component_id"),
        "component_orders",
        "component_reviews",
    )
