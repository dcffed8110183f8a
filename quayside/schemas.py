"""The nine staging datasets of the e-commerce model and the manifest that loads them.

Every staging table is a flat set of nullable text columns: values are kept as the
source wrote them, and typing happens later (see ``quayside.operators.typed``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class DatasetSpec:
    """One manifest entry: where a CSV dataset lives and which table it refreshes.

    ``multiline`` allows quoted fields to span lines. Such files cannot be split,
    so datasets whose fields never hold line breaks turn it off and scan in
    parallel splits.
    """

    key: str
    table: str
    csv_file: str
    raw_table: str
    columns: tuple[str, ...]
    multiline: bool = True
    natural_key: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return text_schema(self.columns)


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# The nine datasets in manifest order. Column names and order are the staging
# tables' declared ones, including the source spelling "lenght".
MANIFEST: tuple[DatasetSpec, ...] = (
    DatasetSpec(
        "sellers", "stg_sellers", "olist_sellers_dataset.csv", "raw_sellers",
        ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        natural_key=("seller_id",),
    ),
    DatasetSpec(
        "orders", "stg_orders", "olist_orders_dataset.csv", "raw_orders",
        ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
         "order_approved_at", "order_delivered_carrier_date",
         "order_delivered_customer_date", "order_estimated_delivery_date"),
        natural_key=("order_id",),
    ),
    DatasetSpec(
        "customers", "stg_customers", "olist_customers_dataset.csv", "raw_customers",
        ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
         "customer_city", "customer_state"),
        natural_key=("customer_id",),
    ),
    DatasetSpec(
        "order_items", "stg_order_items", "olist_order_items_dataset.csv", "raw_order_items",
        ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
         "price", "freight_value"),
        multiline=False,
        natural_key=("order_id", "order_item_id"),
    ),
    DatasetSpec(
        "order_payments", "stg_order_payments", "olist_order_payments_dataset.csv",
        "raw_order_payments",
        ("order_id", "payment_sequential", "payment_type", "payment_installments",
         "payment_value"),
        natural_key=("order_id", "payment_sequential"),
    ),
    DatasetSpec(
        "order_reviews", "stg_order_reviews", "olist_order_reviews_dataset.csv",
        "raw_order_reviews",
        ("review_id", "order_id", "review_score", "review_comment_title",
         "review_comment_message", "review_creation_date", "review_answer_timestamp"),
        natural_key=("review_id",),
    ),
    DatasetSpec(
        "products", "stg_products", "olist_products_dataset.csv", "raw_products",
        ("product_id", "product_category_name", "product_name_lenght",
         "product_description_lenght", "product_photos_qty", "product_weight_g",
         "product_length_cm", "product_height_cm", "product_width_cm"),
        natural_key=("product_id",),
    ),
    DatasetSpec(
        "geolocation", "stg_geolocation", "olist_geolocation_dataset.csv", "raw_geolocation",
        ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
         "geolocation_city", "geolocation_state"),
        multiline=False,
    ),
    DatasetSpec(
        "category_name_translation", "stg_category_name_translation",
        "product_category_name_translation.csv", "raw_category_translation",
        ("product_category_name", "product_category_name_english"),
        natural_key=("product_category_name",),
    ),
)

SPECS_BY_TABLE = {s.table: s for s in MANIFEST}
RAW_TABLES = tuple(s.raw_table for s in MANIFEST)


def spec_for(name: str) -> DatasetSpec:
    """Look a dataset up by staging table, raw table or manifest key."""
    for s in MANIFEST:
        if name in (s.table, s.raw_table, s.key):
            return s
    raise KeyError(name)
