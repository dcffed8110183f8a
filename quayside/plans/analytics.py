"""Business reports over the typed model.

Each function takes (spark, folder) with the raw tables in ``folder`` and
returns a lazy DataFrame. Aggregations pre-aggregate map-side before their
shuffle; totals for shares are computed as one scalar job rather than by
joining every row to a one-row table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.geo import haversine_km
from quayside.functions.parsing import parse_timestamp, score_value
from quayside.operators.ranking import global_running_total, scalar, top_k_per_group
from quayside.plans.model import Model, customer_person_summary
from quayside.session import checkpointed

EXCLUDED_STATUSES = ("canceled", "unavailable")
MONEY = "decimal(18,2)"


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` for zone-less timestamps, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1e6


def month_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def _active(status: Column) -> Column:
    return ~F.coalesce(status.isin(list(EXCLUDED_STATUSES)), F.lit(False))


def _amount(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("decimal(12,2)"))


def _share(part: Column, total) -> Column:
    if total is None or total == 0:
        return F.lit(None).cast("double")
    return part.cast("double") / F.lit(float(total))


def delivered_orders(m: Model) -> DataFrame:
    """Delivered orders with both times, their customer's ``state_key`` and the ``days`` they took."""
    o = m.orders
    return o.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & (F.col("order_delivered_customer_date") >= F.col("order_purchase_timestamp"))
    ).join(
        m.customers.select("customer_id", "state_key"), "customer_id", "left"
    ).withColumn(
        "days",
        seconds_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
        / 86400.0,
    )


def delivery_time_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders per customer state: count, mean days and late deliveries."""
    d = delivered_orders(Model(spark, folder))
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return d.groupBy("state_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("days").alias("avg_days"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_orders"),
    )


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile delivery days per state (rank error under 0.01%)."""
    d = delivered_orders(Model(spark, folder))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], 10000)
    return d.groupBy("state_key").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "state_key",
        "orders",
        F.col("q")[0].alias("p50_days"),
        F.col("q")[1].alias("p90_days"),
        F.col("q")[2].alias("p99_days"),
    )


def approx_distinct_persons_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and estimated distinct ordering persons per purchase month."""
    m = Model(spark, folder)
    o = m.orders.where(F.col("order_purchase_timestamp").isNotNull()).join(
        m.customers.select("customer_id", "customer_unique_id"), "customer_id", "left"
    )
    return o.groupBy(month_text(F.col("order_purchase_timestamp")).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", 0.01).alias("approx_persons"),
    )


def _revenue_lines(m: Model) -> DataFrame:
    return m.facts.where(_active(F.col("order_status")))


def _seller_revenue(m: Model) -> DataFrame:
    return (
        _revenue_lines(m)
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(_amount(F.col("price"))).cast(MONEY).alias("revenue"),
            F.sum(_amount(F.col("freight_value"))).cast(MONEY).alias("freight"),
        )
    )


def seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: orders, lines, sales and freight over orders not cancelled or unavailable."""
    return _seller_revenue(Model(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per English category: lines, sales and share of all sales."""
    m = Model(spark, folder)
    per = checkpointed(_revenue_lines(m).groupBy("category_en").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_amount(F.col("price"))).cast(MONEY).alias("revenue"),
    ))
    total = scalar(per, F.sum("revenue"))
    return per.withColumn("share", _share(F.col("revenue"), total))


def seller_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers ranked by revenue with the cumulative share of all revenue."""
    per = checkpointed(_seller_revenue(Model(spark, folder)).select("seller_id", "revenue"))
    total = scalar(per, F.sum("revenue"))
    ranked = global_running_total(
        per, [F.col("revenue").desc(), F.col("seller_id").asc()], "revenue"
    )
    return ranked.select(
        "seller_id",
        F.col("rank").cast("bigint").alias("rank"),
        "revenue",
        _share(F.col("running"), total).alias("cumulative_share"),
    )


def top_sellers_per_state(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k sellers with most revenue in each seller state."""
    m = Model(spark, folder)
    per = _seller_revenue(m).select("seller_id", "revenue").join(
        m.sellers.select("seller_id", F.col("state_key").alias("seller_state")),
        "seller_id",
        "left",
    )
    top = top_k_per_group(
        per, ["seller_state"], [F.col("revenue").desc(), F.col("seller_id").asc()], k
    )
    return top.select("seller_state", F.col("rank").cast("int"), "seller_id", "revenue")


def top_products_per_category(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most often sold products of each English category."""
    m = Model(spark, folder)
    per = (
        _revenue_lines(m)
        .where(F.col("product_id").isNotNull())
        .groupBy("category_en", "product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    top = top_k_per_group(
        per, ["category_en"], [F.col("lines").desc(), F.col("product_id").asc()], k
    )
    return top.select("category_en", F.col("rank").cast("int"), "product_id", "lines")


def state_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and sales from each seller state to each customer state."""
    f = Model(spark, folder).facts
    return f.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(_amount(F.col("price"))).cast(MONEY).alias("revenue"),
    )


def freight_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Mean freight and freight per kilogram for each seller-state to customer-state route."""
    m = Model(spark, folder)
    f = m.facts.where(
        F.col("seller_state").isNotNull()
        & F.col("customer_state").isNotNull()
        & F.col("freight_value").isNotNull()
    ).join(m.products.select("product_id", "product_weight_g"), "product_id", "left")
    weighed = F.col("product_weight_g") > 0
    return f.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
        (
            F.sum(F.when(weighed, F.col("freight_value").cast("double")))
            / F.sum(F.when(weighed, F.col("product_weight_g") / 1000.0))
        ).alias("freight_per_kg"),
    )


def monthly_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, goods value and payments per purchase month."""
    m = Model(spark, folder)
    goods = m.items.groupBy("order_id").agg(
        F.sum(_amount(F.col("price")) + _amount(F.col("freight_value"))).alias("goods")
    )
    paid = m.payments.groupBy("order_id").agg(F.sum(_amount(F.col("payment_value"))).alias("paid"))
    o = (
        m.orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", month_text(F.col("order_purchase_timestamp")).alias("purchase_month"))
        .join(goods, "order_id", "left")
        .join(paid, "order_id", "left")
    )
    return o.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("goods"), F.lit(0)).cast(MONEY).alias("goods_value"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("paid"),
    )


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per type: count, orders, value and share of all value."""
    p = Model(spark, folder).payments
    per = p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(MONEY).alias("value"),
    )
    total = scalar(per, F.sum("value"))
    return per.withColumn("value_share", _share(F.col("value"), total))


def installment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Card payments per instalment count with their mean value."""
    p = Model(spark, folder).payments.where(F.col("payment_type") == "credit_card")
    return p.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_value"),
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: what its lines cost against what was paid, with a verdict."""
    m = Model(spark, folder)
    items = m.items.groupBy("order_id").agg(
        F.sum(_amount(F.col("price")) + _amount(F.col("freight_value"))).alias("items_total"),
        F.lit(True).alias("has_items"),
    )
    pays = m.payments.groupBy("order_id").agg(
        F.sum(_amount(F.col("payment_value"))).alias("paid_total"),
        F.lit(True).alias("has_payments"),
    )
    both = items.join(pays, "order_id", "full_outer")
    it = F.coalesce(F.col("items_total"), F.lit(0)).cast("decimal(14,2)")
    pd_ = F.coalesce(F.col("paid_total"), F.lit(0)).cast("decimal(14,2)")
    diff = (pd_ - it).cast("decimal(14,2)")
    status = (
        F.when(F.col("has_items").isNull(), F.lit("no_items"))
        .when(F.col("has_payments").isNull(), F.lit("no_payment"))
        .when(F.abs(diff) <= F.lit(0.01), F.lit("match"))
        .when(diff > 0, F.lit("overpaid"))
        .otherwise(F.lit("underpaid"))
    )
    return both.select(
        "order_id",
        it.alias("items_total"),
        pd_.alias("paid_total"),
        diff.alias("difference"),
        status.alias("status"),
    )


def _reviews(m: Model) -> DataFrame:
    """Reviews with tokens as NULL and exact repeated rows once."""
    return m.normalized("raw_order_reviews").distinct()


def review_score_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score and low-score share per English category of the reviewed order."""
    m = Model(spark, folder)
    r = _reviews(m).select("order_id", score_value(F.col("review_score")).alias("score")).where(
        F.col("score").isNotNull()
    )
    cats = m.facts.select("order_id", "category_en").distinct()
    j = r.join(cats, "order_id")
    return j.groupBy("category_en").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("score").alias("avg_score"),
        (F.count_if(F.col("score") <= 2) / F.count(F.lit(1))).alias("low_share"),
    )


def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from review creation to answer, per score, and answers dated before creation."""
    m = Model(spark, folder)
    r = _reviews(m).select(
        score_value(F.col("review_score")).alias("review_score"),
        parse_timestamp(F.col("review_creation_date")).alias("created"),
        parse_timestamp(F.col("review_answer_timestamp")).alias("answered"),
    ).where(F.col("created").isNotNull() & F.col("answered").isNotNull())
    return r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(seconds_between(F.col("created"), F.col("answered")) / 3600.0).alias("avg_hours"),
        F.count_if(F.col("answered") < F.col("created")).alias("answered_before"),
    )


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per word of the review comments: occurrences, reviews using it, low-score reviews using it."""
    m = Model(spark, folder)
    r = _reviews(m).where(F.col("review_comment_message").isNotNull()).select(
        F.array_sort(
            F.transform(F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}+"), 0), F.lower)
        ).alias("words"),
        F.coalesce(F.trim(F.col("review_score")).isin("1", "2"), F.lit(False)).alias("low"),
    )
    # In sorted words, the first of equal ones stands for the review.
    marked = F.transform(
        "words", lambda w, i: F.struct(w.alias("word"), (~F.get("words", i - 1).eqNullSafe(w)).alias("first"))
    )
    return r.select("low", F.inline(marked)).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if("first").alias("reviews"),
        F.count_if(F.col("first") & F.col("low")).alias("low_reviews"),
    )


def seller_shipping_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: lines handed to the carrier, how many after the limit, mean hours late."""
    m = Model(spark, folder)
    lines = m.items.where(
        F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull()
    ).select("order_id", "seller_id", "shipping_limit_date")
    carrier = m.orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    j = lines.join(carrier, "order_id")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    hours = seconds_between(F.col("shipping_limit_date"), F.col("order_delivered_carrier_date"))
    return j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.avg(F.when(late, hours / 3600.0)).alias("avg_hours_late"),
    )


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with at least one order, those with two or more, and their share."""
    s = customer_person_summary(spark, folder).where(F.col("orders") >= 1)
    agg = s.agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("orders") >= 2).alias("repeat_persons"),
    )
    return agg.select(
        "persons",
        "repeat_persons",
        F.when(F.col("persons") > 0, F.col("repeat_persons") / F.col("persons")).alias(
            "repeat_share"
        ),
    )


def _person_orders(m: Model) -> DataFrame:
    return (
        m.orders.where(F.col("order_purchase_timestamp").isNotNull())
        .join(m.customers.select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
    )


def rfm_values(spark: SparkSession, folder: str) -> DataFrame:
    """Recency (days before the latest purchase), frequency and monetary value per person."""
    m = Model(spark, folder)
    o = _person_orders(m).where(_active(F.col("order_status")))
    reference = scalar(o, F.max("order_purchase_timestamp"))
    spend = m.items.groupBy("order_id").agg(
        F.sum(_amount(F.col("price")) + _amount(F.col("freight_value"))).alias("spend")
    )
    per = (
        o.join(spend, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("monetary"),
        )
    )
    recency = F.floor(
        seconds_between(F.col("last"), F.lit(str(reference)).cast("timestamp_ntz")) / 86400.0
    ).cast("int")
    return per.select("customer_unique_id", recency.alias("recency_days"), "frequency", "monetary")


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-purchase month cohort and months since: active persons and cohort size."""
    m = Model(spark, folder)
    ts = F.col("order_purchase_timestamp")
    month_index = F.year(ts) * 12 + F.month(ts) - 1
    pm = _person_orders(m).select("customer_unique_id", month_index.alias("mi")).distinct()
    cohorts = pm.groupBy("customer_unique_id").agg(F.min("mi").alias("cohort"))
    j = pm.join(cohorts, "customer_unique_id")
    active = j.groupBy("cohort", (F.col("mi") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    label = F.format_string(
        "%04d-%02d", (F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int")
    )
    return active.join(sizes, "cohort").select(
        label.alias("cohort_month"),
        F.col("months_since").cast("int"),
        "active",
        "cohort_size",
    )


def located_sellers(m: Model) -> DataFrame:
    """``(seller_id, seller_zip5, s_lat, s_lng)`` for every seller whose zip prefix has a centroid."""
    places = m.located_zips.toDF("seller_zip5", "s_lat", "s_lng")
    return m.sellers.select("seller_id", F.col("zip5").alias("seller_zip5")).join(places, "seller_zip5")


def located_lines(m: Model) -> DataFrame:
    """Lines of known orders whose seller and customer can both be placed, with ``distance_km`` between them."""
    places = m.located_zips.toDF("customer_zip5", "c_lat", "c_lng")
    customers = m.customers.select("customer_id", F.col("zip5").alias("customer_zip5"))
    return (
        m.items.join(m.orders.select("order_id", "customer_id"), "order_id")
        .join(customers, "customer_id")
        .join(places, "customer_zip5")
        .join(located_sellers(m), "seller_id")
        .withColumn("distance_km", haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")))
    )


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle km between seller and customer zip centroids for each order line."""
    return located_lines(Model(spark, folder)).select(
        "order_id", "order_item_id", "seller_id", "customer_zip5", "seller_zip5", "distance_km"
    )


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by number of lines and number of distinct sellers."""
    m = Model(spark, folder)
    per_order = m.lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("seller_id").alias("n_sellers")
    )
    return per_order.groupBy("n_lines", "n_sellers").agg(F.count(F.lit(1)).alias("orders"))


def daily_orders_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per calendar day (gaps as 0) with a running total and a trailing 7-day mean."""
    m = Model(spark, folder)
    days = m.orders.where(F.col("order_purchase_timestamp").isNotNull()).groupBy(
        F.to_date("order_purchase_timestamp").alias("purchase_date")
    ).agg(F.count(F.lit(1)).alias("orders"))
    bounds = days.agg(F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("purchase_date")
    )
    dense = calendar.join(days, "purchase_date", "left").select(
        "purchase_date", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")
    )
    ranked = global_running_total(dense, [F.col("purchase_date").asc()], "orders")
    week_ago = ranked.select(
        F.date_add("purchase_date", 7).alias("purchase_date"), F.col("running").alias("before")
    )
    return ranked.join(week_ago, "purchase_date", "left").select(
        "purchase_date",
        "orders",
        F.col("running").cast("bigint").alias("cumulative"),
        ((F.col("running") - F.coalesce(F.col("before"), F.lit(0))) / 7.0).alias("avg_7d"),
    )


def delivery_region_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Zip-prefix centroids grouped into k delivery regions by k-means on lat and lng.

    The points are one per canonical zip prefix, at most 100,000 of them, so
    the per-round centers are tiny; the points themselves stay distributed.
    """
    from quayside.operators.kmeans import kmeans

    pts = Model(spark, folder).centroids.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    assigned, centers = kmeans(pts.select("zip5", "lat", "lng"), "zip5", "lat", "lng", k)
    if not centers:
        return spark.createDataFrame([], "zip5 string, cluster int, center_lat double, center_lng double")
    lat_of = F.element_at(F.array(*[F.lit(c[0]) for c in centers]), F.col("cluster") + 1)
    lng_of = F.element_at(F.array(*[F.lit(c[1]) for c in centers]), F.col("cluster") + 1)
    return assigned.select(
        "zip5", "cluster", lat_of.alias("center_lat"), lng_of.alias("center_lng")
    )


def low_score_review_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a low-score flagger on review text and score the held-out reviews.

    Held-out rows are those whose review_id starts with 0-3; the model is
    trained on the rest and saved under the shared folder.
    """
    from quayside.operators import classifier
    from quayside.session import work_folder

    r = _reviews(Model(spark, folder)).where(F.col("review_comment_message").isNotNull())
    r = r.withColumn("score", score_value(F.col("review_score"))).where(F.col("score").isNotNull())
    rows = r.select(
        "review_id",
        "order_id",
        classifier.review_text().alias("text"),
        (F.col("score") <= 2).cast("double").alias("label"),
        F.coalesce(F.col("review_id").rlike("^[0-3]"), F.lit(False)).alias("held_out"),
    )
    model = classifier.train(rows.where(~F.col("held_out")), work_folder(spark, "review_model"))
    return classifier.score(model, rows.where("held_out"), ["review_id", "order_id"])
