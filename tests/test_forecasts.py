"""Quantile regression, delivery promises and demand forecasts on made-up rows and on the sf0.01 tables."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from quayside.operators.quantile_regression import fit_quantile
from quayside.plans import forecasts
from quayside.plans.analytics import delivered_orders
from quayside.plans.model import Model


def test_quantile_regression_finds_the_upper_edge(spark):
    rnd = random.Random(3)
    data = [(float(x), 2.0 * x + 5 + rnd.expovariate(1 / (1 + x / 4))) for x in (rnd.uniform(0, 10) for _ in range(1500))]
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame(data, "x double, label double")).cache()
    scored = fit_quantile(rows, 0.9).transform(rows).toPandas()
    assert np.mean(scored.label <= scored.prediction) == pytest.approx(0.9, abs=0.02)
    wide = scored[scored.x > 7]
    assert np.mean(wide.label <= wide.prediction) == pytest.approx(0.9, abs=0.04)


def test_promises_lose_little_and_ignore_what_comes_later(spark, sf001):
    m = Model(spark, sf001)
    promised = forecasts.promised_days(m).toPandas().set_index("order_id").promised_days
    orders = delivered_orders(m).toPandas().set_index("order_id")
    cutoff = dt.datetime(2018, 7, 1)
    asked = orders[orders.order_purchase_timestamp >= cutoff]
    assert sorted(promised.index) == sorted(asked.index) and (promised > 0).all() and np.isfinite(promised).all()

    def loss(promise):
        late = asked.days - promise
        return np.maximum(late * 0.9, late * -0.1).mean()

    past = orders[orders.order_delivered_customer_date < cutoff]
    assert loss(promised.reindex(asked.index)) <= 1.1 * loss(past.days.quantile(0.9))

    # Other delivery times after the cut-off must not change a promise.
    later = Model(spark, sf001)
    delivered = F.col("order_delivered_customer_date")
    moved = F.when(delivered >= F.lit(str(cutoff)).cast("timestamp_ntz"), delivered + F.expr("interval 40 days")).otherwise(delivered)
    later.__dict__["orders"] = m.orders.withColumn("order_delivered_customer_date", moved)
    again = forecasts.promised_days(later).toPandas().set_index("order_id").promised_days
    assert np.allclose(again.reindex(promised.index), promised)


def test_forecasts_use_earlier_weeks_only(spark):
    monday = dt.datetime(2018, 1, 1)
    past = [("a", monday + dt.timedelta(weeks=w, days=d)) for w in range(10) for d in range(3)] + [("b", monday + dt.timedelta(weeks=w)) for w in range(10)]
    future = [(rnd, monday + dt.timedelta(weeks=10 + w, hours=5)) for w in range(9) for rnd in ("a", "new", None)]
    columns = "category_en string, order_purchase_timestamp timestamp_ntz"
    found = forecasts.weekly_forecast(spark.createDataFrame(past + future + [("a", None)], columns)).collect()
    weeks = [(monday + dt.timedelta(weeks=10 + w)).date() for w in range(8)]
    assert {(r.category_en, r.week_start): r.units_forecast for r in found} == pytest.approx({(c, w): n for c, n in (("a", 3), ("b", 1)) for w in weeks})
    assert forecasts.weekly_forecast(spark.createDataFrame([], columns)).collect() == []
