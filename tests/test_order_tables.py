"""Order facts, payouts and what was known of sellers, against plain loops over rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from quayside.plans import model, order_history

START = dt.datetime(2018, 1, 1)
ORDER = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz,"
         " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
ITEM = "order_id string, seller_id string, price decimal(12,2), freight_value decimal(12,2)"
PAYMENT = "order_id string, payment_value decimal(12,2)"
REVIEW = "review_id string, order_id string, score int, answered timestamp_ntz"


def _shop(seed):
    """Orders with few distinct times and amounts, so that ties are common; some lines belong to no order."""
    rnd = random.Random(seed)

    def some(value, chance=0.9):
        return value if rnd.random() < chance else None

    def time():
        return some(START + dt.timedelta(hours=6 * rnd.randrange(40)))

    def money():
        return some(Decimal(rnd.choice([-100, 0, 1, 333, 1000])) / 100)

    orders = [(f"o{i:02}", some(f"c{i % 7}"), rnd.choice(["delivered", "canceled", "unavailable", "shipped", None]), time(), time(), time())
              for i in range(60)]
    ids = [f"o{i:02}" for i in range(0, 66) if i % 8]
    items = [(rnd.choice(ids), some(rnd.choice(["hot", "hot", "s1", "s2", "s3"])), money(), money()) for _ in range(170)]
    payments = [(rnd.choice(ids), money()) for _ in range(120)]
    reviews = [(some(f"r{rnd.randrange(9)}"), rnd.choice(ids), some(rnd.randrange(1, 6)), time()) for _ in range(120)]
    return orders, items, payments, reviews


@pytest.fixture(params=[1, 2])
def shop(request):
    return _shop(request.param)


def _frames(spark, *tables):
    return [spark.createDataFrame(rows, schema) for rows, schema in zip(tables, (ORDER, ITEM, PAYMENT, REVIEW))]


def _smallest_null(values):
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


def test_order_facts_match_a_look_at_each_order(spark, shop):
    orders, items, payments, reviews = shop
    people = [(f"c{i}", f"p{i % 3}", "SP") for i in range(5)]
    frames = _frames(spark, *shop)
    customers = spark.createDataFrame(people, "customer_id string, customer_unique_id string, state_key string")
    found = {r.order_id: tuple(r)[1:] for r in model.facts_per_order(frames[0], customers, *frames[1:]).collect()}
    want = {}
    for order, customer, status, bought, delivered, promised in orders:
        lines = [i for i in items if i[0] == order]
        theirs = [r for r in reviews if r[1] == order]
        last = max(theirs, key=lambda r: _smallest_null((r[3], r[0], r[2])), default=(None,) * 4)
        want[order] = (
            *next((p[1:] for p in people if p[0] == customer), (None, None)), status, bought, len(lines),
            sum(i[2] or 0 for i in lines), sum(i[3] or 0 for i in lines), sum(p[1] or 0 for p in payments if p[0] == order),
            len(theirs), last[2], (delivered - bought) / dt.timedelta(days=1) if delivered and bought else None,
            delivered.date() > promised.date() if delivered and promised else None,
        )
    assert found == want


def test_seller_records_hold_only_what_happened_before(spark, shop):
    orders, items, _, reviews = shop
    frames = _frames(spark, *shop)
    found = {(r.order_id, r.seller_id): tuple(r)[2:] for r in order_history.seller_records(frames[0], frames[1], frames[3]).collect()}
    by_id = {o[0]: o[3:] for o in orders if o[3]}
    pairs = {(i[0], i[1]) for i in items if i[1] and i[0] in by_id}
    want = {}
    for order, seller in pairs:
        at = by_id[order][0]
        earlier = [o for o, s in pairs if s == seller and by_id[o][0] < at]
        arrived = [by_id[o][1:] for o in earlier if by_id[o][1] and by_id[o][1] < at]
        scores = [r[2] for r in reviews if r[1] in earlier and r[2] and r[3] and r[3] < at]
        late = sum(bool(promised) and delivered.date() > promised.date() for delivered, promised in arrived)
        want[order, seller] = (at, len(earlier), len(arrived), late, len(scores), sum(scores) / len(scores) if scores else None)
    assert found == want
