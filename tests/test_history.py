"""Baskets, nearest sellers, waiting orders and address periods against plain loops over made-up rows."""

import datetime as dt
import itertools
import math
import random

import pytest

from quayside.operators.nearest_site import nearest_sites
from quayside.plans import analytics, baskets, order_history
from quayside.plans.model import Model
from quayside.schemas import spec_for

DAY = dt.datetime(2018, 1, 1, 12)


def test_pairs_of_products_match_plain_counting(spark):
    rnd = random.Random(2)
    orders = {f"o{i}": {"hot", *rnd.choices("abcdefgh", k=rnd.randrange(0, 4))} if i % 3 else {rnd.choice("abc")} for i in range(120)}
    rows = [(o, p) for o, products in orders.items() for p in products for _ in range(rnd.randrange(1, 3))] + [("o1", None), ("lonely", None)]
    found = {(r.product_a, r.product_b): r for r in baskets.bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect()}
    names = sorted(set().union(*orders.values()))
    want = {}
    for a, b in itertools.combinations(names, 2):
        both = sum(a in o and b in o for o in orders.values())
        if both:
            in_a, in_b = (sum(p in o for o in orders.values()) for p in (a, b))
            want[a, b] = (both, both / in_a, both / in_b, both * len(orders) / (in_a * in_b))
    assert found.keys() == want.keys()
    for pair, values in want.items():
        r = found[pair]
        assert r.orders == values[0] and (r.share_a, r.share_b, r.lift) == pytest.approx(values[1:])


def _km(a, b):
    (x1, y1), (x2, y2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((x2 - x1) / 2) ** 2 + math.cos(x1) * math.cos(x2) * math.sin((y2 - y1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("few", [0, 5, 100])
def test_nearest_sites_match_a_full_search(spark, few):
    rnd = random.Random(few)

    def point():
        centre = rnd.choice([(-23.5, -46.6), (-3.1, -60.0), (5.9, -34.1)])
        return tuple(round(c + rnd.choice([0, rnd.gauss(0, 0.3), rnd.gauss(0, 6)]), 3) for c in centre)

    sites = [(g, f"s{i:02}", *point()) for g in "ab" for i in range(25)] + [("c", "only", -23.0, -46.0), (None, "s", 0.0, 0.0)]
    sites += [("a", "a-tie", *sites[0][2:]), ("a", "s00", *sites[0][2:])]
    places = [(g, f"p{i:02}", *point()) for g in "abcd" for i in range(30)] + [(None, "p", 0.0, 0.0)]
    found = nearest_sites(
        spark.createDataFrame(places, "g string, place string, lat double, lng double"),
        spark.createDataFrame(sites, "g string, site_id string, lat double, lng double"), "g", "place", few,
    ).collect()
    want = {}
    for g, p, *at in places:
        options = [(_km(at, s[2:]), s[1]) for s in sites if s[0] == g and g]
        if options:
            want[g, p] = min(options)
    assert {(r.g, r.place): r.site_id for r in found} == {k: v[1] for k, v in want.items()}
    assert all(r.km == pytest.approx(want[r.g, r.place][0], abs=1e-6) for r in found)


@pytest.fixture
def small_shop(spark, scratch):
    """A folder of made-up raw tables: a product with two sellers, and zip prefixes with odd points."""
    tables = {
        "raw_geolocation": [
            ("1001", "-23.0", "-46.0", "x", "SP"), ("01001", "-23.0", "-46.0", "x", "RJ"), ("01001", "-23.0", "-46.0", "x", "SP"),
            ("01001", "-25.0", "-48.0", "x", None), ("01001", "50.0", "8.0", "x", "SP"), ("01001", "60.0", "8.0", "x", "SP"),
            ("02002", "-10.0", "-50.0", "x", "GO"), ("03003", "50.0", None, "x", None), (None, "-1.0", "-50.0", "x", "GO"),
        ],
        "raw_customers": [("c1", "u1", "2002", "x", "GO"), ("c2", "u2", "03003", "x", "GO"), ("c3", "u3", None, "x", "GO")],
        "raw_sellers": [("far", "1001", "x", "SP"), ("near", "02002", "x", "GO"), ("lost", "99999", "x", "GO")],
        "raw_orders": [(f"o{i}", f"c{i}", "delivered", *["2018-01-01 10:00:00"] * 5) for i in (1, 2, 3)],
        "raw_order_items": [
            (order, n, product, seller, "2018-01-02 10:00:00", "1.00", "1.00")
            for order, n, product, seller in [
                ("o1", "1", "p", "far"), ("o1", "1", "p", "far"), ("o1", "2", None, "far"), ("o1", "3", "q", "lost"), ("o2", "1", "p", "near"),
                ("o3", "1", "p", "near"), ("o4", "1", "p", "near"), (None, "1", "p", "near"),
            ]
        ],
    }
    for name, rows in tables.items():
        columns = ", ".join(f"{c} string" for c in spec_for(name).columns)
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_zip_centroids_count_rows_points_and_states(spark, small_shop):
    found = {r.zip5: tuple(r)[1:] for r in Model(spark, small_shop).centroids.collect()}
    assert found == {
        "01001": (6, 2, -24.0, -47.0, "SP"), "02002": (1, 1, -10.0, -50.0, "GO"), "03003": (1, 0, None, None, None),
    }


def test_lines_look_up_places_without_reading_or_shuffling_points_again(spark, small_shop):
    (line,) = baskets.nearest_product_seller(spark, small_shop).collect()
    assert (line.order_id, line.order_item_id, line.seller_id, line.nearest_seller_id, line.nearest_km) == ("o1", 1, "far", "near", 0.0)
    assert line.distance_km == pytest.approx(_km((-24.0, -47.0), (-10.0, -50.0)))
    shop = Model(spark, small_shop)
    shop.store_located_zips()
    plan = analytics.located_lines(shop)._jdf.queryExecution().executedPlan().toString()
    assert "geolocation" not in plan and "hashpartitioning(customer_zip5" not in plan


def test_waiting_orders_match_a_look_at_every_day(spark):
    rnd = random.Random(9)

    def later(chance=0.8):
        return DAY + dt.timedelta(days=rnd.randrange(0, 15), hours=rnd.randrange(-12, 12)) if rnd.random() < chance else None

    rows = [(rnd.choice(["delivered", "shipped", "canceled", "unavailable", None]), later(0.9), later(), later(), later(0.6)) for _ in range(150)]
    names = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    orders = spark.createDataFrame(rows, "order_status string, " + ", ".join(f"{n} timestamp_ntz" for n in names))
    kept = [r for r in rows if r[1] and r[0] not in ("canceled", "unavailable") and (r[0] != "delivered" or r[4])]
    first, last = (f(r[1].date() for r in kept) for f in (min, max))
    want = {}
    for n in range((last - first).days + 1):
        day, counts = first + dt.timedelta(days=n), [0, 0, 0]
        for _, bought, *times in kept:
            if bought.date() <= day:
                approved, shipped, delivered = (t is not None and t.date() <= day for t in times)
                if not delivered:
                    counts[2 if shipped else 1 if approved else 0] += 1
        want[day] = tuple(counts)
    assert {r.day: tuple(r)[1:] for r in order_history.waiting_by_day(orders).collect()} == want
    assert order_history.waiting_by_day(orders.limit(0)).collect() == []


def test_address_periods_match_a_walk_over_each_persons_orders(spark):
    rnd = random.Random(4)
    homes = [("01000", "a", "SP"), ("01000", "a", None), (None, None, None), ("02000", "b", "RJ")]
    customers = [(f"c{i}", rnd.choice(["p1", "p2", "hot", "hot", None]), *rnd.choice(homes)) for i in range(80)]
    orders = [(f"o{i:03}", f"c{rnd.randrange(90)}", DAY + dt.timedelta(hours=rnd.randrange(0, 90)) if i % 9 else None) for i in range(300)]
    found = order_history.address_periods(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame(customers, "customer_id string, customer_unique_id string, zip5 string, city_key string, state_key string"),
    ).collect()
    by_id, want = {c[0]: c[1:] for c in customers}, []
    for person in ("p1", "p2", "hot"):
        bought = sorted((time, o, by_id[c][1:]) for o, c, time in orders if time and c in by_id and by_id[c][0] == person)
        runs = [(home, list(group)) for home, group in itertools.groupby(bought, key=lambda b: b[2])]
        for i, (home, group) in enumerate(runs):
            end = runs[i + 1][1][0][0] if i + 1 < len(runs) else None
            want.append((person, i + 1, *home, group[0][0], end, len(group)))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
