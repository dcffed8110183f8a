"""Operators checked against brute-force versions on small made-up rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from quayside.operators.components import bipartite_components
from quayside.operators.kmeans import kmeans
from quayside.operators.ranking import global_running_total, top_k_per_group
from quayside.operators.typed import greatest_row_per_key, typed_orders


def test_global_running_total_matches_sorted_prefix_sums(spark):
    rnd = random.Random(7)
    data = [(f"k{i:03d}", rnd.choice([1, 1, 1, 5, 9])) for i in range(300)]
    df = spark.createDataFrame(data, "k string, v long")
    got = {r.k: (r.rank, r.running) for r in global_running_total(df, [F.col("v").desc(), F.col("k")], "v", 5).collect()}
    order = sorted(data, key=lambda x: (-x[1], x[0]))
    run = 0
    for i, (k, v) in enumerate(order, start=1):
        run += v
        assert got[k] == (i, run)


def test_top_k_per_group_with_a_hot_group(spark):
    data = [("hot", f"s{i}", i % 7) for i in range(200)] + [("cold", "a", 1), (None, "b", 3)]
    df = spark.createDataFrame(data, "g string, s string, v long")
    got = sorted((r.g or "", r.rank, r.s) for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("s")], 3).collect())
    want = []
    for g in {"hot", "cold", None}:
        members = sorted([d for d in data if d[0] == g], key=lambda d: (-d[2], d[1]))[:3]
        want += [(g or "", i + 1, m[1]) for i, m in enumerate(members)]
    assert got == sorted(want)


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, r in edges:
        a, b = find(("o", o)), find(("r", r))
        if a != b:
            parent[a] = b
    groups = {}
    for o, _ in edges:
        groups.setdefault(find(("o", o)), set()).add(o)
    return {o: min(members) for members in groups.values() for o in members}


def test_bipartite_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"o{rnd.randrange(60):02d}", f"r{rnd.randrange(50):02d}") for _ in range(90)]
    edges += [("o_chain0", "rc0"), ("o_chain1", "rc0"), ("o_chain1", "rc1"), ("o_chain2", "rc1")]
    df = spark.createDataFrame(edges, "order_id string, review_id string")
    labels, _ = bipartite_components(df, "order_id", "review_id")
    got = {r.l: r.label for r in labels.collect()}
    assert got == _union_find_components(edges)


def test_kmeans_matches_plain_lloyd(spark):
    rnd = random.Random(11)
    pts = [(f"{i:05d}", rnd.uniform(-30, 0), rnd.uniform(-70, -40)) for i in range(120)]
    df = spark.createDataFrame(pts, "zip5 string, lat double, lng double")
    assigned, centers = kmeans(df, "zip5", "lat", "lng", 4)
    got = {r.zip5: r.cluster for r in assigned.collect()}

    cs = [(p[1], p[2]) for p in sorted(pts)[:4]]

    def assign(cs):
        out = {}
        for z, x, y in pts:
            d = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in cs]
            out[z] = d.index(min(d))
        return out

    cur = assign(cs)
    for _ in range(100):
        new_cs = []
        for i, c in enumerate(cs):
            mem = [(x, y) for z, x, y in pts if cur[z] == i]
            new_cs.append((sum(m[0] for m in mem) / len(mem), sum(m[1] for m in mem) / len(mem)) if mem else c)
        nxt = assign(new_cs)
        cs = new_cs
        if nxt == cur:
            break
        cur = nxt
    assert got == cur


def test_greatest_row_per_key_and_typed_orders_tie_breaks(spark):
    cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    data = [
        ("o1", "c1", " Delivered ", "2018-01-01 10:00:00", None, None, None, None),
        ("o1", "c2", "shipped", "2018-01-02T10:00:00", None, None, None, None),
        ("o1", "c3", "shipped", "not a time", None, None, None, None),
        ("o2", "c1", "NULL", "2018-02-30 10:00:00", None, None, None, None),
        ("o2", "c9", "created", None, None, None, None, None),
        (None, "c0", "x", None, None, None, None, None),
    ]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))
    got = {r.order_id: r for r in typed_orders(df).collect()}
    assert set(got) == {"o1", "o2"}
    assert got["o1"].customer_id == "c2" and got["o1"].order_status == "shipped"
    assert got["o2"].customer_id == "c9" and got["o2"].order_purchase_timestamp is None
    best = greatest_row_per_key(spark.createDataFrame([("k", None), ("k", "a")], "k string, v string"), "k")
    assert [r.v for r in best.collect()] == ["a"]
