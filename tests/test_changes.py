"""Differences between deliveries and the erasure of persons, on rows made up for the tests."""

import random

import pytest

from quayside.operators import changes

COLUMNS = "k string, a string, b long"


def _delivery(rnd, keys):
    return {f"k{i}": (rnd.choice(["x", "y", None]), rnd.choice([1, 2, None])) for i in keys}


def test_feed_lists_every_difference_and_leads_to_the_later_delivery(spark, database):
    rnd = random.Random(5)
    old, new = _delivery(rnd, range(0, 60)), _delivery(rnd, range(20, 80))
    earlier, later = (spark.createDataFrame([(k, *v) for k, v in d.items()], COLUMNS) for d in (old, new))
    found = {r.k: (r.change, r.changed_columns, r.a, r.b) for r in changes.change_feed(earlier, later, "k").collect()}
    want = {k: ("insert", [], *new[k]) for k in new.keys() - old.keys()}
    want |= {k: ("delete", [], *old[k]) for k in old.keys() - new.keys()}
    for k in old.keys() & new.keys():
        if old[k] != new[k]:
            want[k] = ("update", [c for c, o, n in zip("ab", old[k], new[k]) if o != n], *new[k])
    assert found == want

    table = f"{database}.current"
    earlier.write.saveAsTable(table)
    feed = changes.change_feed(earlier, later, "k")
    for _ in range(2):
        assert changes.apply_changes(spark, feed, table, "k") == len(new)
        assert {r.k: (r.a, r.b) for r in spark.table(table).collect()} == new


def test_equal_or_empty_deliveries(spark):
    some = spark.createDataFrame([("k", None, None)], COLUMNS)
    none = some.limit(0)
    assert changes.change_feed(some, some, "k").isEmpty()
    assert changes.change_feed(none, none, "k").isEmpty()
    assert [r.change for r in changes.change_feed(none, some, "k").collect()] == ["insert"]


REPORT = {"stg_customers": (7, 4, 3), "stg_orders": (7, 2, 5), "stg_order_items": (5, 2, 3), "stg_order_payments": (5, 2, 3), "stg_order_reviews": (5, 2, 3)}


def _report(df):
    return {r.table_name: (r.rows_before, r.rows_removed, r.rows_after) for r in df.collect()}
