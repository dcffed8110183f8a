"""Releases of several staging tables together, and customers shared without their identity, on rows made up for the tests."""

import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from quayside.plans import anonymized, releases
from quayside.schemas import spec_for

SPECS = (spec_for("stg_sellers"), spec_for("stg_category_name_translation"))


def _delivery(folder, name, rows, broken=False):
    entries = []
    for spec in SPECS:
        path = f"{folder}/{name}_{spec.key}.csv"
        record = ",".join(["v"] * len(spec.columns))
        extra = [record + ",more"] if broken and spec is SPECS[-1] else []
        with open(path, "w") as out:
            out.write("\n".join([",".join(spec.columns), *[record] * rows, *extra]))
        entries.append((spec, path))
    return entries


def _seen(spark, database):
    return {(r.delivery, r.rows_visible) for r in releases.visible_rows(spark, database, SPECS).collect()}


def test_all_tables_change_together_or_not_at_all(spark, database, scratch, monkeypatch):
    releases.publish_release(spark, _delivery(scratch, "a", 3), database, "a")
    assert _seen(spark, database) == {("a", 3)}

    report = releases.publish_release(spark, _delivery(scratch, "b", 5, broken=True), database, "b")
    assert [(r.status, r.error) for r in report.collect()] == [("ok", None), ("parse_error", "1 records longer than header")]
    assert _seen(spark, database) == {("a", 3)}

    with monkeypatch.context() as patched:
        patched.setattr(releases, "_show", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            releases.publish_release(spark, _delivery(scratch, "c", 7), database, "c")
    assert _seen(spark, database) == {("a", 3)}

    for name, rows in (("c", 7), ("d", 0)):
        releases.publish_release(spark, _delivery(scratch, name, rows), database, name)
        assert _seen(spark, database) == {(name, rows)}
    for name, rows in (("c", 7), ("a", 3)):
        releases.withdraw_release(spark, database)
        assert _seen(spark, database) == {(name, rows)}
    with pytest.raises(ValueError):
        releases.withdraw_release(spark, database)


def test_references_are_keyed_hashes_and_plans_hide_the_key(spark):
    key = b"made up for tests"
    ids = spark.createDataFrame([("a",), ("é" * 100,), ("",), (None,)], "id string")
    found = ids.select("id", anonymized.References(spark, key).of("id").alias("ref"))
    assert all(r.ref == (None if r.id is None else hmac.new(key, r.id.encode(), hashlib.sha256).hexdigest()) for r in found.collect())
    plan = found._jdf.queryExecution().toString()
    assert "made up" not in plan and bytes(b ^ 0x36 for b in key).hex() not in plan.lower()


@pytest.mark.parametrize("persons", [0, 4, 400])
def test_areas_match_a_walk_from_long_to_short_beginnings(spark, persons):
    rnd = random.Random(persons)
    zips = ["01000", "01001", "01100", "02000", "90000", None]
    customers = [(f"p{rnd.randrange(persons)}", rnd.choice([*zips, *zips[:2] * 4, f"{rnd.randrange(10**5):05}"])) for _ in range(persons)]
    found = {r.zip5: r.area for r in anonymized.areas(spark.createDataFrame(customers, "customer_unique_id string, zip5 string")).collect()}
    left, want = set(customers), {}
    for length in (5, 4, 3, 2, 1, 0):
        groups = {}
        for person, code in left:
            if code or not length:
                groups.setdefault((code or "")[:length], set()).add((person, code))
        for area, group in groups.items():
            if len({person for person, _ in group}) >= 10:
                want |= {code: area for _, code in group}
                left -= group
    assert found == want


def test_shared_tables_hold_only_released_customers(spark, sf001):
    from quayside.plans.model import Model

    m, key = Model(spark, sf001), b"made up for tests"
    shared = {name: rows.cache() for name, rows in anonymized.release_tables(m, anonymized.References(spark, key)).items()}
    people = shared["customers"].groupBy("area").agg(F.count_distinct("person_ref").alias("persons")).collect()
    assert people and all(r.persons >= anonymized.LEAST_PERSONS for r in people)
    assert shared["orders"].join(shared["customers"], "customer_ref", "left_anti").isEmpty()
    for name in ("order_items", "order_payments", "order_reviews"):
        assert not shared[name].isEmpty() and shared[name].join(shared["orders"], "order_ref", "left_anti").isEmpty()
    assert not {"order_id", "customer_id", "review_id", "city_key", "state_key"} & {c for rows in shared.values() for c in rows.columns}
