"""Hard negatives against a comparison of all rows, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import hard_negatives


def expected(rows, every, positives=5, negatives=3):
    kept = [(i, label, [int(x) for x in v]) for i, label, v in rows if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in kept:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in kept if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)]
    return sorted(found)


def found(spark, rows, every):
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, label int, embedding array<double>, block int, window string")
    return sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % every == 0).collect()))


def vectors(rnd, count, size=8, spread=60):
    centres = [[rnd.gauss(0, 100) for _ in range(size)] for _ in range(6)]
    return [(i, rnd.randrange(4), [float(round(rnd.gauss(x, spread))) for x in rnd.choice(centres)]) for i in range(count)]


@pytest.mark.parametrize("block_rows, anchors", [(65_536, 8_192), (60, 7)])
def test_results_match_a_full_comparison(spark, monkeypatch, block_rows, anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 8)
    rows = vectors(random.Random(4), 600)
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(150)]  # one vector many times
    assert found(spark, rows, 20) == expected(rows, 20)


def test_odd_rows(spark):
    one = [3.0, 4.0]
    rows = [(0, 1, one), (1, 1, one), (2, 2, [3.0, 3.0]), (3, None, one), (None, 1, one), (4, 2, None), (5, 2, [None, 1.0]), (6, 2, [math.nan, 1.0]),
            (7, 2, [math.inf, 1.0]), (8, 2, []), (9, 2, [0.0, 0.0]), (10, 3, [-3.0, -4.0]), (20, 3, [0.0, 0.0]), (21, 3, [0.0, 0.0])]
    assert found(spark, rows, 10) == expected(rows, 10) != []
    assert found(spark, [], 10) == []
    assert found(spark, rows[:1], 10) == []


def test_cells_come_in_falling_order_of_their_bounds():
    rng = np.random.default_rng(0)
    first, second = rng.normal(size=7), rng.normal(size=5)
    cells = list(hard_negatives.cells_by_bound(first, second))
    assert sorted((i, j) for _, i, j in cells) == [(i, j) for i in range(7) for j in range(5)]
    bounds = [first[i] + second[j] for _, i, j in cells]
    assert bounds == sorted(bounds, reverse=True) == [bound for bound, _, _ in cells]
