"""The tree of shared beginnings against plain dictionaries, on conversations made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.llm import prefix_tree


def expected(rows, every, cuts):
    """Every node of the rebuilt conversations by walking over all of them."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            content = f"{len(role or '')}:{role or ''}{text or ''}"
            turns[conv_id].append((turn is not None, turn or 0, hashlib.sha256(content.encode()).digest(), role or "", text or ""))
    turns = {c: [t[3:] for t in sorted(own)] for c, own in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in sorted(turns.items()):
        h = zlib.crc32(str(c).encode()) % cuts
        path = tuple(turns.get(c - c % every, [])[:h] + own[h:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(
        (convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children.get(path, 0), leaves[path], saved[path],
         hashlib.sha256(",".join(map(str, ends.get(path, []))).encode()).hexdigest())
        for path, convs in members.items()
    )


def found(spark, rows, every=5, cuts=9):
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows], "conv_id long, turn long, role string, text string, place string, a long")
    source, head = F.col("conv_id") - F.col("conv_id") % every, F.crc32(F.col("conv_id").cast("string")) % cuts
    return sorted(map(tuple, prefix_tree.prefix_tree(table, source, head, cuts - 1).collect()))


def made_up(rnd, conversations, longest):
    rows = []
    for c in range(conversations):
        if rnd.random() < 0.9:
            rows += [(c, t, rnd.choice(["user", None]), rnd.choice(["hi", "why?", "é", None, ""])) for t in range(rnd.randrange(1, longest))]
    rnd.shuffle(rows)
    return rows


def test_nodes_match_plain_dictionaries(spark):
    rows = made_up(random.Random(1), 60, 12)
    rows += [(7, None, "user", "first"), (None, 1, "user", "nobody"), (200, 3, "user", "x"), (200, 3, "user", "x"), (200, 3, "user", "y"), (2**40, 0, None, None)]
    assert found(spark, rows) == expected(rows, 5, 9)
    assert found(spark, []) == []


@pytest.mark.parametrize("block, listed", [(4, 3)])
def test_long_conversations_and_many_equal_ones(spark, monkeypatch, block, listed):
    monkeypatch.setattr(prefix_tree, "BLOCK_TURNS", block)
    monkeypatch.setattr(prefix_tree, "LISTED_IDS", listed)
    # Small partitions stay apart, so that conversations lie in several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(c, t, "user", f"{t % 3}") for c in (0, 1, 11) for t in range(700)] + [(c, t, "user", "same") for c in range(20, 150) for t in range(2)]
    try:
        assert found(spark, rows, cuts=4) == expected(rows, 5, 4)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_colliding_fingerprints_are_noticed(spark, monkeypatch):
    """The first pair of bases is made so bad for the test that different beginnings look alike."""
    class Bad(prefix_tree.Base):
        def __init__(self, seed):
            super().__init__(seed)
            if seed < 2:
                self.value = self.inverse = 1

    monkeypatch.setattr(prefix_tree, "Base", Bad)
    rows = [(5, 0, "u", "a"), (5, 1, "u", "b"), (10, 0, "u", "b"), (10, 1, "u", "a"), (15, 0, "u", "a"), (15, 1, "u", "c")]
    assert found(spark, rows) == expected(rows, 5, 9)
