"""SimHash near-duplicates: fingerprints within a few bits, found with vantage-point trees.

A tree node deals its fingerprints into rings by their Hamming distance to a
vantage point. By the triangle inequality two fingerprints lie no more rings apart than
they differ in bits.

Two fingerprints within ``radius`` bits agree fully on at least one of ``radius`` + 1
disjoint parts. There is a tree for each part that measures distances on that part alone, so
such a pair always falls into the same ring and no fingerprint is copied: its rows don't grow
with the table. A node whose fingerprints all agree on the part can't be split that way. It is
split by distances on all bits, and each fingerprint then also visits the rings up to ``radius``
away. Leaves are searched exactly, with the same pruning in memory.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.operators.components import connected_components

SEED = 42
LEAF_ROWS = 100_000
BLOCK = 1 << 20


def vantage_point(level: int) -> int:
    """The 64-bit vantage point that all nodes of a level share."""
    return xxhash.xxh64_intdigest(f"vantage {level}".encode(), SEED)


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of a text: a bit is set if it is in over half the hashes of its word shingles.

    Words are split at ASCII white space after lower-casing A-Z. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; a NULL text counts as empty."""

    def run(batches):
        for batch in batches:
            prints = [signed(fingerprint(t or "", shingle)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def search(queries: np.ndarray, members: np.ndarray, radius: int, level: int = 0) -> list[np.ndarray]:
    """Blocks of (query, member) pairs at most ``radius`` bits apart."""
    if len(queries) * len(members) <= BLOCK or level == 64:
        found = []
        for at in range(0, len(queries), max(1, BLOCK // len(members)) if len(members) else 1):
            block = queries[at:at + max(1, BLOCK // len(members))] if len(members) else queries[:0]
            q, m = np.nonzero(np.bitwise_count(block[:, None] ^ members[None, :]) <= radius)
            found.append(np.stack([block[q], members[m]], axis=1))
        return found
    point = np.uint64(vantage_point(1000 + level))
    query_ring, member_ring = np.bitwise_count(queries ^ point), np.bitwise_count(members ^ point)
    found = []
    for ring in np.unique(member_ring).astype(int):
        near = np.abs(query_ring.astype(int) - ring) <= radius
        if near.any():
            found += search(queries[near], members[member_ring == ring], radius, level + 1)
    return found


def part_leaves(prints: DataFrame, radius: int, leaf_rows: int) -> tuple[list[DataFrame], DataFrame]:
    """Leaves ``(node, fingerprint)`` of the trees over the parts, and the rows of nodes that they can't split.

    Together they hold ``radius`` + 1 rows for every fingerprint, however many there are.
    """
    bounds = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = F.array(*[F.lit(signed((1 << high) - (1 << low))) for low, high in pairwise(bounds)])
    rows = prints.select("fingerprint", F.posexplode(masks).alias("node", "mask")).select(F.col("node").cast("long"), "mask", "fingerprint")
    leaves, stuck, level = [], [], 0
    while True:
        rows = stored(rows, "fingerprint_nodes")
        part = F.col("fingerprint").bitwiseAND(F.col("mask"))
        large = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), (F.min(part) == F.max(part)).alias("same")).where(F.col("n") > leaf_rows)
        large = stored(large.select("node", "same"), "large_nodes")
        leaves.append(rows.join(large, "node", "left_anti").select("node", "fingerprint"))
        stuck.append(rows.join(large.where("same"), "node", "left_semi").select("node", "fingerprint"))
        if large.where("not same").isEmpty():
            return leaves, reduce(DataFrame.union, stuck)
        ring = F.bit_count(part.bitwiseXOR(F.lit(signed(vantage_point(level)))).bitwiseAND(F.col("mask")))
        rows = rows.join(large.where("not same"), "node", "left_semi").select(F.xxhash64("node", ring).alias("node"), "mask", "fingerprint")
        level += 1


def ring_leaves(rows: DataFrame, radius: int, leaf_rows: int) -> list[DataFrame]:
    """Leaves ``(node, fingerprint, parity)`` of trees over all bits that start from nodes ``(node, fingerprint)``.

    Members of a node have parity NULL; visitors from a neighbouring ring carry the parity
    of the distance that they can have to its members, which halves the rings left to visit
    further down.
    """
    steps = list(range(1, radius + 1))
    rows = rows.select("node", "fingerprint", F.lit(None).cast("int").alias("parity"))
    leaves, level = [], 0
    while True:
        rows = stored(rows, "fingerprint_nodes")
        sizes = rows.groupBy("node").count()
        large = sizes.where(F.col("count") > leaf_rows).select("node")
        if large.isEmpty():
            return [*leaves, rows]
        leaves.append(rows.join(large, "node", "left_anti"))
        ring = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(signed(vantage_point(level)))))

        def to(step: int, parity):
            return F.struct(F.lit(step).alias("step"), parity.cast("int").alias("parity"))

        from_member = F.array(to(0, F.lit(None)), *[to(s, F.lit(s % 2)) for s in steps])
        from_visitor = [F.array(*[to(s, F.lit(p)) for s in range(-radius, radius + 1) if s % 2 == p]) for p in (0, 1)]
        rows = (
            rows.join(large, "node")
            .withColumn("to", F.explode(
                F.when(F.col("parity").isNull(), from_member).when(F.col("parity") == 0, from_visitor[0]).otherwise(from_visitor[1])))
            .select(F.xxhash64("node", ring + F.col("to.step")).alias("node"), "fingerprint", "to.parity")
        )
        level += 1


def near_pairs(prints: DataFrame, radius: int, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of distinct values of ``fingerprint`` at most ``radius`` bits apart."""
    if prints.count() <= leaf_rows:
        leaves = [prints.select(F.lit(0).cast("long").alias("node"), "fingerprint", F.lit(None).cast("int").alias("parity"))]
    else:
        found, stuck = part_leaves(prints, radius, leaf_rows)
        leaves = [leaf.withColumn("parity", F.lit(None).cast("int")) for leaf in found]
        if not stuck.isEmpty():
            leaves += ring_leaves(stuck, radius, leaf_rows)

    def pairs(node: pa.Table) -> pa.Table:
        values = node.column("fingerprint").to_numpy().view(np.uint64)
        member = node.column("parity").is_null().to_numpy()
        found = np.concatenate([np.empty((0, 2), np.uint64), *search(values, values[member], radius)]).view(np.int64)
        found = np.unique(np.sort(found[found[:, 0] != found[:, 1]], axis=1), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return reduce(DataFrame.union, leaves).groupBy("node").applyInArrow(pairs, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents`` (doc_id, text).

    Fingerprints at most ``radius`` bits apart are linked; ``component_id`` is the
    smallest doc_id that links reach. Equal fingerprints are searched as one, so a
    text repeated in a third of all rows adds no pairs. An empty table gives an
    empty result.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    groups = connected_components(near_pairs(distinct, radius), "a", "b").withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
