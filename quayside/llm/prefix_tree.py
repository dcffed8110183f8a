"""The tree of shared conversation beginnings, from fingerprints that compose like the conversations do.

The fingerprint of a sequence of turns is its length and the sum of ``turn * BASE ** place``
modulo 2 ** 64. Fingerprints form a monoid: those of two sequences give that of their
concatenation, and a known head can be taken off again. A conversation that takes its head
from another one therefore gets the fingerprints of all its beginnings from those of
the two originals; its texts are never put together.

Equal beginnings share a node. Every turn keeps a reference to its content, and each node
checks that all its members end in the same turn, which proves by induction
that their beginnings are equal. Should fingerprints ever collide, other bases are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored

WORD = 1 << 64
BLOCK_TURNS = 1024
LISTED_IDS = 1000
NODE = ["depth", "a", "b"]
TURN = ["place", "a", "b", "before_a", "before_b", "low", "high", "bytes"]
NO_IDS = hashlib.sha256(b"").hexdigest()


class Base:
    """One base of the fingerprints; all arithmetic is modulo 2 ** 64."""

    def __init__(self, seed: int):
        digest = hashlib.sha256(f"base {seed}".encode()).digest()
        self.value = int.from_bytes(digest[:8], "little") | 5  # odd, so that it has an inverse
        self.inverse = pow(self.value, -1, WORD)

    def power(self, exponents: np.ndarray) -> np.ndarray:
        """The base to each power, negative ones included."""
        out, rest = np.ones(len(exponents), dtype=np.uint64), np.abs(exponents)
        forward, back = self.value, self.inverse
        while rest.any():
            step = np.where(exponents >= 0, np.uint64(forward), np.uint64(back))
            out = np.where(rest & 1, out * step, out)
            rest, forward, back = rest >> 1, forward * forward % WORD, back * back % WORD
        return out

    def joined(self, head: np.ndarray, length: np.ndarray, tail: np.ndarray) -> np.ndarray:
        """The fingerprint of ``head``, of ``length`` turns, followed by ``tail``."""
        return head + tail * self.power(length)

    def without(self, whole: np.ndarray, head: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What follows ``head``, of ``length`` turns, in ``whole``."""
        return (whole - head) * self.power(-length)


def unsigned(column) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def as_batch(columns: dict, names: list[str]) -> pa.RecordBatch:
    """``columns``, all of them 64-bit integers, in the order of ``names``."""
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) if isinstance(c, np.ndarray) else c for c in map(columns.get, names)], names)


def longs(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def ordered_turns(conversations: DataFrame, bases: list[Base]) -> DataFrame:
    """``(conv_id, part, place, a, b, before_a, before_b, low, high, bytes)``: every turn at its place, from 1.

    ``a`` and ``b`` are the fingerprints of the conversation up to this turn, the ``before``
    ones those without it; ``low`` and ``high`` refer to its role and text. Turns are dealt by
    ranges, so one conversation can lie in several parts, each beginning anew;
    ``continued`` joins them.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("content"), F.col("row")]
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"), F.octet_length(text).cast("long").alias("bytes"),
        F.monotonically_increasing_id().alias("row"),
    )
    dealt = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "content", "bytes", F.spark_partition_id().cast("long").alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count, so_far = None, 0, [np.uint64(0), np.uint64(0)]
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column("conv_id").to_numpy()
            references = np.frombuffer(b"".join(batch.column("content").to_pylist()), dtype="<u8").reshape(-1, 4)
            begins = np.diff(ids, prepend=ids[0]) != 0
            begins[0] = last is None or ids[0] != last
            row = np.arange(len(ids))
            start = np.maximum.accumulate(np.where(begins, row, 0))
            carried = (start == 0) & ~begins[0]
            place = row - start + np.where(carried, count, 0)
            out = {"conv_id": ids, "part": batch.column("part").to_numpy(), "place": place + 1}
            for i, (name, base) in enumerate(zip("ab", bases)):
                terms = references[:, i] * base.power(place)
                sums = np.cumsum(terms, dtype=np.uint64)
                value = sums - np.where(start > 0, sums[start - 1], np.uint64(0)) + np.where(carried, so_far[i], np.uint64(0))
                out |= {name: value, f"before_{name}": value - terms}
                so_far[i] = value[-1]
            last, count = ids[-1], int(place[-1]) + 1
            yield as_batch(out | {"low": references[:, 0].copy(), "high": references[:, 1].copy(), "bytes": batch.column("bytes")}, names)

    names = ["conv_id", "part", *TURN]
    return dealt.mapInArrow(run, longs(names))


def continued(turns: DataFrame, bases: list[Base]) -> DataFrame:
    """``turns`` with conversations that lie in several parts numbered and fingerprinted throughout.

    A part shares at most its first and its last conversation with others, so what
    passes through the driver grows with the parts, not with the turns.
    """
    ends = turns.groupBy("conv_id", "part").agg(F.max(F.struct("place", "a", "b")).alias("end"))
    split = ends.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "end"))).alias("parts")).where(F.size("parts") > 1).collect()
    heads: dict[int, list] = {}
    for conversation in split:
        length, values = 0, [0, 0]
        for part, end in conversation["parts"]:
            if length:
                heads.setdefault(part, []).append((conversation["conv_id"], length, *values))
            values = [(v + e * pow(base.value, length, WORD)) % WORD for v, e, base in zip(values, end[1:], bases)]
            length += end["place"]
    if not heads:
        return turns.drop("part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: batch.column(name).to_numpy().copy() for name in batch.schema.names}
            part = out.pop("part")
            for at in np.unique(part).tolist():
                for conv_id, length, *values in heads.get(at, []):
                    mine = (part == at) & (out["conv_id"] == conv_id)
                    lengths = np.full(mine.sum(), length)
                    out["place"][mine] += length
                    for name, value, base in zip("ab", values, bases):
                        for column in (name, f"before_{name}"):
                            tail = out[column][mine].view(np.uint64)
                            out[column][mine] = base.joined(np.uint64(value), lengths, tail).view(np.int64)
            yield as_batch(out, ["conv_id", *TURN])

    return turns.mapInArrow(run, longs(["conv_id", *TURN]))


def rebuilt(turns: DataFrame, source: Column, head: Column, longest_head: int, bases: list[Base]) -> DataFrame:
    """One row per beginning of every rebuilt conversation, the empty one (depth 0) included.

    A conversation becomes the first ``head`` turns of conversation ``source``, followed by
    its own turns after its first ``head``. ``ends`` marks its whole length.
    """
    first = F.when(F.col("place") <= longest_head, F.struct(*TURN))
    known = stored(turns.groupBy("conv_id").agg(F.max("place").alias("turns"), F.sort_array(F.collect_list(first)).alias("first")), "conversations")
    asked = known.select("*", source.alias("source"), head.cast("long").alias("cut"))
    taken = F.filter(F.coalesce("source_first", F.array().cast(known.schema["first"].dataType)), lambda turn: turn.place <= F.col("cut"))
    plan = asked.join(known.select(F.col("conv_id").alias("source"), F.col("first").alias("source_first")), "source", "left").select(
        "conv_id", "cut", taken.alias("head"), F.get("first", (F.col("cut") - 1).cast("int")).alias("own"),
        (F.size(taken) + F.greatest(F.col("turns") - F.col("cut"), F.lit(0))).alias("length"),
    )
    plan = stored(plan, "rebuilding")
    nothing = [F.lit(0).cast("long").alias(name) for name in TURN]
    roots = plan.select("conv_id", "length", *nothing)
    heads = plan.select("conv_id", "length", F.inline("head"))
    joint = F.get("head", F.size("head") - 1)
    own = turns.where(F.col("place") > head).join(
        plan.select("conv_id", "length", "cut", F.size("head").cast("long").alias("kept"),
                    *[F.coalesce(end[name], F.lit(0)).alias(f"{which}_{name}") for which, end in (("own", F.col("own")), ("head", joint)) for name in "ab"]),
        "conv_id",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut, kept = (batch.column(name).to_numpy() for name in ("cut", "kept"))
            out = {"conv_id": batch.column("conv_id"), "length": batch.column("length"), "place": batch.column("place").to_numpy() - cut + kept}
            for name, base in zip("ab", bases):
                for column in (name, f"before_{name}"):
                    tail = base.without(unsigned(batch.column(column)), unsigned(batch.column(f"own_{name}")), cut)
                    out[column] = base.joined(unsigned(batch.column(f"head_{name}")), kept, tail)
            yield as_batch(out | {name: batch.column(name) for name in ("low", "high", "bytes")}, names)

    names = ["conv_id", "length", *TURN]
    moved = own.mapInArrow(run, longs(names))
    return roots.unionByName(heads).unionByName(moved).withColumn("ends", F.col("place") == F.col("length")).drop("length").withColumnRenamed("place", "depth")


def id_digests(ends: DataFrame) -> DataFrame:
    """``(depth, a, b, ends_sha256)``: SHA-256 of each node's conv_ids, ascending and joined by commas.

    Ids are first joined in runs of up to ``LISTED_IDS``, spread over all tasks; the hash of a node
    then reads those runs one after the other and holds none of them.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name).to_numpy() for name in (*NODE, "conv_id")]
            changes = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns[:3]], axis=0)) + 1 if len(batch) else np.zeros(0, np.int64)
            bounds = np.unique(np.concatenate([changes, np.arange(0, len(batch), LISTED_IDS), [len(batch)]])).astype(int)
            starts = bounds[:-1]
            ids = [",".join(map(str, columns[3][a:b].tolist())) for a, b in zip(starts, bounds[1:])]
            yield pa.RecordBatch.from_pydict({name: c[starts] for name, c in zip((*NODE, "first"), columns)} | {"ids": pa.array(ids, pa.string())})

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids"))):
                if key == node:
                    digest.update(f",{ids}".encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), row)) for row in done], layout)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*node, digest.hexdigest())))], layout)

    layout = pa.schema([*((name, pa.int64()) for name in NODE), ("ends_sha256", pa.string())])
    order = [*NODE, "conv_id"]
    runs = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(listed, f"{longs(NODE)}, first long, ids string")
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digested, f"{longs(NODE)}, ends_sha256 string")


def subtree_sums(beginnings: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(depth, a, b, n_leaves, saved_tokens)``: sums over each node and all nodes below it.

    Every node's own amounts are booked once, on its smallest member. Summed from each place of
    a conversation to its end and then over a node's members, they give the node's whole subtree
    without walking the tree.
    """
    booked = nodes.select(
        "conv_id", "depth", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")
    ).where("leaf > 0 or saved > 0")
    amounts = beginnings.select("conv_id", *NODE, F.floor(F.col("depth") / BLOCK_TURNS).alias("block")).join(booked, ["conv_id", "depth"], "left")
    # A very long conversation is summed in blocks; what follows a block is added to it.
    below = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = booked.groupBy("conv_id", F.floor(F.col("depth") / BLOCK_TURNS).alias("block")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    spans = beginnings.where(F.col("depth") % BLOCK_TURNS == 0).select("conv_id", F.floor(F.col("depth") / BLOCK_TURNS).alias("block"))
    after = spans.join(blocks, ["conv_id", "block"], "left").select(
        "conv_id", "block", F.sum("leaf").over(later).alias("later_leaf"), F.sum("saved").over(later).alias("later_saved")
    ).where("later_leaf > 0 or later_saved > 0")
    return (
        amounts.select("conv_id", "block", *NODE, *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(c) for c in ("leaf", "saved")])
        .join(after, ["conv_id", "block"], "left")
        .groupBy(*NODE)
        .agg(F.sum(F.col("leaf") + F.coalesce("later_leaf", F.lit(0))).alias("n_leaves"), F.sum(F.col("saved") + F.coalesce("later_saved", F.lit(0))).alias("saved_tokens"))
    )


def prefix_tree(conversations: DataFrame, source: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations, from the empty one on.

    ``conversations`` holds conv_id, turn, role and text. Turns go by ``turn``, NULL first, equal
    ones by a hash of their content; NULL roles and texts are empty; rows without a conv_id
    are left out. ``source`` and ``head`` are expressions of conv_id: each conversation takes the
    place of its first ``head`` (0 to ``longest_head``) turns by those of ``source``, all if that has
    fewer, none if there is no such conversation.

    Columns: ``conv_id`` (the smallest member) and ``depth`` name a node; ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (in its subtree), ``saved_tokens`` (bytes of last turns that
    its subtree's members share) and ``ends_sha256`` (of the members that end here). An empty table gives no rows.
    """
    seed = 0
    while True:
        bases = [Base(seed), Base(seed + 1)]
        turns = stored(continued(stored(ordered_turns(conversations, bases), "turn_parts"), bases), "turns")
        beginnings = stored(rebuilt(turns, source, head, longest_head, bases), "beginnings")
        same = [f(c).alias(f"{f.__name__}_{c}") for c in ("low", "high") for f in (F.min, F.max)]
        nodes = stored(
            beginnings.groupBy(*NODE).agg(
                F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
                F.max("bytes").alias("bytes"), F.min("before_a").alias("before_a"), F.min("before_b").alias("before_b"), *same,
            ), "nodes",
        )
        if nodes.where("min_low != max_low or min_high != max_high").isEmpty():
            break
        seed += 2
    up = [(F.col("depth") - 1).alias("depth"), F.col("before_a").alias("a"), F.col("before_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("before_a"), F.col("b").alias("before_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["depth", "before_a", "before_b"], "left")
        .join(children, NODE, "left").join(subtree_sums(beginnings, nodes), NODE).join(id_digests(beginnings.where("ends")), NODE, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
    )
