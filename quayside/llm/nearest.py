"""Nearest vectors by inner product with multi-index hashing over learned binary codes.

A rotation learned from a bounded sample turns every vector into a binary code. A code
within ``radius`` bits of a query's agrees with it to within ``radius / parts`` bits in
at least one of its equal parts. Each part has an index from its values to the
vectors near them; what the indexes return for a query is checked by the whole
code's distance and ranked by exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.operators.ranking import top_k_per_group

SAMPLE_ROWS = 10_000
CALIBRATION_QUERIES = 64
CODE_BITS = 128
BLOCK_ROWS, MOST_BLOCK_ROWS = 8_192, 65_536
COVERED = 0.99
ONES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


def learned_rotations(sample: np.ndarray, bits: int = CODE_BITS, rounds: int = 20) -> np.ndarray:
    """Columns whose signs are a vector's code: rotations that bring the sample close to the corners of a cube."""
    rng, size = np.random.default_rng(11), sample.shape[1]
    rotations = []
    for _ in range(-(-bits // size)):
        rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        rotations.append(rotation)
    return np.hstack(rotations)[:, :bits]


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotations > 0, axis=1)


def distances(queries: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Bits that differ between each query's code and each member's."""
    return sum(ONES[queries[:, part]][:, members[:, part]].astype(np.int16) for part in range(queries.shape[1]))


class PartIndex:
    """For each part of the code, the members near each of its 256 values, as bit sets."""

    def __init__(self, members: np.ndarray, radius: int):
        near = ONES <= radius // members.shape[1]
        self.members, self.radius = members, radius
        self.sets = [np.packbits(near[:, members[:, part]], axis=1) for part in range(members.shape[1])]

    def within(self, query: np.ndarray) -> np.ndarray:
        """The members at most ``radius`` bits from the query."""
        found = self.sets[0][query[0]].copy()
        for part, value in enumerate(query[1:].tolist(), start=1):
            found |= self.sets[part][value]
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.members)))
        return rows[np.bitwise_count(self.members[rows] ^ query).sum(axis=1) <= self.radius]


def usable(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, vector)``: complete, finite, non-zero vectors of the most common length, in double precision.

    An id that comes with several vectors keeps the smallest.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kept = rows.where(F.size("vector") == (length["n"] if length else 0))
    return stored(kept.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more coordinate, so that the largest inner product is the smallest angle."""
    rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1, keepdims=True)))
    return np.hstack([vectors, rest]) / longest


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, equal ones by the smaller id."""
    return np.lexsort((ids, -scores))[:k]


class Searcher:
    """What every task needs to know: the rotations and the length of the longest vector."""

    def __init__(self, vectors: DataFrame):
        self.longest = vectors.agg(F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
        sample = as_matrix(vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow().column(0))
        self.rotations = learned_rotations(raised(sample, self.longest))

    def member_codes(self, vectors: np.ndarray) -> np.ndarray:
        return codes(raised(vectors, self.longest), self.rotations)

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        return codes(np.hstack([vectors, np.zeros((len(vectors), 1))]), self.rotations)


FOUND = "query_id long, vec_id long, score double"


def calibrated_radius(vectors: DataFrame, queries: DataFrame, searcher: Searcher, k: int) -> int:
    """The code distance that covers the true nearest vectors of a few queries, found by comparing all."""
    few = queries.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES).toArrow()
    query_ids, asked = few.column("vec_id").to_numpy(), as_matrix(few.column("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked_codes = searcher.query_codes(asked)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            ids, members = table.column("vec_id").to_numpy(), as_matrix(table.column("vector"))
            scores, bits = asked @ members.T, distances(asked_codes, searcher.member_codes(members))
            for q, query_id in enumerate(query_ids.tolist()):
                best = best_rows(np.where(ids == query_id, -np.inf, scores[q]), ids, k)
                best = best[ids[best] != query_id]
                yield pa.RecordBatch.from_pydict({"query_id": np.full(len(best), query_id), "vec_id": ids[best], "score": scores[q, best], "bits": bits[q, best].astype(np.int64)})

    compared = vectors.mapInArrow(run, FOUND + ", bits long")
    nearest = top_k_per_group(compared, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return int(nearest.agg(F.percentile("bits", F.lit(COVERED))).first()[0] or 0) + 1


def search_blocks(members: DataFrame, queries: DataFrame, searcher: Searcher, radius: int, k: int) -> DataFrame:
    """Each query's ``k`` best members within ``radius`` bits, of every block of members.

    Queries and members meet in blocks of bounded size, one task each.
    """
    rows, asked = members.count(), queries.count()
    member_blocks = max(1, -(-rows // min(MOST_BLOCK_ROWS, max(BLOCK_ROWS, rows // 64))))
    query_blocks = max(1, -(-asked // MOST_BLOCK_ROWS))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(member_blocks))
    other = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))

    def all_of(blocks: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    left = members.withColumn("m", own).withColumn("q", all_of(query_blocks))
    right = queries.withColumn("q", other).withColumn("m", all_of(member_blocks))

    def run(block: pa.Table, questions: pa.Table) -> pa.Table:
        found = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if len(block) and len(questions):
            ids, vectors = block.column("vec_id").to_numpy(), as_matrix(block.column("vector"))
            index = PartIndex(searcher.member_codes(vectors), radius)
            query_ids, asked = questions.column("vec_id").to_numpy(), as_matrix(questions.column("vector"))
            for query_id, query, code in zip(query_ids, asked, searcher.query_codes(asked)):
                near = index.within(code)
                near = near[ids[near] != query_id]
                scores = (vectors[near] * query).sum(axis=1)
                best = best_rows(scores, ids[near], k)
                found.append(pa.table({"query_id": np.full(len(best), query_id), "vec_id": ids[near][best], "score": scores[best]}))
        return pa.concat_tables(found)

    pairs = left.groupBy("m", "q").cogroup(right.groupBy("m", "q")).applyInArrow(run, FOUND)
    return stored(top_k_per_group(pairs, ["query_id"], [F.desc("score"), F.col("vec_id")], k), "nearest")


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row with ``is_query``, the ``k`` rows of largest inner product.

    Searches ``embeddings`` (vec_id, embedding) without the query's own id; equal
    scores go by the smaller id. Vectors that are NULL, zero, not finite or of an
    unusual length take no part. The search radius is set so that about ``COVERED``
    of the true nearest are found; a query that finds fewer than ``k`` is compared
    with all vectors. An empty table gives an empty result.
    """
    vectors = usable(embeddings)
    rows = vectors.count()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = vectors.where(is_query)
    # Of equal vectors only those with the smallest ids can be among the nearest.
    members = stored(top_k_per_group(vectors, ["vector"], [F.col("vec_id")], k + 1).drop("rank"), "distinct_vectors")
    searcher = Searcher(vectors)
    found = search_blocks(members, queries, searcher, calibrated_radius(members, queries, searcher, k), k)
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, rows - 1))
    short = queries.join(full, queries["vec_id"] == full["query_id"], "left_anti")
    if not short.isEmpty():
        rest = search_blocks(members, short, searcher, CODE_BITS, k)
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").select(*rest.columns).union(rest)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
