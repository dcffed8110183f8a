"""Hard negatives for contrastive training, from an inverted multi-index that proves what it leaves out.

Each half of a vector is assigned to the nearest of its own few codewords; a pair of codewords
is a cell. By Cauchy-Schwarz no vector of a cell scores higher with an anchor than
the anchor's scores with the two codewords plus its half lengths times the cell's radii.
A search visits cells in falling order of that bound, which a heap over both sorted half scores
finds without listing all cells, and stops where no cell left can change the answer.
Cells are stored in blocks. An anchor first searches its most promising block, and then
only those others whose bound reaches what it has found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.operators.ranking import top_k_per_group

SAMPLE_ROWS = 10_000
CELL_ROWS, MOST_CODES = 256, 64
BLOCK_ROWS, BLOCK_ANCHORS = 65_536, 8_192
#: Covers rounding in bounds; scores are whole numbers.
SLACK = 0.5
FOUND = "anchor_id long, window long, vec_id long, score long"


def usable(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)``: rows with an id, a label and a complete, finite vector of the most common length.

    An id that comes several times keeps its smallest label and vector.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & finite)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kept = rows.where(F.size("embedding") == (length["n"] if length else 0))
    best = F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")))
    return stored(kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(best.alias("best")).select("vec_id", "best.*"), "vectors")


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def codewords(sample: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """The centres of at most ``codes`` clusters (k-means)."""
    centres = np.unique(sample, axis=0)
    centres = np.random.default_rng(5).permutation(centres)[:codes]
    for _ in range(rounds):
        nearest = ((sample**2).sum(axis=1)[:, None] - 2 * sample @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)
        for code in np.unique(nearest):
            centres[code] = sample[nearest == code].mean(axis=0)
    return centres


class Codebooks:
    """The codewords of both halves, and the cells' radii once all vectors are assigned."""

    def __init__(self, sample: np.ndarray, codes: int):
        self.middle = sample.shape[1] // 2
        self.words = [codewords(half, codes) for half in self.halves(sample)]

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, :self.middle], vectors[:, self.middle:]]

    def assigned(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, every vector's codeword and its distance from it."""
        found = []
        for half, words in zip(self.halves(vectors), self.words):
            code = ((words**2).sum(axis=1) - 2 * half @ words.T).argmin(axis=1)
            found.append((code, np.sqrt(((half - words[code]) ** 2).sum(axis=1))))
        return found

    def half_bounds(self, anchors: np.ndarray, radii: list[np.ndarray]) -> list[np.ndarray]:
        """For each half, the most that each anchor can score with a vector of each codeword."""
        return [half @ words.T + np.sqrt((half**2).sum(axis=1))[:, None] * radius + SLACK / 2
                for half, words, radius in zip(self.halves(anchors), self.words, radii)]


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """``(bound, i, j)`` of all cells in falling order of ``first[i] + second[j]`` (multi-sequence search).

    A cell enters the heap only after its neighbours before it in both sorted lists.
    """
    rows, columns = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[rows[0]] + second[columns[0]]), 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(rows[i]), int(columns[j])
        if j + 1 < len(columns):
            heappush(heap, (-(first[rows[i]] + second[columns[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(heap, (-(first[rows[i + 1]] + second[columns[0]]), i + 1, 0))


class Block:
    """The vectors of some cells, sorted by cell."""

    def __init__(self, members: pa.Table, books: Codebooks):
        vectors = as_matrix(members.column("vector"))
        (one, near), (two, far) = books.assigned(vectors)
        cell = one * len(books.words[1]) + two
        order = np.argsort(cell, kind="stable")
        self.books, self.vectors = books, vectors[order]
        self.ids, self.labels = (members.column(name).to_numpy()[order] for name in ("vec_id", "label"))
        # Scores are exact in doubles as long as they fit 53 bits; larger ones are summed as integers.
        self.exact = np.float64 if len(vectors) and (vectors**2).sum(axis=1).max() < 2**52 else np.int64
        self.vectors = self.vectors.astype(self.exact)
        bounds = np.searchsorted(cell[order], np.arange(len(books.words[0]) * len(books.words[1]) + 1))
        self.starts, self.ends = bounds[:-1].tolist(), bounds[1:].tolist()
        self.radii = [np.full(len(words), -np.inf) for words in books.words]
        for radius, code, distance in zip(self.radii, (one, two), (near, far)):
            np.maximum.at(radius, code, distance)

    def search(self, anchor: np.ndarray, bounds: list[np.ndarray], allowed: np.ndarray, windows: list[tuple[int, float, float]], k: int, bar: float) -> Iterator[tuple[int, int, int]]:
        """``(window, vec_id, score)``: the first ``k`` ``allowed`` vectors in each of ``windows`` (name, lowest, highest score).

        Equal scores go by the smaller id. Cells whose bound is below ``bar``, or below all that could still
        enter a window, are not visited.
        """
        anchor, columns = anchor.astype(self.exact), len(self.books.words[1])
        best = {name: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for name, _, _ in windows}
        batch, size = [], 4

        def look() -> float:
            rows = np.concatenate([np.arange(a, b) for a, b in batch])
            scores = np.concatenate([self.vectors[a:b] @ anchor for a, b in batch]).astype(np.int64)
            rows, scores = rows[allowed[rows]], scores[allowed[rows]]
            least = np.inf
            for name, low, high in windows:
                inside = (scores >= low) & (scores <= high)
                found, ids = (np.concatenate(pair) for pair in zip(best[name], (scores[inside], self.ids[rows[inside]])))
                first = np.lexsort((ids, -found))[:k]
                best[name] = found[first], ids[first]
                least = min(least, found[first[-1]] if len(first) == k else low)
            return max(bar, least)

        needed = bar
        for bound, i, j in cells_by_bound(*bounds):
            if bound < needed:
                break
            start, end = self.starts[i * columns + j], self.ends[i * columns + j]
            if start < end:
                batch.append((start, end))
            if len(batch) == size:
                needed, batch, size = look(), [], size * 2
        if batch:
            look()
        for name, (scores, ids) in best.items():
            yield from zip([name] * len(ids), ids.tolist(), scores.tolist())


class MultiIndex:
    """Vectors in blocks of cells, with what the driver knows of them: at most ``MOST_CODES`` ** 2 cells."""

    def __init__(self, vectors: DataFrame, copies: int):
        # Of equal vectors with one label only those with the smallest ids can be among the first.
        members = top_k_per_group(vectors, ["label", "vector"], [F.col("vec_id")], copies).drop("rank")
        rows = vectors.count()
        codes = int(min(MOST_CODES, max(4, (rows / CELL_ROWS) ** 0.5)))
        sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()
        self.books = books = Codebooks(as_matrix(sample.column(0)), codes)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                (one, near), (two, far) = books.assigned(as_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(one), pa.array(two), pa.array(near), pa.array(far)], [*batch.schema.names, "one", "two", "near", "far"])

        members = stored(members.select("vec_id", "label", "vector").mapInArrow(run, "vec_id long, label long, vector array<double>, one long, two long, near double, far double"), "cells")
        cells = members.groupBy("one", "two").agg(F.count(F.lit(1)).alias("n"), F.max("near").alias("near"), F.max("far").alias("far")).orderBy("one", "two").toPandas()
        # Neighbouring cells share a block; a cell too large for one is dealt over several.
        cells["parts"] = -(-cells["n"] // BLOCK_ROWS)
        firsts, block, held = [], -1, BLOCK_ROWS
        for n, parts in zip(cells["n"].tolist(), cells["parts"].tolist()):
            if held + n > BLOCK_ROWS:
                block, held = block + 1, 0
            firsts.append(block)
            block, held = block + parts - 1, held + n
        cells["block"], self.cells, self.blocks = firsts, cells, block + 1
        places = vectors.sparkSession.createDataFrame(cells[["one", "two", "block", "parts"]], "one long, two long, block long, parts long")
        self.members = stored(
            members.join(F.broadcast(places), ["one", "two"])
            .select((F.col("block") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).alias("block"), "vec_id", "label", "vector"), "blocks",
        )

    def requests(self, anchors: DataFrame, best: bool) -> DataFrame:
        """``anchors`` with each ``block`` to search: the most promising one, or all others that reach the anchor's ``bar``."""
        books, cells, blocks = self.books, self.cells, self.blocks
        spread = np.repeat(np.arange(len(cells)), cells["parts"])
        block = cells["block"].to_numpy()[spread] + np.arange(len(spread)) - np.searchsorted(spread, spread)
        order = np.argsort(block, kind="stable")
        spread, starts = spread[order], np.searchsorted(block[order], np.arange(blocks))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 1024):
                    part = batch.slice(at, 1024)
                    vectors = as_matrix(part.column("vector"))
                    if not len(vectors):
                        continue
                    plain = books.half_bounds(vectors, [np.zeros(len(words)) for words in books.words])
                    bound = sum(
                        b[:, cells[code].to_numpy()] + np.sqrt((half**2).sum(axis=1))[:, None] * cells[radius].to_numpy()
                        for b, half, code, radius in zip(plain, books.halves(vectors), ("one", "two"), ("near", "far"))
                    )
                    reach = np.maximum.reduceat(bound[:, spread], starts, axis=1)
                    first = np.arange(blocks) == reach.argmax(axis=1)[:, None]
                    row, chosen = np.nonzero(first if best else ~first & (reach >= part.column("bar").to_numpy()[:, None]))
                    sent = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(chosen.astype(np.int64))], [*sent.schema.names, "block"])

        return anchors.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema) + ", block long")

    def searched(self, requests: DataFrame, same_label: bool, k: int, purpose: str) -> DataFrame:
        """What each request's block holds for it; ``requests`` has the columns of ``first_of``."""
        books = self.books
        requests = stored(requests, "requests")
        groups = max(1, -(-requests.select("anchor_id").distinct().count() // BLOCK_ANCHORS))
        asked = requests.withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)))
        members = self.members.join(asked.select("block", "group").distinct().toDF("block", "group"), "block")

        def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
            out = []
            if len(block) and len(anchors):
                index, vectors = Block(block, books), as_matrix(anchors.column("vector"))
                one, two = books.half_bounds(vectors, index.radii)
                for row, anchor in enumerate(anchors.drop(["vector"]).to_pylist()):
                    allowed = (index.labels == anchor["label"]) == same_label
                    allowed &= index.ids != anchor["anchor_id"]
                    windows = [(w["window"], w["low"], w["high"]) for w in anchor["windows"]]
                    out += [(anchor["anchor_id"], *found) for found in index.search(vectors[row], [one[row], two[row]], allowed, windows, k, anchor["bar"])]
            columns = zip(*out) if out else [[]] * 4
            return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns))))

        return stored(members.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(run, FOUND), purpose)

    def first_of(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """``(anchor_id, window, vec_id, score, rank)``: the first ``k`` vectors in each window of each anchor.

        ``anchors`` has ``anchor_id``, ``label``, ``vector`` and ``windows`` (window, low, high). Vectors with the anchor's label
        are searched, or with ``same_label`` False all others.
        """
        def ranked(found: DataFrame) -> DataFrame:
            return top_k_per_group(found, ["anchor_id", "window"], [F.desc("score"), F.col("vec_id")], k)

        lowest = F.array_min(F.transform("windows", lambda w: w.low))
        found = self.searched(self.requests(anchors.withColumn("bar", lowest), True), same_label, k, "first_block")
        if self.blocks > 1:
            # A full window needs nothing below its last score; the lowest need of an anchor's windows holds for all.
            full = found.groupBy("anchor_id", "window").agg(F.min("score").alias("last"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
            last = full.groupBy("anchor_id").agg(F.min("last").alias("last"), F.count(F.lit(1)).alias("full"))
            reached = anchors.join(last, "anchor_id", "left").withColumn("bar", F.when(F.col("full") == F.size("windows"), F.col("last").cast("double")).otherwise(lowest))
            found = found.union(self.searched(self.requests(reached.drop("last", "full"), False), same_label, k, "other_blocks"))
        return ranked(found)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every row with ``is_anchor``.

    ``embeddings`` holds vec_id, label and embedding, of whole numbers; a score is the inner product. An anchor's positives
    are its first ``positives`` other rows of the same label; each gets the first ``negatives`` rows of other labels that score
    from ``low`` to ``high`` percent of what it does. Higher scores come first, equal ones by the smaller
    vec_id. Rows without id, label or complete finite vector, or of an unusual length, take no part. The result is exact.
    An empty table gives an empty result.
    """
    vectors = usable(embeddings)
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    index = MultiIndex(vectors, max(positives + 1, negatives))
    anchors = stored(vectors.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector"), "anchors")

    def window(name: Column, least: Column, most: Column) -> Column:
        return F.struct(name.cast("long").alias("window"), least.cast("double").alias("low"), most.cast("double").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    near = stored(index.first_of(anchors.withColumn("windows", everything), True, positives), "positives")
    # A window is named by the positive's score that it depends on, so that equal ones are searched once.
    wanted = F.transform(F.collect_set("score"), lambda score: window(score, F.ceil(score * low / 100), F.floor(score * high / 100)))
    windows = near.where("score >= 0").groupBy("anchor_id").agg(wanted.alias("windows"))
    found = index.first_of(anchors.join(windows, "anchor_id"), False, negatives)
    return near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("window")).join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        F.col("window").alias("positive_score"), F.col("score").alias("negative_score"),
    )
