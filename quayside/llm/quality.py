"""Document quality from word vectors: random indexing, mean pooling and a small neural network.

Every word has a fixed sparse random vector. A word's context vector sums the
random vectors of its neighbours over the whole corpus, so words used alike get
alike vectors without any training. Words are hashed into a fixed number of rows,
which keeps the table one size for any corpus. A document is the mean of its
words' vectors; a two-layer network turns it into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.labelled import training_sample
from quayside.llm.storage import stored

WORDS = re.compile(r"\w+|[^\w\s]+")
ROWS, SIZE, NONZERO, WINDOW = 1 << 13, 32, 4, 2
CACHED_WORDS = 1 << 19
BATCH_WORDS = 1 << 18
LABELLED_ROWS = 20_000
CAPITALS = "<capitals>"


def word_row(word: str) -> int:
    """The table row of a word; row 0 is kept for the gaps between documents."""
    return 1 + crc32(word.encode("utf-8", "surrogatepass")) % (ROWS - 1)


def random_vectors() -> np.ndarray:
    """One sparse vector of ones and minus ones per row, the same on every machine."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((ROWS, SIZE), dtype=np.float32)
    places = rng.random((ROWS, SIZE)).argsort(axis=1)[:, :NONZERO]
    np.put_along_axis(vectors, places, rng.choice(np.float32([-1, 1]), (ROWS, NONZERO)), axis=1)
    vectors[0] = 0
    return vectors


class WordRows:
    """Texts as table rows: lower-cased words and runs of signs, with a mark after words in capitals."""

    def __init__(self):
        self.known: dict[str, list[int]] = {}

    def __call__(self, text: str | None) -> list[int]:
        pieces = (text or "").split()
        for piece in set(pieces).difference(self.known):
            words = chain.from_iterable(
                (w.lower(), CAPITALS) if len(w) > 1 and w.isupper() else (w.lower(),) for w in WORDS.findall(piece)
            )
            self.known[piece] = [word_row(word) for word in words]
        rows = list(chain.from_iterable(map(self.known.__getitem__, pieces)))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return rows


def batches_of_words(texts: list[str | None], words: WordRows) -> Iterator[list[list[int]]]:
    """Texts as rows, in groups of about ``BATCH_WORDS`` words."""
    group, held = [], 0
    for text in texts:
        group.append(words(text))
        held += len(group[-1])
        if held > BATCH_WORDS:
            yield group
            group, held = [], 0
    if group:
        yield group


def context_vectors(documents: DataFrame) -> np.ndarray:
    """The unit context vector of every table row, from the neighbours of all words of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, random = WordRows(), random_vectors()
        places = np.abs(random).argsort(axis=1)[:, -NONZERO:]
        signs = np.take_along_axis(random, places, axis=1)
        total = np.zeros(ROWS * SIZE)
        for batch in batches:
            for group in batches_of_words(batch.column("text").to_pylist(), words):
                gap = [0] * WINDOW
                row = np.array(list(chain.from_iterable(chain(gap, rows) for rows in group)) + gap)
                for away in range(1, WINDOW + 1):
                    for one, other in ((row[:-away], row[away:]), (row[away:], row[:-away])):
                        for k in range(NONZERO):
                            total += np.bincount(one * SIZE + places[other, k], signs[other, k], ROWS * SIZE)
        table = total.reshape(ROWS, SIZE)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_pydict({"row": used, "vector": pa.array(list(table[used].astype(np.float32)), pa.list_(pa.float32()))})

    partial = documents.select("text").mapInArrow(run, "row long, vector array<float>")
    sums = partial.groupBy("row").agg(*[F.sum(F.col("vector")[i]).alias(f"v{i}") for i in range(SIZE)]).toPandas()
    table = np.zeros((ROWS, SIZE), dtype=np.float32)
    table[sums["row"].to_numpy()] = sums.drop(columns="row").to_numpy()
    table[0] = 0
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def document_vectors(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """``(doc_id, vector)`` for every row: the mean of its words' vectors and the log of their number, stored."""
    shared = documents.sparkSession.sparkContext.broadcast(table)
    id_type = documents.schema["doc_id"].dataType
    layout = pa.schema([("doc_id", to_arrow_type(id_type)), ("vector", pa.list_(pa.float32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, vectors = WordRows(), shared.value
        for batch in batches:
            pooled = []
            for group in batches_of_words(batch.column("text").to_pylist(), words):
                for rows in group:
                    used, times = np.unique(rows, return_counts=True) if rows else (np.zeros(0, int), np.zeros(0))
                    mean = times.astype(np.float32) @ vectors[used] / max(1, len(rows))
                    pooled.append(np.append(mean, np.float32(np.log1p(len(rows)) / 10)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pooled, layout.field("vector").type)], schema=layout)

    return stored(
        documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type.simpleString()}, vector array<float>"),
        "document_vectors",
    )


class Network:
    """A hidden layer and a logistic output, trained with Adam and calibrated with one temperature."""

    def __init__(self, hidden: int = 32, epochs: int = 60, penalty: float = 1e-4):
        self.hidden, self.epochs, self.penalty, self.temperature = hidden, epochs, penalty, 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.spread @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> Network:
        rng = np.random.default_rng(3)
        order = rng.permutation(len(x))
        kept, x, y = (x[order[: len(x) // 5]], y[order[: len(x) // 5]]), x[order[len(x) // 5:]], y[order[len(x) // 5:]]
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], self.hidden)), np.zeros(self.hidden),
                        rng.normal(0, self.hidden**-0.5, self.hidden), np.zeros(1)]
        inputs, first, second, step = (x - self.mean) / self.spread, [0.0] * 4, [0.0] * 4, 0
        for _ in range(max(self.epochs, 20_000 // len(x))):
            for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                w1, b1, w2, b2 = self.weights
                active = np.maximum(inputs[part] @ w1 + b1, 0)
                error = (1 / (1 + np.exp(-np.clip(active @ w2 + b2, -50, 50))) - y[part]) / len(part)
                back = error[:, None] * w2 * (active > 0)
                slopes = [inputs[part].T @ back + self.penalty * w1, back.sum(axis=0), active.T @ error + self.penalty * w2, error.sum(keepdims=True)]
                step += 1
                for i, slope in enumerate(slopes):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    self.weights[i] = self.weights[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if len(kept[0]):
            self.temperature = min(np.geomspace(0.25, 8, 60), key=lambda t: self._loss(*kept, t))
        return self

    def _loss(self, x: np.ndarray, y: np.ndarray, temperature: float) -> float:
        return float(np.logaddexp(0, np.where(y > 0, -1, 1) * self.logits(x) / temperature).mean())


def quality_scores(documents: DataFrame, labels: DataFrame, folds: int, fold: int, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents`` (doc_id, text): the probability that its quality is good.

    Labels (doc_id, quality) are read outside the held-out fold only, at most
    ``labelled_rows`` of them; the word vectors come from all documents. An empty or
    NULL text has a zero vector and is scored like any other. Without labels of
    both kinds every score is the share of good labels, or 1 without any.
    """
    vectors = document_vectors(documents, context_vectors(documents))
    sample = training_sample(labels, "quality", folds, fold, labelled_rows)
    known = vectors.join(F.broadcast(sample), "doc_id").select("vector", "label").toPandas()
    good = known["label"].to_numpy()
    if len(good) < 10 or good.min() == good.max():
        return vectors.select("doc_id", F.lit(float(good.mean()) if len(good) else 1.0).alias("score"))
    network = Network().fit(np.stack(known["vector"]).astype(float), good)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().reshape(len(batch), SIZE + 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(network.probability(x))], ["doc_id", "score"])

    return vectors.mapInArrow(score, f"doc_id {vectors.schema['doc_id'].dataType.simpleString()}, score double")
