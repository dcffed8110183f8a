"""Toxicity by weak supervision: many small voters, a label model that weighs them, and a linear classifier.

Voters are words (a lexicon) and word beginnings (patterns) that a bounded sample
of labelled documents ties to toxicity. A generative label model then estimates
from all documents, labelled or not, how accurate the voters are and which of them
vote alike, and gives every document a posterior. A linear classifier is trained on
these posteriors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.labelled import training_sample
from quayside.llm.storage import stored

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(3, 9)
CACHED_WORDS = 1 << 19
LABELLED_ROWS = 20_000
POSTERIOR_ROWS = 20_000
SUPPORT = 10
ROUNDS = 2
CHANCE = 1.0


def word_patterns(word: str) -> list[str]:
    """The word itself and its proper beginnings of 3 to 8 letters, marked with ``*``."""
    return [word, *[word[:n] + "*" for n in PREFIXES if n < len(word)]]


def excess(toxic: np.ndarray, clean: np.ndarray, base: float) -> np.ndarray:
    """Log-likelihood ratio of patterns found in so many toxic and clean texts; 0 unless most are toxic and more than usual."""
    share = toxic / np.maximum(toxic + clean, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = toxic * np.log(share / base) + np.where(clean > 0, clean * np.log((1 - share) / (1 - base)), 0.0)
    return np.where(share > max(0.5, base), ratio, 0.0)


def covering_voters(found: pa.Array, clean: np.ndarray, base: float, support: int) -> list[int]:
    """Numbers of patterns that give every toxic text ``support`` voters, or all that speak for it.

    ``found`` lists the patterns in each toxic text, ``clean`` counts the clean texts with
    each pattern. The next voter is always the one with the largest log-likelihood ratio over
    the toxic texts that still lack voters, so many texts alike don't crowd out the others.
    """
    patterns, lengths = found.flatten().to_numpy(zero_copy_only=False), found.value_lengths().to_numpy(zero_copy_only=False)
    by_text = np.split(patterns, np.cumsum(lengths)[:-1])
    order = np.argsort(patterns, kind="stable")
    lacking = np.bincount(patterns, minlength=len(clean))
    by_pattern = np.split(np.repeat(np.arange(len(found)), lengths)[order], np.cumsum(lacking)[:-1])
    missing, free, chosen = np.full(len(found), support), np.ones(len(clean), dtype=bool), []
    while (gain := excess(lacking, clean, base) * free).any():
        best = int(gain.argmax())
        chosen.append(best)
        free[best] = False
        texts = by_pattern[best]
        missing[texts] -= 1
        for text in texts[missing[texts] == 0]:
            lacking[by_text[text]] -= 1
    return chosen


def distinct_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """``(text, doc_id, label)``: each text of ``sample`` (doc_id, label) once, however often it was copied, with its highest label."""
    # The sample has a bounded number of rows of two numbers.
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return stored(rows.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label")), "labelled_texts")


def find_voters(texts: DataFrame, support: int = SUPPORT) -> dict[str, float]:
    """Words and word beginnings that occur in toxic ``texts`` (text, label; no text twice) far beyond chance.

    A pattern's log-likelihood ratio must be one that chance alone would give about
    ``CHANCE`` of all patterns together. Of a word and its beginnings that occur in the same
    documents, the shortest is kept. Of these, as many become voters as it takes to give
    each toxic text ``support`` of them. Returns each with its accuracy in the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                found = {p for word in set(WORD.findall((text or "").lower())) for p in word_patterns(word)}
                seen.update(found)
                if label > 0:
                    toxic.update(found)
        yield pa.RecordBatch.from_pydict({
            "pattern": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64()),
            "toxic": pa.array([toxic[p] for p in seen], pa.int64()),
        })

    rows, positive = texts.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not positive or positive == rows:
        return {}
    base = positive / rows
    counts = stored(
        texts.mapInArrow(run, "pattern string, n long, toxic long")
        .groupBy("pattern").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")),
        "voter_counts",
    )
    share = F.col("toxic") / F.col("n")
    clean = F.col("n") - F.col("toxic")
    ratio = F.col("toxic") * F.log(share / base) + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0.0)
    needed = log(max(counts.count(), 1) / CHANCE)
    strong = counts.where((F.col("toxic") > 0) & (share > max(0.5, base))).where(ratio > needed).orderBy("pattern").collect()
    # A beginning occurs wherever its words do, so equal counts mean the same texts.
    count = {row["pattern"]: row["n"] for row in strong}
    strong = [row for row in strong if row["n"] not in map(count.get, word_patterns(row["pattern"].rstrip("*"))[1:])]
    if not strong:
        return {}
    toxic_texts = texts.where("label > 0").select(F.lit(0).alias("doc_id"), "text")
    found = cast_votes(toxic_texts, [row["pattern"] for row in strong]).select("votes").toArrow().column("votes").combine_chunks()
    chosen = covering_voters(found, np.array([row["n"] - row["toxic"] for row in strong]), base, support)
    return {strong[i]["pattern"]: (strong[i]["toxic"] + 0.5) / (strong[i]["n"] + 1) for i in chosen}


def cast_votes(documents: DataFrame, voters: list[str]) -> DataFrame:
    """``(doc_id, votes)`` for every row: the numbers of the voters whose pattern occurs in the text, stored."""
    id_type = documents.schema["doc_id"].dataType
    layout = pa.schema([("doc_id", to_arrow_type(id_type)), ("votes", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {pattern: i for i, pattern in enumerate(voters)}
        known: dict[str, list[int]] = {}
        for batch in batches:
            votes = []
            for text in batch.column("text").to_pylist():
                pieces, own = set((text or "").lower().split()), set()
                for piece in pieces:
                    if (cast := known.get(piece)) is None:
                        cast = known[piece] = [number[p] for w in WORD.findall(piece) for p in word_patterns(w) if p in number]
                    own.update(cast)
                votes.append(sorted(own))
                if len(known) > CACHED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(votes, layout.field("votes").type)], schema=layout)

    return stored(documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type.simpleString()}, votes array<int>"), "votes")


def vote_matrix(votes: pa.Array, voters: int) -> np.ndarray:
    matrix = np.zeros((len(votes), voters))
    counts = votes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    matrix[np.repeat(np.arange(len(votes)), counts), votes.flatten().to_numpy(zero_copy_only=False)] = 1
    return matrix


class LabelModel:
    """P(toxic | votes) from the voters' accuracies, with voters that vote alike sharing one say.

    A voter that finds nothing abstains; that is no evidence against toxicity.
    """

    def __init__(self, prior: float, accuracy: np.ndarray, say: np.ndarray):
        accuracy = np.clip(accuracy, 1e-3, 1 - 1e-3)
        self.base = log(np.clip(prior, 1e-4, 1 - 1e-4) / (1 - np.clip(prior, 1e-4, 1 - 1e-4)))
        self.weights = say * (np.log(accuracy / (1 - accuracy)) - self.base)
        self.scale, self.shift = 1.0, 0.0

    def odds(self, matrix: np.ndarray) -> np.ndarray:
        return self.base + matrix @ self.weights

    def posterior(self, matrix: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.odds(matrix) + self.shift, -50, 50)))

    def calibrate(self, matrix: np.ndarray, labels: np.ndarray) -> None:
        """Scale and shift the log-odds to what labelled documents show."""
        self.scale, self.shift = fit_linear(self.odds(matrix)[:, None], labels, penalty=0.01).tolist()

    def refitted(self, votes: DataFrame) -> LabelModel:
        """One step of expectation maximization over all rows of ``votes``; only sums by pairs of voters reach the driver."""
        voters, model = len(self.weights), self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            toxic, clean = np.zeros((voters + 1, voters + 1)), np.zeros((voters + 1, voters + 1))
            for batch in batches:
                matrix = vote_matrix(batch.column("votes"), voters)
                posterior = model.posterior(matrix)[:, None]
                matrix = np.hstack([matrix, np.ones((len(matrix), 1))])  # the last column counts rows
                toxic += matrix.T @ (matrix * posterior)
                clean += matrix.T @ (matrix * (1 - posterior))
            i, j = np.nonzero(toxic + clean)
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "toxic": toxic[i, j], "clean": clean[i, j]})

        sums = votes.select("votes").mapInArrow(run, "i long, j long, toxic double, clean double")
        toxic, clean = np.zeros((voters + 1, voters + 1)), np.zeros((voters + 1, voters + 1))
        for i, j, in_toxic, in_clean in sums.groupBy("i", "j").agg(F.sum("toxic"), F.sum("clean")).collect():
            toxic[i, j], clean[i, j] = in_toxic, in_clean
        hits, rows = np.diag(toxic)[:-1], max(toxic[-1, -1], 1e-9)
        together = toxic[:-1, :-1] / rows - np.outer(hits, hits) / rows**2
        spread = np.sqrt(np.outer(np.diag(together), np.diag(together))) + 1e-12
        alike = np.clip(together / spread, 0, 1) ** 2
        return LabelModel(
            rows / (rows + clean[-1, -1]), (hits + 0.5) / (hits + np.diag(clean)[:-1] + 1), 1 / np.maximum(1, alike.sum(axis=1))
        )


def fit_linear(matrix: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the intercept."""
    matrix = np.hstack([matrix, np.ones((len(matrix), 1))])
    ridge = np.diag([penalty] * (matrix.shape[1] - 1) + [1e-3])
    weights = np.zeros(matrix.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30)))
        slope = matrix.T @ (guess - target) + ridge @ weights
        curve = (matrix * (guess * (1 - guess))[:, None]).T @ matrix + ridge
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def toxicity_scores(
    documents: DataFrame, labels: DataFrame, folds: int, fold: int,
    labelled_rows: int = LABELLED_ROWS, posterior_rows: int = POSTERIOR_ROWS,
) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents`` (doc_id, text): the probability that it is toxic.

    Labels (doc_id, toxic) are read outside the held-out fold only, at most
    ``labelled_rows`` of them; the classifier is trained on the posteriors of at most
    ``posterior_rows`` documents. Empty and NULL texts get the score of a text that
    no voter marks. Without toxic labels every score is 0.
    """
    sample = stored(training_sample(labels, "toxic", folds, fold, labelled_rows), "toxic_sample")
    texts = distinct_texts(documents, sample)
    voters = find_voters(texts)
    votes = cast_votes(documents, list(voters))
    if not voters:
        return votes.select("doc_id", F.lit(0.0).alias("score"))
    m = len(voters)
    labelled = votes.join(F.broadcast(texts.select("doc_id", "label")), "doc_id").select("votes", "label").toArrow()
    known, truth = vote_matrix(labelled.column("votes").combine_chunks(), m), labelled.column("label").to_numpy()
    model = LabelModel(truth.mean(), np.array(list(voters.values())), np.ones(m))
    model.calibrate(known, truth)
    for _ in range(ROUNDS):
        model = model.refitted(votes)
        model.calibrate(known, truth)
    chosen = votes.select("votes").orderBy(F.xxhash64("doc_id"), "doc_id").limit(posterior_rows).toArrow()
    matrix = vote_matrix(chosen.column("votes").combine_chunks(), m)
    weights = fit_linear(matrix, model.posterior(matrix))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = vote_matrix(batch.column("votes"), m) @ weights[:-1] + weights[-1]
            scores = pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return votes.mapInArrow(score, f"doc_id {votes.schema['doc_id'].dataType.simpleString()}, score double")
