"""Packing of tokenized documents into fixed-length training sequences.

How many pieces there are of each length is all that matters for packing, and a
sequence of n tokens has at most n lengths. The driver therefore plans on the
histogram alone: it solves the configuration linear program (which sets of
lengths to fill sequences with, and how often) and rounds the solution. The
cluster numbers the pieces of each length and looks up each number's place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.numbering import number_within
from quayside.llm.storage import stored

CACHED_WORDS = 1 << 20
GROUP_CHARACTERS = 1 << 21
LEARNING_RATE = 1.0
NEAR_BEST, COLUMNS = 0.01, 64
NUMBERING_BLOCKS, BLOCK_PIECES = 64, 1 << 18


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit values, with the ids of words kept.

    For tokenizers that drop white space: no token then spans it, so that words
    can be encoded alone. Words that are new in a group of texts are encoded together.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        texts = [word.decode("utf-8") for word in words]
        starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4").tobytes()
        ends = np.searchsorted(np.array([start for start, _ in encoded.offsets], dtype=np.int64), starts[1:]) * 4
        begin = 0
        for word, end in zip(words, ends.tolist()):
            self.ids[word] = ids[begin:end]
            begin = end

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of each text; about ``GROUP_CHARACTERS`` characters are split into words at a time."""
        group, held = [], 0
        for text in texts:
            group.append(text)
            held += len(text)
            if held > GROUP_CHARACTERS:
                yield from self.encode_group(group)
                group, held = [], 0
        yield from self.encode_group(group)

    def encode_group(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        split = [text.encode("utf-8").split() for text in texts]
        new = list(set().union(*split).difference(self.ids))
        for at in range(0, len(new), 5000):
            self.learn(new[at:at + 5000])
        for words in split:
            yield b"".join([self.ids[word] for word in words])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python process, so that its tasks share the words they have seen."""
    return WordTokenizer(path)


def tokenized_pieces(documents: DataFrame, tokenizer: str, length: int, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, token_ids)``: each document's tokens and ``end_id``, cut every ``length`` tokens.

    ``token_ids`` holds little-endian unsigned 32-bit ids. A NULL or empty text is
    a piece with ``end_id`` alone. The pieces are stored, so later steps don't
    tokenize again.
    """
    id_type = documents.schema["doc_id"].dataType
    layout = pa.schema([("doc_id", to_arrow_type(id_type)), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("token_ids", pa.binary())])
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append({"doc_id": doc_id, "piece": piece, "start": at // 4, "length": len(part) // 4, "token_ids": part})
            yield pa.RecordBatch.from_pylist(rows, layout)

    pieces = documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type.simpleString()}, piece int, start long, length long, token_ids binary"
    )
    return stored(pieces, "token_pieces")


def dearest_fillings(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``capacity``, the most value that the ascending ``sizes`` can fill it with, and which to take first.

    A knapsack dynamic programme; of equal choices it takes the longest.
    """
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        n = fitting[room]
        worth = best[room - sizes[:n]] + values[:n]
        choice[room] = n - 1 - int(worth[::-1].argmax())
        best[room] = worth[choice[room]]
    return best, choice


def fractional_plan(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, until every length is covered: the configuration linear program.

    Solved by multiplicative weights. Each round prices the lengths by how little of them is covered yet and finds the
    dearest configuration by dynamic programming. The same table yields the dearest configuration around each
    length; those priced within ``NEAR_BEST`` of the best one are used too, each until one of its lengths is covered.
    """
    covered, plan = np.zeros(len(sizes)), []
    while len(still := np.flatnonzero(covered < 1 - 1e-9)):
        open_sizes = sizes[still]
        values = np.exp(-LEARNING_RATE * covered[still]) * open_sizes
        best, choice = dearest_fillings(open_sizes, values, capacity)
        worth = values + best[capacity - open_sizes]
        near = np.flatnonzero(worth >= worth.max() * (1 - NEAR_BEST))
        for first in near[np.lexsort((-open_sizes[near], -worth[near].round(3)))][:COLUMNS]:
            taken, room = np.zeros(len(sizes), dtype=np.int64), capacity - open_sizes[first]
            taken[still[first]] = 1
            while choice[room] >= 0:
                taken[still[choice[room]]] += 1
                room -= open_sizes[choice[room]]
            used = taken > 0
            times = ((1 - covered[used]) * counts[used] / taken[used]).min()
            if times > 1e-9:
                covered[used] += taken[used] * times / counts[used]
                plan.append((taken, times))
    return plan


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first, last, each, sequence, offset)`` rows.

    Pieces ``first`` to ``last`` (counted from 0 within their length) fill
    sequences from ``sequence`` on, ``each`` side by side from ``offset``. Those of the
    linear program's configurations that fill a sequence fully are used, rounded up to whole
    numbers while pieces last. What is left fills further sequences, longest piece first and then
    always the longest that still fits, each such filling as often as the counts allow. The
    table's size follows the number of lengths, not of pieces.
    """
    sizes = np.array(sorted(lengths), dtype=np.int64)
    left = np.array([lengths[size] for size in sizes.tolist()], dtype=np.int64)
    given = np.zeros(len(sizes), dtype=np.int64)
    rows, sequences = [], 0

    def use(taken: np.ndarray, times: int) -> None:
        nonlocal sequences
        offset = 0
        for i in np.flatnonzero(taken)[::-1].tolist():
            size, each = int(sizes[i]), int(taken[i])
            rows.append((size, int(given[i]), int(given[i]) + each * times - 1, each, sequences, offset))
            given[i] += each * times
            offset += size * each
        left[:] -= taken * times
        sequences += times

    plentiful = np.flatnonzero(left >= capacity // np.maximum(sizes, 1))
    if len(plentiful):
        for chosen, times in fractional_plan(sizes[plentiful], left[plentiful], capacity):
            taken = np.zeros(len(sizes), dtype=np.int64)
            taken[plentiful] = chosen
            used = taken > 0
            whole = min(math.ceil(times - 1e-9), int((left[used] // taken[used]).min()))
            if whole and int(taken @ sizes) == capacity:
                use(taken, whole)
    while left.any():
        taken, room = np.zeros(len(sizes), dtype=np.int64), capacity
        i = int(np.flatnonzero(left)[-1])
        while i >= 0 and room:
            fits = min(int(left[i]), room // int(sizes[i]))
            taken[i] = fits
            room -= fits * int(sizes[i])
            below = np.flatnonzero(left[:min(i, int(np.searchsorted(sizes, room, side="right")))])
            i = int(below[-1]) if len(below) else -1
        used = taken > 0
        use(taken, int((left[used] // taken[used]).min()))
    return rows


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (doc_id, piece, length at most ``capacity``).

    Every piece gets a place and no two overlap; places in a sequence follow each
    other from 0 without gaps. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_sequences(lengths, capacity),
        "length long, first long, last long, each long, sequence long, at long",
    )
    blocks = max(NUMBERING_BLOCKS, max(lengths.values(), default=0) // BLOCK_PIECES)
    numbered = number_within(pieces, ["length"], ["doc_id", "piece"], blocks, "nth")
    here = F.col("nth") - F.col("first")
    return (
        numbered.join(F.broadcast(plan), "length")
        .where(F.col("nth").between(F.col("first"), F.col("last")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(here / F.col("each")))
        .withColumn("offset", F.col("at") + here % F.col("each") * F.col("length"))
        .drop("nth", "first", "last", "each", "sequence", "at")
    )


def assembled_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, length, token_ids)``: packed pieces (with token_ids) joined to training sequences."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids", "length")))
    ids = F.expr("aggregate(parts, cast('' as binary), (ids, part) -> concat(ids, part.token_ids))")
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", ids.alias("token_ids")
    )
