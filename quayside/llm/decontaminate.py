"""Benchmark passages in documents, up to a few edits, by counting shared character q-grams.

By the q-gram lemma a copy with at most k edits of a passage of m characters keeps
at least m + 1 - q - k * q of its q-grams, on diagonals (place in the document less
place in the passage) at most 2 * k apart. Regions with that many shared q-grams in a
band of diagonals are aligned with the passage; all others can't hold a copy.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.storage import stored

GRAM = 12
EDIT_RATE = 0.05
BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 20
PIECE, MANY_TIMES = 1 << 21, 16
TEXT_BYTES = 1 << 22
PASSAGE_CHARACTERS = 1 << 24


def comparable(text: str | None) -> str:
    """Lower case and plain spaces, with every character at its place."""
    text = (text or "").replace("İ", "i").lower()
    for white in "\n\t\r":
        text = text.replace(white, " ")
    return text


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the ``q`` characters from each place on, built up from ever longer pieces."""
    if len(codes) < q:
        return np.zeros(0, dtype=np.uint64)
    piece, power, length = codes.astype(np.uint64) + np.uint64(1), BASE, 1
    whole, done = None, 0
    with np.errstate(over="ignore"):
        while True:
            if q & length:
                tail = piece[done:]
                whole = piece if whole is None else whole[:len(tail)] * power + tail
                done += length
            if 2 * length > q:
                return whole[:len(codes) - q + 1]
            piece = piece[:-length] * power + piece[length:]
            power, length = power * power, 2 * length


def aligned(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits from ``passage`` to a part of ``text`` on diagonals ``low`` to ``high``, and that part's end."""
    width = np.arange(high - low + 1)
    edits = np.zeros(len(width), dtype=np.int64)
    far = len(passage) + len(text)
    edits[(width + low < 0) | (width + low > len(text))] = far
    for i, character in enumerate(passage):
        place = width + low + i
        inside = (place >= 0) & (place < len(text))
        other = text[np.clip(place, 0, len(text) - 1)] != character
        best = np.where(inside, edits + other, far)
        best[:-1] = np.minimum(best[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(best - width) + width
        edits[place + 1 > len(text)] = far
    at = int(edits.argmin())
    return int(edits[at]), at + low + len(passage)


def apart(copies: list[tuple[int, int, int]], shared: int) -> list[tuple[int, int, int]]:
    """Of ``(edits, start, end)`` copies of one passage, those with fewest edits that share at most ``shared`` characters."""
    kept: list[tuple[int, int, int]] = []
    for edits, start, end in sorted(copies):
        at = bisect(kept, (start, end, edits))
        if (at == 0 or kept[at - 1][1] - start <= shared) and (at == len(kept) or end - kept[at][0] <= shared):
            kept.insert(at, (start, end, edits))
    return kept


def ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``first``, ``first`` + 1, ... of each ``length``, one after the other."""
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


class Passages:
    """An index of benchmark passages by q-gram."""

    def __init__(self, ids: list, texts: list[str | None], q: int = GRAM, edit_rate: float = EDIT_RATE):
        self.ids, self.q = ids, q
        self.codes = [characters(comparable(text).strip()) for text in texts]
        length = np.array([len(codes) for codes in self.codes], dtype=np.int64)
        self.budget = np.minimum((length * edit_rate).astype(np.int64), np.maximum(0, (length - q) // q))
        self.needed = length + 1 - q - self.budget * q
        hashes = [gram_hashes(codes, q) for codes in self.codes]
        item = np.repeat(np.arange(len(ids)), [len(h) for h in hashes])
        place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(h)) for h in hashes]])
        flat = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(flat, kind="stable")
        flat, item, self.place = flat[order], item[order], place[order].astype(np.int64)
        # An entry is one q-gram of one passage, with its ascending places there.
        begins = np.flatnonzero((np.diff(flat, prepend=~flat[:1]) != 0) | (np.diff(item, prepend=-1) != 0))
        self.begin, self.item = begins, item[begins]
        self.times = np.diff(begins, append=len(flat))
        self.grams, self.first = np.unique(flat[begins], return_index=True)
        self.last = np.append(self.first[1:], len(begins))
        self.shift = np.uint64(64 - max(16, int(64 * len(self.grams) + 1).bit_length()))
        self.maybe = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.maybe[self.grams >> self.shift] = True

    def shared_grams(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(place in ``codes``, entry) of every shared q-gram, in pieces of about ``PIECE`` places in passages."""
        for at in range(0, len(codes), CHUNK):
            hashes = gram_hashes(codes[at:at + CHUNK + self.q - 1], self.q)
            likely = np.flatnonzero(self.maybe[hashes >> self.shift])
            gram = np.minimum(np.searchsorted(self.grams, hashes[likely]), len(self.grams) - 1)
            same = self.grams[gram] == hashes[likely]
            place, gram = likely[same] + at, gram[same]
            entries = self.last[gram] - self.first[gram]
            held = np.cumsum(entries) * MANY_TIMES // PIECE
            for begin, end in pairwise([0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(place)]):
                yield np.repeat(place[begin:end], entries[begin:end]), ranges(self.first[gram[begin:end]], entries[begin:end])

    def shared_in_bands(self, codes: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        """``text``, ``item``, ``band`` and at least the number of q-grams ``shared`` there, for texts that begin at ``starts``.

        Each band overlaps the next by half, so any copy lies wholly in one of them. A q-gram that a
        passage repeats more than ``MANY_TIMES`` is not paired place by place: all its places count for
        every band that one of them could be in. A count can be too high, which costs an alignment, but never too low.
        """
        keys, found = ["text", "item", "band"], [pd.DataFrame({"text": [], "item": [], "band": [], "shared": []}, dtype=np.int64)]
        for place, entry in self.shared_grams(codes):
            text = np.searchsorted(starts, place, side="right") - 1
            own, often = place - starts[text], self.times[entry] > MANY_TIMES
            few = np.flatnonzero(~often)
            times = self.times[entry[few]]
            row, within = np.repeat(few, times), self.place[ranges(self.begin[entry[few]], times)]
            item = self.item[entry[row]]
            band = (own[row] - within) // (2 * self.budget[item] + 1)
            hits = pd.DataFrame({"text": np.tile(text[row], 2), "item": np.tile(item, 2), "band": np.concatenate([band, band - 1]), "within": np.tile(within, 2)})
            found.append(hits.drop_duplicates().groupby(keys).size().reset_index(name="shared"))
            if often.any():
                text, own, entry = text[often], own[often], entry[often]
                step = 2 * self.budget[self.item[entry]] + 1
                begin, end = self.begin[entry], self.begin[entry] + self.times[entry] - 1
                spans = pd.DataFrame({"text": text, "entry": entry, "low": (own - self.place[end]) // step - 1, "high": (own - self.place[begin]) // step}).drop_duplicates()
                width = (spans["high"] - spans["low"] + 1).to_numpy()
                wide = spans.loc[spans.index.repeat(width), ["text", "entry"]].assign(band=ranges(spans["low"].to_numpy(), width)).drop_duplicates()
                wide = wide.assign(item=self.item[wide["entry"]], shared=self.times[wide["entry"]])
                found.append(wide.groupby(keys)["shared"].sum().reset_index())
        return pd.concat(found).groupby(keys)["shared"].sum().reset_index()

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, passage, start, end, edits) of every copy of each passage within its edit budget."""
        bodies = [comparable(text) for text in texts]
        starts = np.cumsum([0, *[len(body) + 1 for body in bodies]])
        codes = characters("\0".join(bodies))
        counts = self.shared_in_bands(codes, starts)
        likely = counts[counts["shared"].to_numpy() >= self.needed[counts["item"].to_numpy()]]
        copies: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
        exact: dict[tuple[int, int], list[int]] = defaultdict(list)
        for t, i, b, _ in likely.sort_values("shared", ascending=False).itertuples(index=False, name=None):
            passage, body, budget = self.codes[i], codes[starts[t]:starts[t + 1] - 1], self.budget[i]
            low, high = b * (2 * budget + 1), (b + 2) * (2 * budget + 1) - 1
            # Whatever starts in this band overlaps an unedited copy that was found already.
            known = exact[t, i]
            at = bisect(known, high - len(passage) + budget)
            if at < len(known) and known[at] < low + len(passage) - 2 * budget:
                continue
            edits, end = aligned(passage, body, int(low), int(high))
            if edits > budget:
                continue
            back = len(body) - end
            _, length = aligned(passage[::-1], body[::-1][back:back + len(passage) + edits], -edits, edits) if edits else (0, len(passage))
            copies[t, i].append((edits, end - length, end))
            if edits == 0:
                insort(known, end - length)
        for (t, i), found in copies.items():
            for start, end, edits in apart(found, self.budget[i]):
                yield t, i, start, end, edits


def contaminated(documents: DataFrame, benchmark: DataFrame, q: int = GRAM, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)``: every copy of a benchmark passage in documents (doc_id, text).

    A passage counts as contained if at most ``edit_rate`` of its characters are
    changed, added or missing, letter case and kinds of white space aside.
    ``start`` and ``end`` are character places in the text. Passages (item_id, text)
    shorter than ``q`` characters hold too little to tell a copy from chance and match
    nothing, and those shorter than 2 * ``q`` only match unedited; NULL and empty texts match nothing. A repeated document gives repeated
    rows. The documents are read once for every ``PASSAGE_CHARACTERS`` characters of
    the benchmark, so what each task holds of it is bounded.
    """
    id_type, item_type = documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    layout = pa.schema([("doc_id", to_arrow_type(id_type)), ("item_id", to_arrow_type(item_type)),
                        ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())])
    returns = f"doc_id {id_type.simpleString()}, item_id {item_type.simpleString()}, start long, end long, edits long"
    spark = documents.sparkSession
    found = spark.createDataFrame([], returns)

    def scan(ids: list, texts: list[str | None]) -> DataFrame:
        shared = spark.sparkContext.broadcast((ids, texts))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(*shared.value, q, edit_rate)
            for batch in batches:
                held = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // TEXT_BYTES
                for at, end_at in pairwise([0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(batch)]):
                    part = batch.slice(at, end_at - at)
                    doc_ids = part.column("doc_id").to_pylist()
                    rows = [{"doc_id": doc_ids[t], "item_id": passages.ids[i], "start": start, "end": end, "edits": edits}
                            for t, i, start, end, edits in passages.matches(part.column("text").to_pylist())]
                    yield pa.RecordBatch.from_pylist(rows, layout)

        scanned = stored(documents.select("doc_id", "text").where(F.length("text") >= q).mapInArrow(run, returns), "contaminated")
        shared.destroy()
        return scanned

    ids, texts, held = [], [], 0
    for item_id, text in benchmark.where(F.length("text") >= q).select("item_id", "text").distinct().toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        held += len(text)
        if held > PASSAGE_CHARACTERS:
            found, ids, texts, held = found.union(scan(ids, texts)), [], [], 0
    return found.union(scan(ids, texts)) if ids else found
