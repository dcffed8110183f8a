"""Near-duplicates by word-shingle overlap, found with one-permutation MinHash and confirmed exactly.

One hash function deals a text's shingles into bins and keeps each bin's smallest
hash. A bin that stays empty borrows from a filled one, picked by the empty bin's own
random order of all bins, so that two texts agree in any bin as often as
their shingles overlap. Bins are read in bands; texts that agree in a whole
band meet in a bucket.

A bucket of n texts is searched as a star: one text, the hub, is compared with the
others. That is n - 1 pairs instead of n * n / 2, and enough wherever it ties
the bucket together. Where it doesn't, the hub leaves and others take its place until
what is left in the bucket is one component, so no pair that a bucket holds is lost. Small
sketches rule out most of these later pairs before they are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.operators.components import connected_components
from quayside.operators.ranking import top_k_per_group

#: A pair with overlap 0.8 shares no bucket with a chance of 5 in 10 million.
BANDS, BAND_BINS = 48, 6
#: Length of the parity sketches, in 64-bit words.
SKETCH_WORDS = 8
#: Texts that are sent to every task by id (about 40 MB) rather than shuffling all documents.
MOST_SENT_IDS = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on all of them."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, shingle: int = 2) -> np.ndarray:
    """The distinct hashes of a text's word shingles, ascending.

    Words are split at ASCII white space after lower-casing A-Z. A text with fewer
    words than a shingle is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(shingle, len(words))
    joined = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for place in range(width):
        joined = mixed(joined + hashes[place:place + len(joined)])
    return np.unique(joined)


class Signatures:
    """One-permutation signatures with densified bins, read as band keys."""

    def __init__(self, bands: int = BANDS, band_bins: int = BAND_BINS):
        rng, bins = np.random.default_rng(7), bands * band_bins
        self.bins, self.shape = bins, (bands, band_bins)
        # For each bin, the rank of every bin in its own random order.
        self.ranks = np.argsort(rng.random((bins, bins)), axis=1).astype(np.uint16)
        self.weights = rng.integers(1 << 63, size=self.shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def bins_of(self, shingles: np.ndarray) -> np.ndarray:
        """The value of every bin for a text with at least one shingle."""
        place = ((shingles >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(32)
        # Ascending hashes fill ascending bins, each beginning with its smallest.
        first = np.flatnonzero(np.diff(place.astype(np.int64), prepend=-1))
        filled = place[first].astype(np.int64)
        values = np.zeros(self.bins, dtype=np.uint64)
        values[filled] = shingles[first]
        if len(filled) < self.bins:
            empty = np.setdiff1d(np.arange(self.bins), filled, assume_unique=True)
            values[empty] = values[filled[self.ranks[empty][:, filled].argmin(axis=1)]]
        return values

    def bands_of(self, shingles: np.ndarray) -> np.ndarray:
        """One key per band, equal for texts that agree in all of its bins."""
        with np.errstate(over="ignore"):
            return mixed((mixed(self.bins_of(shingles).reshape(self.shape)) * self.weights).sum(axis=1, dtype=np.uint64))


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def signatures(documents: DataFrame, shingle: int = 2) -> DataFrame:
    """``(doc_id, text_key, low, high, n_shingles, buckets)`` for every row of ``documents``.

    ``low`` and ``high`` are a 128-bit hash of the shingle set; ``buckets`` has a key per band.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signatures()
        for batch in batches:
            low, high, sizes, keys = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle)
                digest = xxhash.xxh3_128_intdigest(shingles.tobytes())
                low.append(signed(digest & (1 << 64) - 1))
                high.append(signed(digest >> 64))
                sizes.append(len(shingles))
                keys.append(signer.bands_of(shingles).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), *(pa.array(part, pa.int64()) for part in (low, high, sizes)),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "low", "high", "n_shingles", "buckets"],
            )

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, text_key long, low long, high long, n_shingles long, buckets array<long>")


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_WORDS`` * 64 bits, whether an odd number of shingles hash to it.

    The sketches of two sets differ in at most as many bits as the sets differ in shingles,
    since what they share cancels out.
    """
    bits = SKETCH_WORDS * 64
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def full_sets(documents: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``(node, n, shingles, sketch)``: the whole shingle set of each of ``wanted`` (node, doc_id, text_key).

    Shingles are 32-bit hashes here: enough to count what two texts share.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(text.as_py(), shingle) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.astype(np.uint32).view(np.int32) for s in sets], pa.list_(pa.int32())),
                     pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64()))],
                    ["node", "n", "shingles", "sketch"],
                )

    wanted = wanted.toDF("node", "id", "key")
    sent = F.broadcast(wanted) if wanted.count() <= MOST_SENT_IDS else wanted
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))
    found = documents.select("doc_id", "text").join(sent, same).select("node", "text")
    return found.mapInArrow(run, "node long, n long, shingles array<int>, sketch array<long>").dropDuplicates(["node"])


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with whether their sets have at least ``percent`` of their union in common."""
    left, right = (sets.select("node", "n", "shingles").toDF(side, f"n_{side}", f"in_{side}") for side in "ab")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", (shared * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).alias("linked")
    )


def may_link(one: str, other: str, percent: int) -> Column:
    """Whether two rows with ``n`` and the words of their sketches can be linked; True for every pair that is."""
    size = F.col(f"{one}.n") + F.col(f"{other}.n")
    apart = sum(F.bit_count(F.col(f"{one}.sketch{i}").bitwiseXOR(F.col(f"{other}.sketch{i}"))) for i in range(SKETCH_WORDS))
    return (size - apart) * 100 >= (size + apart) * percent


def torn(rows: DataFrame) -> DataFrame:
    """Those of ``rows`` (bucket, node, component) whose bucket holds several components."""
    several = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return rows.join(several.select("bucket"), "bucket")


def linked_texts(documents: DataFrame, nodes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(node, component)`` of every node that confirmed links tie to a smaller one.

    ``nodes`` holds ``node``, the ``doc_id`` and ``text_key`` of a row with its text, and ``buckets``.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows = stored(members.join(shared, "bucket"), "shared_buckets")
    # The text that meets most others tends to be the one that they are copies of.
    crowds = stored(rows.groupBy("node").agg(F.sum("size").alias("met")), "crowds")
    wanted = nodes.join(crowds, "node").select("node", "doc_id", "text_key")
    sets = stored(full_sets(documents, wanted, shingle), "shingle_sets")
    hubs = stored(
        rows.join(crowds, "node").groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("hub")), "hubs"
    )

    def pair(one: str, other: str) -> list[Column]:
        return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]

    compared = stored(linked(rows.join(hubs, "bucket").where("node != hub").select(*pair("node", "hub")).distinct(), sets, percent), "stars")
    links = compared.where("linked")
    labels = connected_components(links, "a", "b")

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))

    # What the torn buckets of one hub hold is searched together, so that no pair is met in several of them.
    rest = torn(labelled(rows.join(hubs, "bucket").where("node != hub"))).select(F.col("hub").alias("bucket"), "node", "component").distinct()
    sketches = sets.select("node", "n", *[F.col("sketch")[i].alias(f"sketch{i}") for i in range(SKETCH_WORDS)])
    rest = stored(rest.join(sketches, "node"), "torn_buckets")
    count = 64
    while not rest.isEmpty():
        # Components with few texts tend to have large labels; theirs are compared with all others first.
        chosen = stored(top_k_per_group(rest, ["bucket"], [F.desc("component"), F.col("node")], count).drop("rank"), "hubs")
        apart = (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.component") != F.col("other.component"))
        maybe = rest.alias("one").join(chosen.alias("other"), apart & may_link("one", "other", percent))
        pairs = maybe.select(*pair("one.node", "other.node")).distinct().join(compared, ["a", "b"], "left_anti")
        found = stored(linked(pairs, sets, percent), "stars")
        compared = compared.union(found)
        if not found.where("linked").isEmpty():
            links = links.union(found.where("linked"))
            labels = connected_components(links, "a", "b")
        rest = stored(torn(labelled(rest.join(chosen.select("bucket", "node"), ["bucket", "node"], "left_anti"))), "torn_buckets")
        count *= 64
    return labels


def near_duplicates(documents: DataFrame, shingle: int = 2, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents`` (doc_id, text).

    Texts are linked if their sets of ``shingle``-word shingles have at least
    ``percent`` of their union in common. ``component_id`` is the smallest doc_id that links reach,
    and ``kept`` marks the row that has it. NULL and wordless texts are linked with
    nothing. Texts with equal sets are searched as one, however many there are. Of a
    component in which no row has an id, ``component_id`` is NULL and all rows are kept.
    An empty table gives an empty result.
    """
    rows = stored(signatures(documents, shingle), "signatures")
    nodes = stored(
        rows.where("n_shingles > 0").groupBy("low", "high")
        .agg(F.min("doc_id").alias("first"), F.min(F.struct("doc_id", "text_key")).alias("at"), F.first("buckets").alias("buckets"))
        .select(F.monotonically_increasing_id().alias("node"), "low", "high", "first", "at.doc_id", "at.text_key", "buckets"),
        "distinct_sets",
    )
    labels = linked_texts(documents, nodes, shingle, percent)
    named = nodes.select("node", "low", "high", "first").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(smallest, "component").select("low", "high", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", "low", "high").join(found, ["low", "high"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )
