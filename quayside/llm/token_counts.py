"""Token counts of documents, with every distinct pre-token tokenized once on the whole cluster.

A tokenizer never merges across the start of a word, so a document has as many
tokens as its pre-tokens have together. Invented and rare words make most of the
distinct pre-tokens, common ones most of the text: a bounded table of the most
frequent pre-tokens goes to every task, and only the others are joined.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.storage import stored

COMMON = 1 << 18
HELD = 1 << 17
WHITE_RUN = re.compile(r"[ \n][ \n]")
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")


def pre_tokens(text: str) -> list[str]:
    """Cut a text before each space or line feed that follows a word; joined, the pieces give the text.

    Byte-level tokenizers attach a space to the word after it and never merge over
    such a place, whatever follows, so pieces can be counted alone.
    """
    if WHITE_RUN.search(text):
        return WORD_START.split(text)
    first, *rest = text.replace("\n", " \n").split(" ")
    return [first, *[piece if piece[:1] == "\n" else " " + piece for piece in rest]]


@cache
def piece_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Token counts by the tokenizer file at ``path``: a ``.json`` or a sentencepiece ``.model`` file."""
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of a job already use all cores
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda pieces: [len(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    raise ValueError(f"{path}: pre-tokens of this tokenizer can't be counted alone")


def distinct_pre_tokens(documents: DataFrame) -> DataFrame:
    """``(piece, n)``: every distinct pre-token of the column ``text`` and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(pre_tokens(text or ""))
                if len(seen) > HELD:
                    yield pa.RecordBatch.from_pydict({"piece": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"piece": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

    return documents.select("text").mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def piece_table(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``(piece, n, tokens)``: the distinct pre-tokens with their token counts, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counter(tokenizer)
        for batch in batches:
            tokens = pa.array(count(batch.column("piece").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], ["piece", "n", "tokens"])

    return stored(distinct_pre_tokens(documents).mapInArrow(run, "piece string, n long, tokens long"), "pre_tokens")


def common_pieces(pieces: DataFrame, most: int) -> dict[str, int]:
    """The token counts of the most frequent pre-tokens, at most ``most`` of them.

    Frequencies fall into a few hundred steps; the driver first learns how many
    pre-tokens each step has, and then fetches the steps that fit.
    """
    step = F.floor(F.log2("n") * 8)
    fitting, held = None, 0
    for row in sorted(pieces.groupBy(step.alias("step")).count().collect(), key=lambda row: -row["step"]):
        held += row["count"]
        if held > most:
            break
        fitting = row["step"]
    if fitting is None:
        return {}
    found = pieces.where(step >= fitting).select("piece", "tokens").toArrow()
    return dict(zip(found.column("piece").to_pylist(), found.column("tokens").to_pylist()))


def count_tokens(documents: DataFrame, tokenizer: str, common: int = COMMON) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``documents`` (doc_id, text), special tokens left out.

    ``tokenizer`` is a file that all executors can read. At most ``common``
    pre-tokens go to each task; the counts of the others come by a join. A NULL
    text counts as empty; repeated rows each get their count.
    """
    pieces = piece_table(documents, tokenizer)
    shared = documents.sparkSession.sparkContext.broadcast(common_pieces(pieces, common))
    id_type = documents.schema["doc_id"].dataType
    layout = pa.schema([("doc_id", to_arrow_type(id_type)), ("digest", pa.int32()), ("n_bytes", pa.int64()),
                        ("tokens", pa.int64()), ("piece", pa.string()), ("times", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with the tokens of its common pre-tokens, and one per other pre-token."""
        known = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                body = (text or "").encode()
                digest = xxhash.xxh32_intdigest(body) >> 1
                found = pre_tokens(text or "")
                counts = [known.get(piece) for piece in found]
                rows.append((doc_id, digest, len(body), sum(filter(None, counts)), None, None))
                rare = Counter(piece for piece, n in zip(found, counts) if n is None)
                rows += [(doc_id, digest, None, None, piece, times) for piece, times in rare.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows), layout)], schema=layout
            )

    counted = documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type.simpleString()}, digest int, n_bytes long, tokens long, piece string, times long"
    )
    parts = stored(counted, "token_parts")
    rare = (
        parts.where(F.col("piece").isNotNull())
        .join(pieces.select("piece", F.col("tokens").alias("each")), "piece")
        .select("doc_id", "digest", F.lit(None).cast("long").alias("n_bytes"), (F.col("times") * F.col("each")).alias("tokens"))
    )
    # Repeated rows meet in one group; each gets its share of the sum.
    return (
        parts.where(F.col("piece").isNull()).select(*rare.columns).union(rare)
        .groupBy("doc_id", "digest")
        .agg(F.max("n_bytes").alias("n_bytes"), F.sum("tokens").alias("total"), F.count("n_bytes").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("doc_id", "n_bytes", F.expr("total div copies").alias("n_tokens"))
    )
