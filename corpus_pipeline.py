"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept. ``run`` writes what
a stage returns and reads it back for the next, so a lost executor costs at most the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.storage import stored, table


#: Ids that are sent to every task (about 100 MB) rather than shuffling the documents to them.
MOST_SENT_IDS = 1 << 22


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``; documents without an id stay.

    Up to ``MOST_SENT_IDS`` ids go to the documents; more are joined by a shuffle.
    """
    ids = stored(rejected.select("doc_id").distinct(), "rejected_ids")
    small = ids.count() <= MOST_SENT_IDS
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return without(docs, queries.scored_quality(docs, table(spark, sf_dir, "labels")).where("predicted = 0"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier marks."""
    return without(docs, queries.scored_toxicity(docs, table(spark, sf_dir, "labels")).where("predicted = 1"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of it."""
    groups = stored(queries.grouped_near_duplicates(docs), "near_duplicates")
    kept = without(docs, groups.where("doc_id != component_id"))
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null"), "repeated_ids")
    if repeated.isEmpty():
        return kept
    return without(kept, repeated).unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return without(docs, queries.found_leaks(docs, table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents left into training sequences: each piece's place and token ids."""
    return queries.packed_tokens(docs, with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
