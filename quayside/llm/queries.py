"""One query per operator over the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    decontaminate, hard_negatives, minhash, nearest, packing, prefix_tree, quality, sharding, simhash, token_counts, toxicity, url_filter, warc,
)
from quayside.llm.labelled import is_held_out
from quayside.llm.storage import stored, table
from quayside.session import work_folder

SHARDS = 40
LEAST_SCORE = 0.3
QUALITY_FOLD = {"folds": 5, "fold": 0}
TOXICITY_FOLD = {"folds": 4, "fold": 2}
SEQUENCE_TOKENS = 2048
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's url by the allow and block rules and by the pages it is an alias of."""
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, decision string")
    return url_filter.judge_pages(table(spark, folder, "pages"), rules)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into equal-weight shards by document id and list what each shard holds."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, folder, "documents").select(
        "doc_id", "text", (F.octet_length(text) + 16).cast("long").alias("size")
    )
    shards = sharding.write_shards(documents, "doc_id", "size", [1.0] * SHARDS)
    return shards.select(
        "doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        F.col("shard").cast("int"), "slot", F.col("grown_shard").cast("int"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC records, read the archives back and report each capture's payload."""
    path = work_folder(spark, "warc")
    warc.write_captures(table(spark, folder, "pages"), path)
    # Lengths and digests are taken from the payloads as they are read; the payloads can stay in the archives.
    records = stored(warc.read_records(spark, path).drop("payload"), "archive_records")
    captures = warc.assemble_captures(records).select(
        F.get("metadata", F.lit(0))["fields"]["page-id"].cast("long").alias("page_id"),
        "capture_id", "response.payload_bytes", "response.payload_digest", "response.record_type",
        F.coalesce("response.refers_to", "capture_id").alias("kept_by"),
    )
    kept = captures.where(F.col("record_type") == "response").select(
        F.col("capture_id").alias("kept_by"), F.col("page_id").alias("keeper")
    )
    return captures.join(kept, "kept_by", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", F.col("keeper")).alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document its SimHash fingerprint and the near-duplicate group it belongs to."""
    found = grouped_near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def grouped_near_duplicates(documents: DataFrame) -> DataFrame:
    return simhash.near_duplicates(documents, shingle=3, radius=2)


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those longer than the context of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as possible."""
    return packed_tokens(table(spark, folder, "documents"))


def packed_tokens(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """The place of every document's pieces in the packed sequences, with a checksum of their token ids.

    ``with_ids`` adds the ``token_ids`` themselves, from which ``packing.assembled_sequences`` makes training sequences.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenized_pieces(documents, tokenizer, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("token_ids"))
    return packing.pack_pieces(pieces if with_ids else pieces.drop("token_ids"), SEQUENCE_TOKENS)


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality and mark the good ones."""
    return scored_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def scored_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    return _decided(quality.quality_scores(documents, labels, **QUALITY_FOLD), **QUALITY_FOLD)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity and mark the toxic ones."""
    return scored_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def scored_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    return _decided(toxicity.toxicity_scores(documents, labels, **TOXICITY_FOLD), **TOXICITY_FOLD)


def _decided(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"),
    )


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark passages that documents contain, with up to one edit in 20 characters."""
    return found_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def found_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    return decontaminate.contaminated(documents, benchmark)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest embeddings of every twentieth one."""
    return nearest.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document the group of documents that share at least 80% of their word pairs with one of it."""
    return minhash.near_duplicates(table(spark, folder, "documents"), shingle=2, percent=80)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding and its five nearest of the same label, the hardest embeddings of other labels.

    Components are scaled to whole numbers, so that scores are exact. Every seventh row first gets the next label,
    as a share of wrong labels that mining has to live with.
    """
    embeddings = table(spark, folder, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform(F.col("embedding").cast("array<double>"), whole_number).alias("embedding"),
    )
    return hard_negatives.hard_negatives(embeddings, F.col("vec_id") % 50 == 0)


def whole_number(component: Column) -> Column:
    """256 times the component, rounded down; what isn't finite stays so."""
    finite = F.abs(component) < float("inf")
    return F.when(finite, F.floor(component * 256).cast("double")).otherwise(component)


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of shared beginnings, once up to eight first turns of each conversation come from the first of its group of five."""
    conv_id = F.col("conv_id")
    return prefix_tree.prefix_tree(
        table(spark, folder, "conversations"), source=conv_id - conv_id % 5, head=F.crc32(conv_id.cast("string")) % 9, longest_head=8
    )
