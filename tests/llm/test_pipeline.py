"""The corpus pipeline from documents to packed pieces."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import packing
from quayside.llm.storage import stored, table


def test_each_stage_keeps_whole_documents_and_the_last_packs_them(spark, sf001):
    docs = table(spark, sf001, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001), name)
        assert docs.columns == columns and 0 < docs.count() < left, name
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == left
    sequences = packing.assembled_sequences(packed).select("length", F.octet_length("token_ids").alias("bytes"))
    assert sequences.where("length > 2048 or bytes != 4 * length").isEmpty()


def test_odd_and_missing_documents_pass_all_stages(spark, sf001, scratch):
    """Texts made up for the test: empty, missing, repeated and one very long text, and rows without an id."""
    for name in ("labels", "benchmark"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    given = table(spark, sf001, "documents")
    some = given.where("doc_id < 400")
    odd = [(-1, None), (-2, ""), (-3, "word " * 50_000), (-4, "same text twice"), (-4, "same text twice"), (None, "no id"), (None, None)]
    rows = spark.createDataFrame(odd, "doc_id long, text string")
    for docs in (some.unionByName(rows, allowMissingColumns=True), given.limit(0)):
        docs.write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
        packed = corpus_pipeline.run(spark, scratch)
        assert packed.isEmpty() == docs.isEmpty()
        assert packed.groupBy("doc_id", "piece").count().where("count > 1 and doc_id is not null").isEmpty()


def test_documents_without_an_id_are_not_rejected(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "doc_id long, text string")
    rejected = spark.createDataFrame([(1,), (1,), (None,)], "doc_id long")
    assert sorted(r.text for r in corpus_pipeline.without(docs, rejected).collect()) == ["b", "c"]
