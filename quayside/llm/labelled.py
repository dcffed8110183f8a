"""Which labelled rows a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for evaluation, by a checksum of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def training_sample(labels: DataFrame, label: str, folds: int, fold: int, limit: int) -> DataFrame:
    """At most ``limit`` rows ``(doc_id, label)`` outside the held-out fold, picked by a hash of the id.

    Rows without id or label are left out; a document labelled more than once takes
    its highest label.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~is_held_out(F.col("doc_id"), folds, fold))
    return (
        usable.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
