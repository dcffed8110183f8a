"""Reading the raw datasets as delivered (all-text Parquet tables in one folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.nulls import normalize_nulls


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw dataset exactly as delivered: every value its source text."""
    return read_table(spark, folder, name)


def read_normalized(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw dataset with missing-value tokens turned into NULL."""
    return normalize_nulls(read_raw(spark, folder, name))
