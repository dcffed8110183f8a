"""Tables that a job writes once and reads back, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.session import work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Unlike a cached table, the files survive the loss of any executor.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
