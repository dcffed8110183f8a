"""Structured Streaming over a landing folder of landed-file rows.

Both jobs read landed-file rows (file_id, target_table, file_path, arrived_at,
body) as a stream in arrival order, keep their progress in a checkpoint, and
write through ``foreachBatch`` in a way that makes a replayed micro-batch
rewrite exactly what it wrote before, so a restart at any point neither loses
nor repeats a record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quayside.plans.landing import file_checks, load_files
from quayside.session import checkpointed

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("target_table", T.StringType(), False),
        T.StructField("file_path", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("body", T.BinaryType(), False),
    ]
)


def landing_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Landed-file rows from Parquet files appearing under ``source``, oldest file first."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    """Overwrite this batch's own partition, so a replay replaces rather than adds."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def first_deliveries(landed: DataFrame) -> DataFrame:
    """Each path's first file by (arrived_at, file_id), once over the whole life of the stream.

    Which paths were taken is keyed state of the stream: a micro-batch looks up its own
    paths only, however many came before.
    """
    def first(key: tuple, files: Iterator[pd.DataFrame], taken: GroupState) -> Iterator[pd.DataFrame]:
        if taken.exists:
            return
        best = None
        for part in files:
            rows = part if best is None else pd.concat([best, part])
            # Most paths come once, and sorting costs more than everything else done for one file.
            best = rows if len(rows) == 1 else rows.sort_values(["arrived_at", "file_id"]).head(1)
        taken.update((int(best["file_id"].iloc[0]),))
        yield best

    return landed.groupBy("file_path").applyInPandasWithState(
        first, LANDING_SCHEMA, "file_id long", "append", GroupStateTimeout.NoTimeout
    )


def ingest_landing_stream(
    spark: SparkSession, source: str, database: str, output: str, checkpoint: str, files_per_batch: int = 1
):
    """Load accepted, first-delivered files of the stream into the staging tables of ``database``.

    ``quarantine`` under ``output`` receives the rejected files with their reason, partitioned by
    micro-batch. A file whose path arrived before, loaded or not, is skipped. A replayed
    batch replaces its own files' records. Runs until the source is drained and
    returns the finished query.
    """
    def process(fresh: DataFrame, batch_id: int) -> None:
        fresh = checkpointed(fresh)
        checks = checkpointed(file_checks(fresh))
        load_files(fresh.sparkSession, fresh, checks, database)
        _write_batch_partition(
            checks.where(F.col("status") != "ok").select(
                "file_id", "file_path", "target_table", "reason"
            ),
            batch_id,
            f"{output}/quarantine",
        )

    query = (
        first_deliveries(landing_stream(spark, source, files_per_batch))
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def monitor_arrivals(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1):
    """Count files, bytes and empty files per target table and clock hour of arrival, as they land.

    Every micro-batch writes the counts of its own files to its own partition of
    ``output``, however late they come; ``arrival_counts`` sums them. There is no
    state to keep and no watermark to miss.
    """
    size = F.octet_length("body")

    def count(batch: DataFrame, batch_id: int) -> None:
        # A window over a time without zone is the same clock hour in every session time zone.
        counts = batch.groupBy("target_table", F.window("arrived_at", "1 hour").alias("hour")).agg(
            F.count(F.lit(1)).alias("files"), F.sum(size).cast("bigint").alias("bytes"), F.count_if(size == 0).alias("empty_files")
        )
        _write_batch_partition(
            counts.select("target_table", F.col("hour.start").alias("window_start"), "files", "bytes", "empty_files"), batch_id, output
        )

    query = (
        landing_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def arrival_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts per target table and hour that ``monitor_arrivals`` has written so far."""
    return spark.read.parquet(output).groupBy("target_table", "window_start").agg(
        *[F.sum(c).alias(c) for c in ("files", "bytes", "empty_files")]
    )
