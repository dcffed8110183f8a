"""Weighted rendezvous sharding: which shard a record belongs to follows from its key alone.

Every shard scores every key with a hash, and the best score wins. A new shard
can only win keys for itself, so growing from n to n + 1 shards moves about
1 / (n + 1) of the records, all of them into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from quayside.llm.numbering import number_within
from quayside.session import work_folder

SCORES = "__shard_scores"


def rendezvous_scores(key: Column, weights: list[float]) -> Column:
    """One (score, shard) struct per shard; the largest score owns the key.

    ``ln(u) / weight`` of a uniform hash ``u`` lets each shard win in proportion
    to its weight.
    """

    def score(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.log(uniform) / weight).alias("score"), shard.alias("shard"))

    return F.transform(F.array(*[F.lit(float(w)) for w in weights]), score)


def assign_shards(df: DataFrame, key: str, weights: list[float], next_weight: float = 1.0) -> DataFrame:
    """Add ``shard`` (0 to len(weights) - 1) and ``grown_shard``, the shard after adding one of ``next_weight``.

    Both depend on the key and the weights only. Rows without a key go by a hash
    of their other values, so that they spread over the shards too. Columns that
    are already named ``shard`` or ``grown_shard`` are replaced.
    """
    values = [F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, MapType)]
    identity = F.when(F.col(key).isNull(), F.xxhash64(*values)).otherwise(
        F.xxhash64(F.col(key).cast("string"))
    )
    return (
        df.withColumn(SCORES, rendezvous_scores(identity, [*weights, next_weight]))
        .withColumn("shard", F.array_max(F.slice(SCORES, 1, len(weights)))["shard"])
        .withColumn("grown_shard", F.array_max(SCORES)["shard"])
        .drop(SCORES)
    )


def write_shards(
    df: DataFrame, key: str, size: str, weights: list[float], next_weight: float = 1.0,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write ``df`` as one Parquet folder per shard and return the shards read back.

    Adds ``shard``, ``grown_shard`` and ``slot``, the record's place in its shard
    counted from 0 without gaps. ``size`` names a column with each record's bytes;
    a shard gets a file for about every ``file_bytes`` of them, so no task has to
    hold a shard. The shuffle that forms the files also numbers the slots. An
    empty table gives an empty result.
    """
    spark = df.sparkSession
    total = df.agg(F.sum(size)).first()[0] or 0
    files = max(1, round(total / file_bytes / len(weights)))
    placed = number_within(assign_shards(df, key, weights, next_weight), ["shard"], [key, size], files, "slot")
    path = work_folder(spark, "shards")
    placed.write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
