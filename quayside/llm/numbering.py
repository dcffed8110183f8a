"""Gapless numbers within groups, without bringing a whole group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    df: DataFrame, group: list[str], order: list[str], blocks: int, name: str
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group`` (columns that hold no NULL).

    Rows of a group are dealt over ``blocks`` blocks by a hash of ``order``. Each
    block numbers its own rows and starts where the blocks before it end, so a
    group that holds a third of all rows still spreads over ``blocks`` tasks.
    Rows that agree on all of ``order`` are numbered in any order.
    """
    block, before, own = f"{name}__block", f"{name}__before", f"{name}__own"
    dealt = df.withColumn(block, F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*group, block)
        .agg(F.count(F.lit(1)).alias(own))
        .withColumn(before, F.coalesce(F.sum(own).over(earlier), F.lit(0)))
        .drop(own)
    )
    within = Window.partitionBy(*group, block).orderBy(*order)
    return (
        dealt.withColumn(own, F.row_number().over(within) - 1)
        .join(starts, [*group, block])
        .withColumn(name, (F.col(before) + F.col(own)).cast("long"))
        .drop(block, before, own)
    )
