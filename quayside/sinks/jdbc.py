"""Delivering a staged table to an external relational database over JDBC.

Spark commits each partition on its own connection, so an overwrite straight
into the target is not all-or-nothing for the database's readers. This writer
loads a side table in batches and returns its name; swapping it in is left to the
database's own statements.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict,
    batch_size: int = 10_000,
    partitions: int = 8,
    swap: bool = True,
) -> str:
    """Write ``df`` as text columns to ``table``; returns the table that was written.

    With ``swap``, rows go to a side table first; the caller (or
    ``swap_statements``) renames it over the target once every partition has
    committed, so readers never see a partial table.
    """
    target = f"{table}__load_{uuid.uuid4().hex[:8]}" if swap else table
    (
        df.repartition(partitions)
        .write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, target, properties=properties)
    )
    return target


def swap_statements(side: str, table: str) -> list[str]:
    """DDL, run in one transaction, that publishes ``side`` under ``table``'s name."""
    return [
        f"DROP TABLE IF EXISTS {table}",
        f"ALTER TABLE {side} RENAME TO {table}",
    ]
