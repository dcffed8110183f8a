"""Catalog tables as staging targets: recreate, append and all-or-nothing replace.

Row counts are taken while the data is written, through an ``Observation`` on
the write itself, so no second pass over the data is needed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import checkpointed

PREVIOUS_SUFFIX = "__previous"


def split_name(table: str) -> tuple[str | None, str]:
    if "." in table:
        db, name = table.split(".", 1)
        return db, name
    return None, table


def qualified(db: str | None, name: str) -> str:
    return f"`{db}`.`{name}`" if db else f"`{name}`"


def quote(table: str) -> str:
    return qualified(*split_name(table))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def recreate_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Drop the table if it exists, with its data, and create it empty."""
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    spark.catalog.createTable(table, source="parquet", schema=schema)


def restore_interrupted(spark: SparkSession, table: str) -> None:
    """Finish a swap that stopped between its two renames: put the old table back."""
    db, name = split_name(table)
    previous = qualified(db, name + PREVIOUS_SUFFIX)
    prev_name = f"{db}.{name}{PREVIOUS_SUFFIX}" if db else name + PREVIOUS_SUFFIX
    if not table_exists(spark, table) and table_exists(spark, prev_name):
        spark.sql(f"ALTER TABLE {previous} RENAME TO {quote(table)}")
    elif table_exists(spark, table) and table_exists(spark, prev_name):
        spark.sql(f"DROP TABLE {previous}")


def write_observed(
    df: DataFrame, write, extra: dict[str, Column] | None = None, columns=None
) -> dict:
    """Run ``write(observed_df)`` and return the metrics counted during it.

    ``rows`` is always present; ``extra`` adds named aggregate expressions that
    are evaluated on the same pass. ``columns`` projects the observed rows
    before writing, so helper columns feed the metrics but are not stored.
    """
    obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    for name, expr in (extra or {}).items():
        metrics.append(expr.alias(name))
    observed = df.observe(obs, *metrics)
    if columns is not None:
        observed = observed.select(*[F.col(f"`{c}`") for c in columns])
    write(observed)
    return dict(obs.get)


def append_rows(df: DataFrame, table: str, columns=None) -> int:
    """Append rows by column name to an existing table; returns rows written.

    One write job: if any task fails, the job aborts and nothing is added.
    """
    spark = df.sparkSession
    target_cols = [f.name for f in spark.table(table).schema.fields]
    given = list(columns or df.columns)
    if sorted(given) != sorted(target_cols):
        raise ValueError(f"columns {given} do not match {table}: {target_cols}")
    ordered = df.select(*[F.col(c) for c in target_cols])
    metrics = write_observed(ordered, lambda d: d.write.insertInto(table))
    return int(metrics["rows"])


def stage_side_table(
    df: DataFrame, table: str, extra=None, columns=None, partition_by=()
) -> tuple[str, dict]:
    """Write ``df`` to a new side table next to ``table``; returns its name and metrics."""
    db, name = split_name(table)
    side = f"{name}__load_{uuid.uuid4().hex[:12]}"
    side_full = f"{db}.{side}" if db else side

    def write(d: DataFrame) -> None:
        w = d.write.format("parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.saveAsTable(side_full)

    try:
        metrics = write_observed(df, write, extra, columns)
    except Exception:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {quote(side_full)}")
        raise
    return side_full, metrics


def publish(spark: SparkSession, side: str, table: str) -> None:
    """Swap a fully written side table in under ``table``'s name.

    The old table is renamed away first and dropped only after the new one is in
    place; if the second rename fails the old one is put back.
    """
    db, name = split_name(table)
    previous = f"{db}.{name}{PREVIOUS_SUFFIX}" if db else name + PREVIOUS_SUFFIX
    restore_interrupted(spark, table)
    had_old = table_exists(spark, table)
    if had_old:
        spark.sql(f"ALTER TABLE {quote(table)} RENAME TO {quote(previous)}")
    try:
        spark.sql(f"ALTER TABLE {quote(side)} RENAME TO {quote(table)}")
    except Exception:
        if had_old:
            spark.sql(f"ALTER TABLE {quote(previous)} RENAME TO {quote(table)}")
        raise
    if partition_columns(spark, table):
        # The catalog still has each partition where the side table was.
        spark.sql(f"ALTER TABLE {quote(table)} RECOVER PARTITIONS")
    if had_old:
        spark.sql(f"DROP TABLE IF EXISTS {quote(previous)}")


def discard(spark: SparkSession, side: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote(side)}")


def replace_rows(df: DataFrame, table: str, partition_by=()) -> int:
    """Replace a table's rows all or nothing; returns rows written.

    Readers see either the old table or the complete new one, never a part.
    """
    side, metrics = stage_side_table(df, table, partition_by=partition_by)
    publish(df.sparkSession, side, table)
    return int(metrics["rows"])


def replace_files(rows: DataFrame, files: DataFrame, table: str, first: dt.date | None, last: dt.date | None) -> None:
    """Put ``rows`` into ``table`` in place of what it holds of ``files`` (file_id, arrived_on).

    ``rows`` has the table's columns with ``file_id`` and the partition column
    ``arrived_on``. Files that are new to the table are appended. If some are loaded
    already, the days they arrived on are written anew, with the other files' rows.
    ``first`` and ``last`` are the first and last day in ``files``; no other days of the
    table are read, so a load costs the same however much came before.
    """
    spark = rows.sparkSession
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(table)} ({columns}) USING parquet"
        " OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (arrived_on)"
    )
    held = spark.table(table).select(*rows.columns).where(F.col("arrived_on").between(first, last))
    if held.join(files, ["arrived_on", "file_id"], "left_semi").isEmpty():
        rows.write.insertInto(table)
        return
    days = files.select("arrived_on").distinct()
    kept = held.join(days, "arrived_on", "left_semi").join(files, "file_id", "left_anti")
    renewed = checkpointed(kept.select(*rows.columns).union(rows))
    renewed.write.insertInto(table, overwrite=True)
    for row in days.join(renewed, "arrived_on", "left_anti").collect():
        spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION (arrived_on = DATE '{row['arrived_on']}')")
