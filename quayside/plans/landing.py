"""Checking and loading a landing folder of CSV files, each a function of (spark, folder).

All files are checked in one distributed pass without a shuffle: the parser
returns each file's header and counts its records by width, and each header is
bound to its target table's columns with higher-order array functions. The per-file verdict then
decides what loads; nothing is looped over on the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.nulls import null_if_token
from quayside.operators.ranking import global_running_total
from quayside.operators.typed import ORDER_TIMES
from quayside.schemas import SPECS_BY_TABLE
from quayside.session import checkpointed, work_database, work_folder
from quayside.sinks import tables
from quayside.sources.landing import (
    FILE_COLUMNS,
    describe_files,
    header_line,
    parse_bound_records,
    parse_records,
    read_landing,
    target_columns,
)


def _missing(header: Column, target: Column) -> Column:
    return F.filter(target, lambda t: ~F.exists(header, lambda h: h.eqNullSafe(t)))


def _unknown(header: Column, target: Column) -> Column:
    return F.filter(F.array_distinct(header), lambda h: ~F.coalesce(F.array_contains(target, h), F.lit(False)))


def _repeated(header: Column) -> Column:
    return F.filter(
        F.array_distinct(header), lambda h: F.size(F.filter(header, lambda x: x.eqNullSafe(h))) > 1
    )


def file_checks(landing: DataFrame) -> DataFrame:
    """One row per landed file with its header binding, record widths and verdict.

    status: parse_error for a zero-byte file, schema_mismatch for unknown or
    repeated header names, parse_error when a record is longer than the
    header, else ok. reason names the same cases for quarantine.
    """
    nothing = F.array().cast("array<string>")
    target = F.coalesce(target_columns()[F.col("target_table")], nothing)
    header = F.coalesce("header", nothing)

    def unless_empty(names: Column) -> Column:
        return F.when(F.col("empty_body"), nothing).otherwise(names)

    j = describe_files(landing).select(
        *FILE_COLUMNS, "empty_body", "header", F.size(header).alias("header_width"),
        "records", "short_records", "long_records",
        unless_empty(_missing(header, target)).alias("missing_columns"),
        unless_empty(_unknown(header, target)).alias("unknown_columns"),
        unless_empty(_repeated(header)).alias("repeated_columns"),
    )
    mismatch = (F.size("unknown_columns") > 0) | (F.size("repeated_columns") > 0)
    no_header = F.col("empty_body") | F.col("header").isNull()
    status = (
        F.when(no_header, F.lit("parse_error"))
        .when(mismatch, F.lit("schema_mismatch"))
        .when(F.col("long_records") > 0, F.lit("parse_error"))
        .otherwise(F.lit("ok"))
    )
    reason = (
        F.when(no_header, F.lit("empty_file"))
        .when(mismatch, F.lit("schema_mismatch"))
        .when(F.col("long_records") > 0, F.lit("long_records"))
    )
    return j.withColumn("status", status).withColumn("reason", reason)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record of every landed file, fields as written."""
    return parse_records(read_landing(spark, folder))


def csv_width_check(spark: SparkSession, folder: str) -> DataFrame:
    """Short and long records per file against its header width, and whether it may load."""
    c = file_checks(read_landing(spark, folder))
    accepted = ~F.col("empty_body") & F.col("header").isNotNull() & (F.col("long_records") == 0)
    return c.select(
        "file_id", "header_width", "records", "short_records", "long_records",
        accepted.alias("accepted"),
    )


def header_alignment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's header bound to its target's columns by exact name."""
    c = file_checks(read_landing(spark, folder))
    status = (
        F.when(F.col("empty_body"), F.lit("parse_error"))
        .when(
            (F.size("unknown_columns") > 0) | (F.size("repeated_columns") > 0),
            F.lit("schema_mismatch"),
        )
        .otherwise(F.lit("ok"))
    )
    return c.select(
        "file_id", "target_table", status.alias("status"),
        "missing_columns", "unknown_columns", "repeated_columns",
    )


def header_variants_report(spark: SparkSession, folder: str) -> DataFrame:
    """Header layouts per target table, how many files use each and when they arrived."""
    landing = read_landing(spark, folder).where(F.octet_length("body") > 0)
    h = landing.select("target_table", "arrived_at", header_line(F.col("body")).alias("header"))
    per = h.groupBy("target_table", "header").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
    )
    matches = F.coalesce(
        F.split(F.col("header"), ",", -1) == target_columns()[F.col("target_table")], F.lit(False)
    )
    return per.withColumn("matches_target", matches)


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Files that must not load, with the first reason that applies."""
    c = file_checks(read_landing(spark, folder)).where(F.col("status") != "ok")
    return c.select(
        "file_id", "file_path", "target_table", "reason",
        F.when(F.col("reason") == "long_records", F.col("long_records"))
        .otherwise(F.lit(0)).cast("bigint").alias("bad_records"),
    )


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files repeating an earlier delivery of the same path and bytes.

    Bodies are compared by SHA-256 and length, so no body is shuffled. The
    position within a group comes from a global rank over (path, digest,
    arrival, id) minus the rank of the group's first member, so a group holding
    a large share of the files is never sorted in one task.
    """
    landing = read_landing(spark, folder).select(
        "file_id",
        "file_path",
        "arrived_at",
        F.sha2("body", 256).alias("digest"),
        F.octet_length("body").alias("size"),
        F.lit(1).cast("bigint").alias("one"),
    )
    keys = ["file_path", "digest", "size"]
    ranked = global_running_total(
        landing, [F.col(k).asc() for k in keys] + [F.col("arrived_at").asc(), F.col("file_id").asc()],
        "one",
    )
    first = ranked.groupBy(*keys).agg(
        F.min(F.struct("rank", "file_id")).alias("first")
    ).select(*keys, F.col("first.rank").alias("first_rank"), F.col("first.file_id").alias("first_file_id"))
    return (
        ranked.join(first, keys)
        .where(F.col("rank") > F.col("first_rank"))
        .select(
            "file_id", "first_file_id", "file_path",
            (F.col("rank") - F.col("first_rank")).cast("bigint").alias("copies_before"),
        )
    )


def first_deliveries(landing: DataFrame) -> DataFrame:
    """file_id and whether it is the first arrival of its path (arrived_at, then file_id)."""
    first = landing.groupBy("file_path").agg(
        F.min(F.struct("arrived_at", "file_id")).getField("file_id").alias("first_id")
    )
    return landing.select("file_id", "file_path").join(first, "file_path").select(
        "file_id", (F.col("file_id") == F.col("first_id")).alias("first_delivery")
    )


def bound_records(landing: DataFrame, checks: DataFrame) -> DataFrame:
    """Records of ok files as (target_table, arrived_at, file_id, record_no, values).

    ``values`` maps every target column to the field under the same header
    name, null tokens as NULL; absent columns and fields are NULL.
    """
    accepted = landing.join(checks.where("status = 'ok'").select("file_id"), "file_id", "left_semi")
    values = F.map_from_arrays(target_columns()[F.col("target_table")], F.transform("fields", null_if_token))
    return parse_bound_records(accepted).select(
        "target_table", "arrived_at", "file_id", "record_no", values.alias("values")
    )


def load_files(spark: SparkSession, landing: DataFrame, checks: DataFrame, db: str) -> None:
    """Load the files that ``checks`` (stored, one row per file) calls ok into their staging tables in ``db``.

    A staging table has its target's columns and each record's ``file_id`` and
    ``record_no``, partitioned by day of arrival. Loading a file again replaces its
    own records only. Bodies are parsed once for all tables.
    """
    path = work_folder(spark, "landed_records")
    records = bound_records(landing, checks).withColumn("arrived_on", F.to_date("arrived_at"))
    records.write.partitionBy("target_table").parquet(path)
    records = spark.read.schema(records.schema).parquet(path)
    files = checks.where("status = 'ok'").select("target_table", "file_id", F.to_date("arrived_at").alias("arrived_on"))
    fed = files.groupBy("target_table").agg(F.min("arrived_on"), F.max("arrived_on")).collect()

    def load(span: tuple) -> None:
        name, first, last = span
        rows = records.where(F.col("target_table") == name).select(
            *[F.col("values")[c].alias(c) for c in SPECS_BY_TABLE[name].columns], "file_id", "record_no", "arrived_on"
        )
        tables.replace_files(rows, files.where(F.col("target_table") == name), f"{db}.{name}", first, last)

    with ThreadPoolExecutor(len(SPECS_BY_TABLE)) as pool:
        list(pool.map(inheritable_thread_target(spark)(load), fed))


def loaded_records(spark: SparkSession, db: str) -> DataFrame:
    """All records of the staging tables in ``db``: (target_table, file_id, record_no, values)."""
    found = spark.createDataFrame([], "target_table string, file_id long, record_no long, values map<string,string>")
    for name, spec in SPECS_BY_TABLE.items():
        if tables.table_exists(spark, f"{db}.{name}"):
            values = F.create_map(*[part for c in spec.columns for part in (F.lit(c), F.col(c))])
            found = found.union(spark.table(f"{db}.{name}").select(F.lit(name), "file_id", "record_no", values))
    return found


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file as its own manifest entry: status and rows loaded.

    Each passing file refreshes its own records in its target's staging table,
    and a failed file writes nothing. The report is written as a table too.
    """
    landing = read_landing(spark, folder)
    checks = checkpointed(file_checks(landing))
    db = work_database(spark, "landing_load")
    load_files(spark, landing, checks, db)
    report = checks.select(
        "file_id", "target_table", "status",
        F.when(F.col("status") == "ok", F.col("records")).otherwise(F.lit(0)).cast("bigint").alias(
            "rows_loaded"
        ),
    )
    tables.replace_rows(report, f"{db}.load_report")
    return spark.table(f"`{db}`.`load_report`")


def landing_batch_load(spark: SparkSession, landing: DataFrame, db: str) -> DataFrame:
    """Append every accepted, first-delivered file of ``landing`` to its staging table.

    Returns per target table the files loaded, rejected and skipped and the
    rows appended. Rejected files go to a quarantine table with the reason.
    """
    checks = file_checks(landing).join(first_deliveries(landing), "file_id")
    take = checkpointed(checks.withColumn(
        "status", F.when(~F.col("first_delivery"), F.lit("skipped")).otherwise(F.col("status"))
    ))
    load_files(spark, landing, take, db)
    quarantine = take.where(~F.col("status").isin("ok", "skipped")).select(
        "file_id", "file_path", "target_table", "reason"
    )
    quarantine.write.mode("append").format("parquet").saveAsTable(f"`{db}`.`quarantine`")
    return take.groupBy("target_table").agg(
        F.count_if(F.col("status") == "ok").alias("files_loaded"),
        F.count_if(~F.col("status").isin("ok", "skipped")).alias("files_rejected"),
        F.count_if(F.col("status") == "skipped").alias("files_skipped"),
        F.sum(F.when(F.col("status") == "ok", F.col("records")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("rows_loaded"),
    )


def landing_folder_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole landing folder in one batch; one summary row per target table."""
    db = work_database(spark, "landing_batch")
    summary = landing_batch_load(spark, read_landing(spark, folder), db)
    tables.replace_rows(summary, f"{db}.batch_summary")
    return spark.table(f"`{db}`.`batch_summary`")


ORDER_COLUMNS = ("order_id", "customer_id", "order_status") + ORDER_TIMES


def latest_orders(records: DataFrame) -> DataFrame:
    """One row per order_id: the record with the latest (arrived_at, file_id, record_no)."""
    fields = [F.col(c).alias(c) for c in ("arrived_at", "file_id", "record_no") + ORDER_COLUMNS]
    best = (
        records.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct(*fields)).alias("w"))
    )
    return best.select(*[F.col(f"w.{c}").alias(c) for c in ("arrived_at", "file_id", "record_no") + ORDER_COLUMNS])


def merge_orders(spark: SparkSession, updates: DataFrame, table: str) -> int:
    """Merge order records into ``table`` keyed by order_id; the latest delivery wins.

    Existing rows compete with the updates on the same ordering, so applying
    files one at a time in arrival order equals applying them at once.
    """
    cols = ["arrived_at", "file_id", "record_no", *ORDER_COLUMNS]
    incoming = latest_orders(updates).select(*cols)
    if tables.table_exists(spark, table):
        incoming = latest_orders(spark.table(table).select(*cols).unionByName(incoming))
    return tables.replace_rows(incoming.select(*cols), table)


def order_records(landing: DataFrame) -> DataFrame:
    """Records of ok orders files, bound by header name, with their file's arrival."""
    orders = landing.where(F.col("target_table") == "stg_orders")
    checks = checkpointed(file_checks(orders))
    values = bound_records(orders, checks)
    return values.select(
        "arrived_at", "file_id", "record_no", *[F.col("values")[c].alias(c) for c in ORDER_COLUMNS]
    )


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current orders table after merging all landed orders files."""
    db = work_database(spark, "orders_current")
    table = f"{db}.orders_current"
    merge_orders(spark, order_records(read_landing(spark, folder)), table)
    return spark.table(f"`{db}`.`orders_current`").select(*ORDER_COLUMNS, "file_id")
