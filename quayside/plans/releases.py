"""Releases of all staging tables together: readers see one delivery in every table.

Each staging table is a view on a table that holds the rows of several releases, one
partition each. Which release the views show is told by the last row of the table
``releases``. Publishing or withdrawing appends one row there, so all views change at
that moment, and a run that stops earlier changes nothing for readers. Rows of past
releases stay until someone drops their partitions.

One job at a time may publish. Sessions that have read the tables before see a new
release after ``REFRESH TABLE releases``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import staging
from quayside.schemas import MANIFEST, DatasetSpec
from quayside.session import unique_name
from quayside.sinks import tables
from quayside.sources.csv_files import SourceError

RELEASES, REPORTS = "releases", "release_reports"
RELEASES_SCHEMA = "entry long, delivery string, release string, replaced long"
REPORTS_SCHEMA = "delivery string, table_name string, status string, rows_loaded long, error string"


def create_release_tables(spark: SparkSession, database: str, specs: tuple[DatasetSpec, ...] = MANIFEST) -> None:
    """Create what is missing of the release log, the reports, and each staging table's rows and view."""
    for name, columns in ((RELEASES, RELEASES_SCHEMA), (REPORTS, REPORTS_SCHEMA)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet")
    for spec in specs:
        columns = ", ".join(f"`{c}`" for c in spec.columns)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.table}__rows` ({columns.replace(',', ' string,')} string, `release` string)"
            " USING parquet PARTITIONED BY (`release`)"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{database}`.`{spec.table}` AS SELECT {columns} FROM `{database}`.`{spec.table}__rows`"
            f" WHERE `release` = (SELECT max_by(`release`, entry) FROM `{database}`.`{RELEASES}`)"
        )


def shown_release(spark: SparkSession, database: str):
    """The row of ``releases`` that readers follow; None before the first release."""
    return spark.table(f"{database}.{RELEASES}").orderBy(F.desc("entry")).first()


def load_release_rows(spark: SparkSession, spec: DatasetSpec, path: str, database: str, release: str) -> staging.LoadOutcome:
    """Write one dataset's rows into its table as part of ``release``, which no reader sees yet."""
    try:
        staged = staging.staged_frame(spark, spec, path).withColumn("release", F.lit(release))
        metrics = tables.write_observed(
            staged, lambda rows: rows.write.insertInto(f"{database}.{spec.table}__rows"),
            {"long_records": F.count_if("__is_long")}, [*spec.columns, "release"],
        )
    except SourceError as e:
        return staging.LoadOutcome(spec.table, e.status, 0, str(e))
    except Exception as e:
        return staging.LoadOutcome(spec.table, staging.classify_write_error(e), 0, staging.error_text(e))
    if metrics["long_records"]:
        return staging.LoadOutcome(spec.table, "parse_error", 0, f"{metrics['long_records']} records longer than header")
    return staging.LoadOutcome(spec.table, "ok", int(metrics["rows"]))


def publish_release(
    spark: SparkSession, entries: list[tuple[DatasetSpec, str]], database: str, delivery: str, parallelism: int = 4
) -> DataFrame:
    """Load a delivery's ``(spec, path)`` entries and show it in all staging tables, if every dataset loads.

    Returns one report row per dataset, which is kept in ``release_reports`` too. If a
    dataset fails, readers keep the release they have.
    """
    create_release_tables(spark, database, tuple(spec for spec, _ in entries))
    release = unique_name("release")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        outcomes = list(pool.map(lambda entry: load_release_rows(spark, *entry, database, release), entries))
    report = spark.createDataFrame([(delivery, *o.as_row()) for o in outcomes], REPORTS_SCHEMA).coalesce(1)
    report.write.insertInto(f"{database}.{REPORTS}")
    if all(o.status == "ok" for o in outcomes):
        shown = shown_release(spark, database)
        _show(spark, database, shown, delivery, release, shown.entry if shown else None)
    else:
        for spec, _ in entries:
            spark.sql(f"ALTER TABLE `{database}`.`{spec.table}__rows` DROP IF EXISTS PARTITION (`release` = '{release}')")
    return report


def withdraw_release(spark: SparkSession, database: str) -> None:
    """Show the release again that the current one replaced; fails if there is none."""
    shown = shown_release(spark, database)
    if shown is None or shown.replaced is None:
        raise ValueError(f"{database} has no earlier release to go back to")
    earlier = spark.table(f"{database}.{RELEASES}").where(F.col("entry") == shown.replaced).first()
    _show(spark, database, shown, earlier.delivery, earlier.release, earlier.replaced)


def _show(spark: SparkSession, database: str, last, delivery: str, release: str, replaced: int | None) -> None:
    """Append the one row that turns all views to ``release``."""
    entry = last.entry + 1 if last else 1
    row = spark.createDataFrame([(entry, delivery, release, replaced)], RELEASES_SCHEMA)
    row.coalesce(1).write.insertInto(f"{database}.{RELEASES}")


def visible_rows(spark: SparkSession, database: str, specs: tuple[DatasetSpec, ...] = MANIFEST) -> DataFrame:
    """``table_name``, ``delivery`` and ``rows_visible`` of every staging table as readers find it now."""
    shown = shown_release(spark, database)
    counts = [
        spark.table(f"{database}.{spec.table}").agg(F.count(F.lit(1)).alias("rows_visible")).select(
            F.lit(spec.table).alias("table_name"), F.lit(shown.delivery if shown else None).cast("string").alias("delivery"), "rows_visible"
        )
        for spec in specs
    ]
    found = counts[0]
    for more in counts[1:]:
        found = found.union(more)
    return found
