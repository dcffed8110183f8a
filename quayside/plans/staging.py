"""Manifest-driven staging loads: read, check, normalize and refresh each dataset.

One dataset is one Spark job that scans its CSV files in parallel, counts rows
and over-long records while writing a side table, and then swaps that table in
under the staging name. A dataset that fails at any step leaves its previous
table untouched and gets a report row with the reason; later datasets still load.

Statuses: ``ok``, ``missing_source``, ``parse_error``, ``schema_mismatch`` and
``write_error``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.align import align_by_name, bind_header
from quayside.operators.profile import inferred_type_map, to_text
from quayside.schemas import MANIFEST, DatasetSpec
from quayside.sinks import tables
from quayside.sources.csv_files import SourceError, read_csv, read_header

VERBATIM, INFERRED = "verbatim", "inferred"

# Under this name an inferred table's columns carry their type in the catalog.
TYPE_KEY = "inferred_type"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows_loaded", T.LongType(), False),
        T.StructField("error", T.StringType(), True),
    ]
)


@dataclass
class LoadOutcome:
    table_name: str
    status: str
    rows_loaded: int = 0
    error: str | None = None

    def as_row(self) -> tuple:
        return (self.table_name, self.status, int(self.rows_loaded), self.error)


def error_text(e: Exception) -> str:
    return str(e).strip() or type(e).__name__


def classify_write_error(e: Exception) -> str:
    text = str(e)
    if "CSV header does not conform" in text:
        return "schema_mismatch"
    if "MALFORMED_RECORD" in text or "Malformed" in text:
        return "parse_error"
    return "write_error"


def parsed_frame(spark: SparkSession, spec: DatasetSpec, path: str) -> DataFrame:
    """The CSV at ``path`` under the dataset's columns, plus the long-record flag column."""
    header = read_header(spark, path, spec.multiline)
    binding = bind_header(header, list(spec.columns))
    if not binding.ok:
        raise SourceError(
            "schema_mismatch",
            f"unknown columns {binding.unknown}, repeated columns {binding.repeated}",
        )
    src = read_csv(spark, path, header, spec.multiline)
    return align_by_name(src.frame, list(spec.columns), keep=["__is_long"])


def staged_frame(spark: SparkSession, spec: DatasetSpec, source: str | DataFrame, mode: str = VERBATIM):
    """The dataset as it will be stored, plus the long-record flag column.

    ``source`` is the path of its CSV or its verbatim staging table. Raises
    ``SourceError`` for a missing file, a file without header, or a header with
    unknown or repeated names.
    """
    if isinstance(source, DataFrame):
        staged = source.select(*spec.columns, F.lit(False).alias("__is_long"))
    else:
        staged = parsed_frame(spark, spec, source)
    if mode == INFERRED:
        types = inferred_type_map(staged.drop("__is_long"), normalized=True)
        staged = to_text(staged, types | {"__is_long": "boolean_flag"}, normalized=True)
        for column, found in types.items():
            staged = staged.withMetadata(column, {TYPE_KEY: found})
    return staged


def refresh(
    spark: SparkSession,
    spec: DatasetSpec,
    source: str | DataFrame,
    table: str,
    mode: str = VERBATIM,
    append: bool = False,
    before_write=None,
) -> LoadOutcome:
    """Fully refresh (or with ``append``, add to) ``table`` from ``source``, a CSV path or a verbatim staging table.

    Rows are counted and over-long records detected on the same pass that
    writes them; a dataset with any over-long record is rejected whole and the
    previous table is kept. Rerunning with the same files gives the same table.
    ``before_write`` may transform the staged rows just before they are written
    (an extension point for custom checks).
    """
    tables.restore_interrupted(spark, table)
    try:
        staged = staged_frame(spark, spec, source, mode)
    except SourceError as e:
        return LoadOutcome(spec.table, e.status, 0, str(e))
    except Exception as e:
        return LoadOutcome(spec.table, "parse_error", 0, error_text(e))

    if before_write is not None:
        staged = before_write(staged)
    long_count = F.count_if(F.col("__is_long"))
    data_cols = list(spec.columns)
    try:
        side, metrics = tables.stage_side_table(
            staged, table, {"long_records": long_count}, data_cols
        )
    except Exception as e:
        return LoadOutcome(spec.table, classify_write_error(e), 0, error_text(e))

    if metrics["long_records"]:
        tables.discard(spark, side)
        return LoadOutcome(
            spec.table, "parse_error", 0, f"{metrics['long_records']} records longer than header"
        )
    try:
        if append and tables.table_exists(spark, table):
            tables.append_rows(spark.table(side), table)
            tables.discard(spark, side)
        else:
            tables.publish(spark, side, table)
    except Exception as e:
        tables.discard(spark, side)
        return LoadOutcome(spec.table, "write_error", 0, error_text(e))
    return LoadOutcome(spec.table, "ok", int(metrics["rows"]))


def load_manifest(
    spark: SparkSession,
    entries: list[tuple[DatasetSpec, str | DataFrame]],
    database: str,
    mode: str = VERBATIM,
    report_table: str | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Refresh every (spec, source) entry in order into ``database``; return the report.

    Each entry is independent: a failure is recorded and the next entry runs.
    The report (table_name, status, rows_loaded, error) is also written as a
    table when ``report_table`` is given.
    """
    def run(entry):
        spec, source = entry
        try:
            return refresh(spark, spec, source, f"{database}.{spec.table}", mode)
        except Exception as e:
            return LoadOutcome(spec.table, "write_error", 0, error_text(e))

    # Entries are independent, so their jobs run side by side; the report keeps
    # manifest order.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(entries)))) as pool:
        outcomes = list(pool.map(run, entries))
    report = spark.createDataFrame([o.as_row() for o in outcomes], REPORT_SCHEMA)
    if report_table:
        tables.replace_rows(report, f"{database}.{report_table}")
        return spark.table(f"{database}.{report_table}")
    return report


def manifest_entries(landing_dir: str, specs=MANIFEST) -> list[tuple[DatasetSpec, str]]:
    """Pair each spec with its file (or file set) under ``landing_dir``."""
    return [(s, f"{landing_dir.rstrip('/')}/{s.csv_file}") for s in specs]


def staged_entries(
    spark: SparkSession, entries: list[tuple[DatasetSpec, str]], report: DataFrame, database: str
) -> list[tuple[DatasetSpec, str | DataFrame]]:
    """``entries`` with staging tables for paths, where the verbatim load behind ``report`` went well.

    An inferred load of the same files then renders the tables in ``database`` and
    parses no CSV again.
    """
    loaded = {row["table_name"] for row in report.where("status = 'ok'").select("table_name").collect()}
    return [(s, spark.table(f"{database}.{s.table}") if s.table in loaded else path) for s, path in entries]


def stage_dataset(
    spark: SparkSession, spec: DatasetSpec, path: str, database: str, mode: str = VERBATIM
) -> DataFrame:
    """Refresh one staging table and return it as read back; raise if the load failed."""
    outcome = refresh(spark, spec, path, f"{database}.{spec.table}", mode)
    if outcome.status != "ok":
        raise RuntimeError(f"{spec.table}: {outcome.status}: {outcome.error}")
    return spark.table(f"{database}.{spec.table}")


def reconcile(name: str, expected: DataFrame, staged: DataFrame) -> DataFrame:
    """Compare two tables as multisets of rows (NULL equal to NULL).

    Rows of both sides are counted together in one grouping on all columns, so
    each distinct row is shuffled once per side and task, and never joined.
    """
    cols = expected.columns
    one, none = F.lit(1), F.lit(0)
    both = expected.select(*cols, one.alias("__e"), none.alias("__s")).unionByName(
        staged.select(*cols, none.alias("__e"), one.alias("__s"))
    )
    counts = both.groupBy(*cols).agg(F.sum("__e").alias("__e"), F.sum("__s").alias("__s"))
    ne, ns = F.col("__e"), F.col("__s")
    return counts.agg(
        F.sum(ne).alias("source_rows"),
        F.sum(ns).alias("staged_rows"),
        F.sum(F.greatest(ne - ns, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(ns - ne, F.lit(0))).alias("extra_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("source_rows", "staged_rows", "missing_rows", "extra_rows")],
    )


def expected_staged(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """What a staging load must hold for ``raw``: tokens as NULL, CR LF inside values as LF."""
    return align_by_name(raw, list(spec.columns))


def stored_types(spark: SparkSession, table: str) -> dict[str, str]:
    """The types that an inferred load kept with ``table``'s columns; empty without such a table."""
    if not tables.table_exists(spark, table):
        return {}
    return {f.name: f.metadata[TYPE_KEY] for f in spark.table(table).schema if TYPE_KEY in f.metadata}


def inferred_differences(
    spark: SparkSession, staged: DataFrame, spec: DatasetSpec, types: dict[str, str] | None = None
) -> DataFrame:
    """Per column and verbatim value, the inferred-mode text where it differs.

    Rendering is a function of the value and its column's type, so the
    distinct values of each column (with their counts) are rendered once.
    ``types`` are the columns' types, if an inferred load of the rows has found them.
    """
    from quayside.operators.profile import render_as

    types = types or inferred_type_map(staged, normalized=True)
    parts = []
    for c in spec.columns:
        counts = staged.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("verbatim_value")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        rendered = render_as(F.col("verbatim_value"), types[c])
        parts.append(
            counts.select(
                F.lit(spec.table).alias("table_name"),
                F.lit(c).alias("column_name"),
                "verbatim_value",
                rendered.alias("inferred_value"),
                "occurrences",
            ).where(~F.col("verbatim_value").eqNullSafe(F.col("inferred_value")))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
