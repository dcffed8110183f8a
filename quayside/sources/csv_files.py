"""Reading CSV file sets by header name, with record-width checking.

Options honour RFC 4180 quoting: a doubled quote escapes a quote, quoted fields
may hold commas and (with ``multiline``) line breaks, spaces around fields are
kept, blank lines are skipped and a UTF-8 byte-order mark is dropped.

Every file's header is validated by the reader against the first file's, so a
file set whose files list columns in different orders fails instead of silently
binding values to the wrong columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# A quoted field: only a quote that opens the field starts one; inside, quotes are doubled.
QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"'

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_options() -> dict:
    """Writer options that round-trip with the reader (quotes doubled, spaces kept)."""
    return dict(CSV_OPTIONS)


class SourceError(Exception):
    """A dataset that cannot be loaded; ``status`` names the reason for the report."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


def read_header(spark: SparkSession, path: str, multiline: bool = True) -> list[str]:
    """Column names of the first file's header line, byte-order mark dropped.

    Raises ``SourceError('missing_source')`` when nothing exists at ``path`` and
    ``SourceError('parse_error')`` when there is no header at all.
    """
    try:
        names = (
            spark.read.options(**CSV_OPTIONS)
            .option("multiLine", str(multiline).lower())
            .csv(path)
            .columns
        )
    except Exception as e:
        text = str(e)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
            raise SourceError("missing_source", f"no file at {path}") from e
        raise SourceError("parse_error", text.splitlines()[0] if text else repr(e)) from e
    if not names:
        raise SourceError("parse_error", f"no header in {path}")
    return list(names)


def field_count(raw_record: Column) -> Column:
    """Number of fields in a raw CSV record, ignoring commas inside quotes."""
    return F.size(F.split(F.regexp_replace(raw_record, QUOTED_FIELD, "$1"), ",", -1))


@dataclass
class CsvRead:
    """A header-bound read: data columns by header name plus an ``is_long`` flag."""

    frame: DataFrame
    header: list[str]

    @property
    def is_long(self) -> Column:
        return F.col("__is_long")


def read_csv(spark: SparkSession, path: str, header: list[str], multiline: bool = True) -> CsvRead:
    """Read all files at ``path`` with the given header as all-text columns.

    Records with more fields than the header get ``__is_long`` true; short
    records are padded with NULL. Off-width records are the only ones whose raw
    text is kept, so well-formed data pays nothing for the check.
    """
    schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in header]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", str(multiline).lower())
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
    )
    width = len(header)
    flagged = F.col(CORRUPT).isNotNull() & (field_count(F.col(CORRUPT)) > F.lit(width))
    df = df.select(
        *[F.col(f"`{c}`") for c in header], F.coalesce(flagged, F.lit(False)).alias("__is_long")
    )
    return CsvRead(df, header)
