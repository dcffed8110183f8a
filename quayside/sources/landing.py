"""Landed CSV files held as bytes: one row per file (file_id, target_table,
file_path, arrived_at, body).

Files differ in header order, encoding marks and line ends, so each body is
parsed on its own by the standard library's CSV reader, a small per-file helper.
Checks need one row per file, so only counts leave the parser; loading parses the
accepted files and yields their records as ordinary rows.
"""

from __future__ import annotations

import csv
import io
import sys
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.schemas import MANIFEST

csv.field_size_limit(min(sys.maxsize, 2**31 - 1))

# The parsing helpers below run inside Python workers; shipping this module with
# each task keeps executors free of any install step for it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("record_no", T.LongType(), False),
        T.StructField("fields", T.ArrayType(T.StringType(), True), False),
    ]
)

FILE_COLUMNS = ["file_id", "target_table", "file_path", "arrived_at"]

BOM = "\ufeff"


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/landing_files.parquet")


def decode_body(body: bytes | None) -> str:
    """UTF-8 text of a body; invalid bytes become U+FFFD and a leading BOM is dropped."""
    text = (body or b"").decode("utf-8", errors="replace")
    return text[1:] if text.startswith(BOM) else text


def iter_records(text: str):
    """Non-blank CSV records of ``text``: quoted fields may hold commas, doubled
    quotes and line breaks (CR LF inside quotes becomes LF); empty fields are None.
    """
    for row in csv.reader(io.StringIO(text, newline=""), strict=False):
        if not row:
            continue
        yield [None if f == "" else f.replace("\r\n", "\n") for f in row]


def _records_batches(batches, chunk: int = 50_000):
    csv.field_size_limit(min(sys.maxsize, 2**31 - 1))
    for pdf in batches:
        for file_id, body in zip(pdf["file_id"], pdf["body"]):
            out_no, out_fields = [], []
            records = iter_records(decode_body(body))
            next(records, None)  # the header line
            for i, rec in enumerate(records, start=1):
                out_no.append(i)
                out_fields.append(rec)
                if len(out_no) >= chunk:
                    yield pd.DataFrame(
                        {"file_id": file_id, "record_no": out_no, "fields": out_fields}
                    )
                    out_no, out_fields = [], []
            if out_no:
                yield pd.DataFrame({"file_id": file_id, "record_no": out_no, "fields": out_fields})


def parse_records(landing: DataFrame) -> DataFrame:
    """One row per data record: (file_id, record_no from 1, fields as written).

    Zero-byte and header-only files give no rows; a record keeps exactly the
    fields it has.
    """
    return landing.select("file_id", "body").mapInPandas(_records_batches, RECORD_SCHEMA)


def describe_files(landing: DataFrame) -> DataFrame:
    """One row per file: what it is, its header names (NULL if none) and how many records it has.

    ``short_records`` and ``long_records`` have fewer or more fields than the
    header. Only these numbers leave the parser, never the records.
    """

    def run(batches):
        csv.field_size_limit(min(sys.maxsize, 2**31 - 1))
        for batch in batches:
            found = []
            for body in batch.column("body").to_pylist():
                parsed = iter_records(decode_body(body))
                header = next(parsed, None)
                width, counts = len(header or []), [0, 0, 0]
                for record in parsed:
                    counts[0] += 1
                    counts[1] += len(record) < width
                    counts[2] += len(record) > width
                found.append((not body, header, *counts))
            columns = list(zip(*found)) or [[]] * 5
            types = [pa.bool_(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in FILE_COLUMNS] + [pa.array(c, t) for c, t in zip(columns, types)],
                FILE_COLUMNS + ["empty_body", "header", "records", "short_records", "long_records"],
            )

    files = landing.select(*FILE_COLUMNS, "body")
    known = ", ".join(f"{c} {files.schema[c].dataType.simpleString()}" for c in FILE_COLUMNS)
    return files.mapInArrow(
        run, f"{known}, empty_body boolean, header array<string>, records long, short_records long, long_records long"
    )


def parse_bound_records(landing: DataFrame) -> DataFrame:
    """(target_table, arrived_at, file_id, record_no, fields) with fields in the order of the target's columns.

    Fields bind by header name; columns that the header or a short record lacks are NULL.
    """
    columns_of = {s.table: list(s.columns) for s in MANIFEST}
    given = ["target_table", "arrived_at", "file_id"]

    def run(batches, chunk: int = 50_000):
        csv.field_size_limit(min(sys.maxsize, 2**31 - 1))
        for batch in batches:
            for row in range(len(batch)):
                parsed = iter_records(decode_body(batch.column("body")[row].as_py()))
                header = next(parsed, None) or []
                target = columns_of.get(batch.column("target_table")[row].as_py(), [])
                places = [header.index(c) if c in header else len(header) for c in target]
                first = 1
                while records := list(islice(parsed, chunk)):
                    fields = [[r[p] if p < len(r) else None for p in places] for r in records]
                    same = pa.array([row] * len(records), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(c).take(same) for c in given]
                        + [pa.array(range(first, first + len(records)), pa.int64()), pa.array(fields, pa.list_(pa.string()))],
                        [*given, "record_no", "fields"],
                    )
                    first += len(records)

    files = landing.select(*given, "body")
    known = ", ".join(f"{c} {files.schema[c].dataType.simpleString()}" for c in given)
    return files.mapInArrow(run, f"{known}, record_no long, fields array<string>")


def target_columns() -> Column:
    """Map from staging table name to its declared columns, in order."""
    pairs = []
    for s in MANIFEST:
        pairs += [F.lit(s.table), F.array(*[F.lit(c) for c in s.columns])]
    return F.create_map(*pairs)


def header_line(body: Column) -> Column:
    """The first line of a body as text, without byte-order mark or line end."""
    text = F.make_valid_utf8(body.cast("string"))
    first = F.substring_index(text, "\n", 1)
    return F.regexp_replace(F.regexp_replace(first, "^\\x{FEFF}", ""), "\r$", "")
