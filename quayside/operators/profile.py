"""Whole-table profiles of text datasets: inferred types, schema summary, previews.

Each profile is one aggregation pass per table (per column a handful of
aggregates evaluated together), then an unpivot to one row per column. Only
the per-column verdicts, never the data, come back to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import NULL_TOKENS, normalize_nulls

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# As many decimal places as a double can need.
PLAIN_DOUBLE = "0.0" + "#" * 339
BOOLEAN_WORDS = ("True", "TRUE", "true", "False", "FALSE", "false")

TYPE_INTEGER, TYPE_FLOAT, TYPE_BOOLEAN, TYPE_STRING = "integer", "float", "boolean", "string"


def _is_int64(c: Column) -> Column:
    return c.rlike(INTEGER) & c.try_cast("bigint").isNotNull()


def _type_aggregates(c: Column, i: int) -> list[Column]:
    return [
        F.count(c).alias(f"nn{i}"),
        F.bool_and(_is_int64(c)).alias(f"int{i}"),
        F.bool_and(_is_int64(c) | c.rlike(DECIMAL)).alias(f"num{i}"),
        F.bool_and(c.isin(list(BOOLEAN_WORDS))).alias(f"bool{i}"),
    ]


def _type_verdict(i: int) -> Column:
    nn, has_null = F.col(f"nn{i}"), F.col("rows") > F.col(f"nn{i}")
    return (
        F.when(nn == 0, F.lit(TYPE_FLOAT))
        .when(F.col(f"int{i}") & ~has_null, F.lit(TYPE_INTEGER))
        .when(F.col(f"num{i}"), F.lit(TYPE_FLOAT))
        .when(F.col(f"bool{i}"), F.lit(TYPE_BOOLEAN))
        .otherwise(F.lit(TYPE_STRING))
    )


def column_profile(df: DataFrame, table_name: str, normalized: bool = False) -> DataFrame:
    """One row per column: position, name, non-NULL count and inferred type.

    The type is decided over all non-NULL cells after null normalization:
    integer when every cell is a 64-bit integer and none is NULL; float when
    every cell is a number, or integers with a NULL, or all cells are NULL;
    boolean when every cell is a true/false word; otherwise string. Dates stay
    string. Also carries the table's row count.
    """
    data = df if normalized else normalize_nulls(df)
    cols = data.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += _type_aggregates(F.col(f"`{c}`"), i)
    summary = data.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"nn{i}").alias("non_null"),
                _type_verdict(i).alias("inferred_type"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return summary.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").alias("row_count"),
        F.inline(entries),
    )


def infer_types(df: DataFrame, table_name: str, normalized: bool = False) -> DataFrame:
    return column_profile(df, table_name, normalized).select(
        "table_name", "column_name", F.col("position").cast("int"), "non_null", "inferred_type"
    )


def inferred_type_map(df: DataFrame, normalized: bool = False) -> dict[str, str]:
    """Column name to inferred type; one aggregation job, one small row to the driver."""
    rows = column_profile(df, "t", normalized).select("column_name", "inferred_type").collect()
    return {r.column_name: r.inferred_type for r in rows}


def canonical_double_text(d: Column) -> Column:
    """A double as plain decimal text with the shortest round-tripping digits.

    Never uses an exponent and always keeps one digit after the point
    (40 -> 40.0, 58.90 -> 58.9, 1e7 -> 10000000.0). It is kept short: Java never
    compiles a long method, and a load renders all number columns of a table in one.
    """
    text = d.cast("string")
    plain = F.call_function("format_number", d, F.lit(PLAIN_DOUBLE))
    return F.when(d == 0, "0.0").when(text.contains("E"), plain).otherwise(text)


def render_as(c: Column, type_name: str) -> Column:
    """Parse text as ``type_name`` and write it back as canonical text."""
    if type_name == TYPE_INTEGER:
        return c.try_cast("bigint").cast("string")
    if type_name == TYPE_FLOAT:
        return canonical_double_text(c.try_cast("double"))
    if type_name == TYPE_BOOLEAN:
        return F.lower(c)
    return c


def to_text(df: DataFrame, types: dict[str, str], normalized: bool = False) -> DataFrame:
    """Render every column by its inferred type; NULL stays NULL, rows are kept."""
    data = df if normalized else normalize_nulls(df)
    return data.select(
        *[render_as(F.col(f"`{c}`"), types.get(c, TYPE_STRING)).alias(c) for c in data.columns]
    )


def schema_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and, per column, position, name, non-NULL (non-token) count and type."""
    return column_profile(df, table_name).select(
        "table_name",
        "row_count",
        F.col("position").cast("int"),
        "column_name",
        "non_null",
        F.col("inferred_type").alias("dtype"),
    )


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows in a repeatable order.

    Rows sort by ``order_by`` (default: all columns left to right) ascending in
    code point order with NULL last. Spark plans this as a per-partition top-n
    followed by a merge, so only ``n`` rows per partition move.
    """
    keys = list(order_by or df.columns)
    rest = [c for c in df.columns if c not in keys]
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in keys + rest]).limit(n)


def approx_column_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Exact non-NULL count and HyperLogLog++ distinct estimate per column.

    Cells are unpivoted to (column, value) and sketched per column group, so
    each aggregation row carries one sketch; sketches merge map-side and the
    relative standard deviation of the estimate is ``rsd``.
    """
    data = normalize_nulls(df)
    pairs = ", ".join(f"'{c}', `{c}`" for c in data.columns)
    cells = data.selectExpr(f"stack({len(data.columns)}, {pairs}) as (column_name, v)")
    return cells.groupBy("column_name").agg(
        F.count("v").alias("non_null"), F.approx_count_distinct("v", rsd).alias("approx_distinct")
    ).select(F.lit(table_name).alias("table_name"), "column_name", "non_null", "approx_distinct")


def null_token_census(df: DataFrame, table_name: str) -> DataFrame:
    """Per column and spelling of a missing value, how many cells use it.

    A spelling is SQL NULL for a true NULL, or the exact text of a token cell.
    Cells are unpivoted with ``stack`` and counted per column with one
    conditional count per spelling, so the shuffle carries one small partial
    row per column and task.
    """
    spellings = [None] + list(NULL_TOKENS)
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    cells = df.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, v)")
    v = F.col("v")
    aggs = [F.count(F.lit(1)).alias("table_rows")]
    for i, s in enumerate(spellings):
        hit = v.isNull() if s is None else (v == F.lit(s))
        aggs.append(F.count_if(F.coalesce(hit, F.lit(False))).alias(f"s{i}"))
    per_column = cells.groupBy("column_name").agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(s).cast("string").alias("spelling"), F.col(f"s{i}").alias("cells"))
            for i, s in enumerate(spellings)
        ]
    )
    return (
        per_column.select("column_name", "table_rows", F.inline(entries))
        .where(F.col("cells") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "spelling",
            "cells",
            (F.col("cells") / F.col("table_rows")).alias("share"),
        )
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
