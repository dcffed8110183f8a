"""Data-quality checks over text datasets: repeats, keys, references, formats.

Each check is a handful of aggregations; results are one row per table,
column or rule, so only counts leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import is_missing, normalize_nulls
from quayside.functions.parsing import timestamp_form


def exact_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, surplus copies, repeated groups and the largest copy count.

    Rows compare on raw text with NULL equal to NULL; grouping by all columns
    does exactly that, and partial aggregation folds copies before the shuffle.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("n")
    )
    return groups.agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
        F.max("n").alias("max_copies"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias(
            "surplus_rows"
        ),
        "repeated_groups",
        F.coalesce(F.col("max_copies"), F.lit(1)).cast("bigint").alias("max_copies"),
    )


def key_uniqueness(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """NULL keys, distinct keys, repeated keys and keys whose rows disagree.

    Rows are first folded to distinct (row, count) pairs, then grouped per key:
    a key is repeated with more than one row and conflicting with more than
    one distinct row.
    """
    data = normalize_nulls(df)
    key_null = F.lit(False)
    for k in key:
        key_null = key_null | F.col(k).isNull()
    rows = data.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(key_null).alias("null_keys")
    )
    distinct_rows = (
        data.where(~key_null)
        .groupBy(*[F.col(f"`{c}`") for c in data.columns])
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = distinct_rows.groupBy(*key).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants")
    )
    keys = per_key.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.count_if(F.col("variants") > 1).alias("conflicting_keys"),
    )
    r = rows.first()
    k = keys.first()
    spark = df.sparkSession
    return spark.createDataFrame(
        [(table_name, ",".join(key), r["rows"], r["null_keys"], k["distinct_keys"],
          k["repeated_keys"], k["conflicting_keys"])],
        "table_name string, key_columns string, rows bigint, null_keys bigint, "
        "distinct_keys bigint, repeated_keys bigint, conflicting_keys bigint",
    )


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            relation: str) -> DataFrame:
    """Child rows whose (non-NULL) value is absent from the parent column.

    The child side is folded to distinct values with their row counts before
    the anti-join, so a value repeated on millions of rows is shuffled once.
    """
    values = (
        normalize_nulls(child.select(child_col))
        .where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = (
        normalize_nulls(parent.select(parent_col))
        .where(F.col(parent_col).isNotNull())
        .select(F.col(parent_col).alias("v"))
        .distinct()
    )
    marked = values.join(parents.withColumn("found", F.lit(True)), "v", "left")
    lost = F.col("found").isNull()
    return marked.agg(
        F.sum("n").alias("child_rows"),
        F.sum(F.when(lost, F.col("n"))).alias("orphan_rows"),
        F.count_if(lost).alias("orphan_values"),
    ).select(
        F.lit(relation).alias("relation"),
        F.coalesce(F.col("child_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.col("orphan_values").cast("bigint").alias("orphan_values"),
    )


def classify_cells(df: DataFrame, table_name: str, columns: list[str], classify,
                   labels: list[str]) -> DataFrame:
    """Count each column's cells per class label; one pass, one row per column."""
    aggs = []
    for i, c in enumerate(columns):
        cls = classify(F.col(f"`{c}`"))
        for lab in labels:
            aggs.append(F.count_if(cls == F.lit(lab)).alias(f"{lab}_{i}"))
    summary = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"{lab}_{i}").alias(lab) for lab in labels],
            )
            for i, c in enumerate(columns)
        ]
    )
    return summary.select(F.lit(table_name).alias("table_name"), F.inline(entries))


def timestamp_validity(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    return classify_cells(
        df, table_name, columns, timestamp_form, ["missing", "standard", "alternative", "invalid"]
    )


PLAIN_MONEY = r"^-?[0-9]+(\.[0-9]+)?\z"
COMMA_MONEY = r"^-?[0-9]+(,[0-9]+)?\z"


def money_form(c: Column) -> Column:
    return (
        F.when(is_missing(c), F.lit("missing"))
        .when(c.rlike(PLAIN_MONEY), F.lit("plain"))
        .when(c.rlike(COMMA_MONEY), F.lit("comma"))
        .otherwise(F.lit("other"))
    )


def money_format(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Cells per money form, negatives, and the smallest and largest readable values."""
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        form = money_form(col)
        readable = form.isin("plain", "comma")
        value = F.when(readable, F.regexp_replace(col, ",", ".").try_cast("decimal(38,10)"))
        aggs += [
            F.count_if(form == "missing").alias(f"missing_{i}"),
            F.count_if(form == "plain").alias(f"plain_{i}"),
            F.count_if(form == "comma").alias(f"comma_{i}"),
            F.count_if(form == "other").alias(f"other_{i}"),
            F.count_if(value < 0).alias(f"negative_{i}"),
            F.min(value).alias(f"min_{i}"),
            F.max(value).alias(f"max_{i}"),
        ]
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"missing_{i}").alias("missing"),
                F.col(f"plain_{i}").alias("plain"),
                F.col(f"comma_{i}").alias("comma"),
                F.col(f"other_{i}").alias("other"),
                F.col(f"negative_{i}").alias("negative"),
                F.col(f"min_{i}").cast("decimal(14,2)").alias("min_value"),
                F.col(f"max_{i}").cast("decimal(14,2)").alias("max_value"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.lit(table_name).alias("table_name"), F.inline(entries))
