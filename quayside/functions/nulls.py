"""Missing-value tokens and their normalization to NULL.

A cell is missing when its whole text is one of the tokens below, compared
case-sensitively. Text that merely contains a token, or a token with spaces
around it, is data and stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The missing-value spellings a pandas CSV reader treats as NaN by default,
# including the empty string.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def is_null_token(c: Column) -> Column:
    """True when the cell is one of the tokens; NULL for a NULL cell."""
    return c.isin(list(NULL_TOKENS))


def null_if_token(c: Column) -> Column:
    """The cell, or NULL when its whole text is a missing-value token."""
    return F.when(~is_null_token(c), c)


def is_missing(c: Column) -> Column:
    """True for a NULL cell or a token cell."""
    return c.isNull() | is_null_token(c)


def normalize_nulls(df: DataFrame, columns=None) -> DataFrame:
    """Turn token cells into NULL in the given (default: all string) columns.

    Rows, order and every other cell are unchanged; applying it twice equals
    applying it once.
    """
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    }
    return df.select(
        *[null_if_token(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )
