"""Column expressions that read the staging text as typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; text that does not fit a rule becomes NULL instead of failing.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` ends the text; ``$`` would also match before a final line break.
TIMESTAMP_STANDARD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_ALTERNATIVE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DIGITS_PATTERN = r"^[0-9]+$"


def parse_timestamp(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` or the same with ``T``, as a zone-less local time.

    Any other shape, and impossible calendar values, give NULL.
    """
    shaped = c.rlike(TIMESTAMP_STANDARD) | c.rlike(TIMESTAMP_ALTERNATIVE)
    return F.when(shaped, F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def timestamp_form(c: Column) -> Column:
    """Classify a time cell as standard, alternative, invalid or missing.

    Cells are not trimmed; a well-shaped cell naming an impossible second is invalid.
    """
    from quayside.functions.nulls import is_missing

    valid = F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz").isNotNull()
    return (
        F.when(is_missing(c), F.lit("missing"))
        .when(c.rlike(TIMESTAMP_STANDARD) & valid, F.lit("standard"))
        .when(c.rlike(TIMESTAMP_ALTERNATIVE) & valid, F.lit("alternative"))
        .otherwise(F.lit("invalid"))
    )


def parse_money(c: Column, precision: int = 12) -> Column:
    """Decimal text with at most two places; a comma may stand for the point."""
    t = F.regexp_replace(F.trim(c), ",", ".")
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(f"decimal({precision},2)"))


def parse_digits(c: Column, type_name: str = "int") -> Column:
    """A whole number written as plain digits after trimming, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast(type_name))


def parse_whole_number(c: Column, type_name: str = "int") -> Column:
    """Digits optionally followed by a point and only zeros (``123.0`` is 123)."""
    t = F.trim(c)
    return F.when(
        t.rlike(r"^[0-9]+(\.0+)?$"),
        F.regexp_extract(t, r"^([0-9]+)", 1).try_cast(type_name),
    )


def parse_decimal_number(c: Column) -> Column:
    """Signed decimal text (digits with an optional point and fraction) as a double."""
    t = F.trim(c)
    return F.when(
        t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double")
    )


def zip5(c: Column) -> Column:
    """Canonical five-digit zip prefix: one to five digits after trimming, zero padded."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]{1,5}\z"), F.lpad(t, 5, "0"))


def _accent_table() -> tuple[str, str]:
    # Map each precomposed letter of any script to its base letter: the character left
    # after Unicode NFD decomposition with the combining marks removed.
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        base = "".join(
            x for x in unicodedata.normalize("NFD", ch) if not unicodedata.combining(x)
        )
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()


def strip_accents(c: Column) -> Column:
    """Remove accents from composed letters and drop decomposed combining marks."""
    return F.regexp_replace(F.translate(c, _ACCENTED, _UNACCENTED), r"\p{M}", "")


def city_key(c: Column) -> Column:
    """City text folded for matching: no accents, lower case, single inner spaces."""
    folded = F.lower(strip_accents(c))
    trimmed = F.regexp_replace(folded, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"\s+", " ")


def state_key(c: Column) -> Column:
    """State code trimmed and upper-cased."""
    return F.upper(F.trim(c))


def status_key(c: Column) -> Column:
    """Order or payment category trimmed and lower-cased."""
    return F.lower(F.trim(c))


def score_value(c: Column) -> Column:
    """A review score 1 to 5 from its trimmed text, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[1-5]$"), t.cast("int"))
