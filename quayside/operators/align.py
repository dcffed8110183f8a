"""Binding source columns to target columns by exact name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import null_if_token

BOM = "\ufeff"


@dataclass(frozen=True)
class HeaderBinding:
    """How a header maps onto a target: compared exactly and case-sensitively."""

    missing: list[str]
    unknown: list[str]
    repeated: list[str]

    @property
    def ok(self) -> bool:
        return not self.unknown and not self.repeated


def bind_header(header: list[str], target: list[str]) -> HeaderBinding:
    """Compare header names with target columns; column order does not matter.

    ``missing`` keeps target order (those columns load as NULL); ``unknown`` keeps
    header order and includes a target name written in another case; ``repeated``
    lists each name that occurs more than once, in order of first occurrence.
    """
    names = [h[1:] if i == 0 and h.startswith(BOM) else h for i, h in enumerate(header)]
    target_set = set(target)
    seen, repeated = set(), []
    for n in names:
        if n in seen and n not in repeated:
            repeated.append(n)
        seen.add(n)
    return HeaderBinding(
        missing=[t for t in target if t not in seen],
        unknown=[n for n in dict.fromkeys(names) if n not in target_set],
        repeated=repeated,
    )


def align_by_name(
    df: DataFrame, target: list[str], normalize: bool = True, keep=()
) -> DataFrame:
    """Select the target columns in target order; absent ones become NULL text.

    With ``normalize``, null tokens become NULL and a CR LF pair inside a value
    becomes LF, as staging tables store text. ``keep`` names helper columns
    passed through unchanged after the target columns.
    """
    present = set(df.columns)
    cols = []
    for t in target:
        if t in present:
            c = F.col(f"`{t}`").cast("string")
            if normalize:
                c = null_if_token(F.replace(c, F.lit("\r\n"), F.lit("\n")))
            cols.append(c.alias(t))
        else:
            cols.append(F.lit(None).cast("string").alias(t))
    return df.select(*cols, *[F.col(k) for k in keep])
