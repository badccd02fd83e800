"""Column expressions shared by the operators.

All are compositions of Spark built-ins, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN read as NULL; Spark otherwise sorts NaN above every number."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def all_equal_null_safe(pairs: Iterable[tuple[Column, Column]]) -> Column:
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & a.eqNullSafe(b)
    return cond


def any_differs_null_safe(pairs: Iterable[tuple[Column, Column]]) -> Column:
    return ~all_equal_null_safe(pairs)


def sorted_groups(c: str | Column) -> Column:
    """Group list as a sorted array, NULL read as the empty list."""
    return F.sort_array(F.coalesce(col_of(c), F.array().cast("array<string>")))


def classify_asset(quote_type: str | Column) -> Column:
    """Vendor quote type to stored asset type.

    Lower-cased; ``equity`` becomes ``stock``; NULL or empty becomes
    ``unknown``; anything else passes through lower-cased.
    """
    q = F.lower(col_of(quote_type))
    return (F.when(q.isNull() | (q == ""), F.lit("unknown"))
            .when(q == "equity", F.lit("stock"))
            .otherwise(q))


def share_true(flag: Column) -> Column:
    """Share of true among non-NULL flags; NULL when none is set."""
    return F.avg(flag.cast("double"))


def ordered_desc_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in columns]


def ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a naive datetime (or its text).

    Built from text, so no session or process time zone can shift it.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
