"""Column expressions shared by every job.

All helpers return ``Column`` objects built from Spark built-ins, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types that carry product margin; everything else is below the margin line.
SOLD_TYPES = ("Order", "Refund")

# The six transaction types a settlement report is expected to carry.
KNOWN_TRANSACTION_TYPES = (
    "Order",
    "Refund",
    "Adjustment",
    "Advertising Cost",
    "FBA Storage Fee",
    "Subscription Fee",
)

# The seven settlement components that add up to the line total.
SETTLEMENT_COMPONENTS = (
    "product_sales",
    "shipping_credits",
    "promotional_rebates",
    "selling_fees",
    "fba_fees",
    "other_transaction_fees",
    "other",
)

SETTLEMENT_MONEY = SETTLEMENT_COMPONENTS + ("total",)

_TIME_SUFFIX = r"[ T]+\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string read as null."""
    t = F.trim(col_of(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def norm_key(c: str | Column) -> Column:
    """Identifier normal form: trimmed, upper case, empty is null."""
    return F.upper(blank_to_null(c))


def parse_feed_date(c: str | Column) -> Column:
    """Read a delivered date as ``yyyy-MM-dd`` or ``MM/dd/yyyy``.

    A trailing time of day is ignored; anything else, impossible calendar
    dates included, is null.
    """
    t = F.regexp_replace(F.trim(col_of(c)), _TIME_SUFFIX, "")
    return F.coalesce(
        F.try_to_date(t, "yyyy-MM-dd"),
        F.try_to_date(t, "MM/dd/yyyy"),
    )


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text to decimal: thousands separators dropped, bad text is null."""
    t = F.regexp_replace(F.trim(col_of(c)), ",", "")
    return t.try_cast(f"decimal({precision},{scale})")


def parse_int(c: str | Column) -> Column:
    return F.trim(col_of(c)).try_cast("int")


def first_token(c: str | Column, sep: str = "-") -> Column:
    """First separator-delimited token of an identifier (its brand prefix)."""
    return F.split_part(col_of(c), F.lit(sep), F.lit(1))


def sha256_hex(c: str | Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text."""
    return F.sha2(col_of(c), 256)


def grade(score: str | Column) -> Column:
    """Confidence grade of a 0-100 score: A >= 95, B >= 80, C >= 50, else F."""
    s = col_of(score)
    return (
        F.when(s >= 95, "A")
        .when(s >= 80, "B")
        .when(s >= 50, "C")
        .otherwise("F")
    )


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when the denominator is zero or null."""
    d = col_of(den)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        col_of(num).cast("double") / d.cast("double")
    )


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col_of(c).cast("double"), F.lit(0.0))


def month_of(d: str | Column) -> Column:
    return F.date_format(col_of(d), "yyyy-MM")
