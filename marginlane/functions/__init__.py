"""Column-expression helpers (parsing, normalisation, grades, ratios)."""

from marginlane.functions.columns import (
    KNOWN_TRANSACTION_TYPES,
    SETTLEMENT_COMPONENTS,
    SETTLEMENT_MONEY,
    SOLD_TYPES,
    blank_to_null,
    first_token,
    grade,
    month_of,
    norm_key,
    parse_decimal,
    parse_feed_date,
    parse_int,
    ratio,
    sha256_hex,
    zero_if_null,
)

__all__ = [
    "KNOWN_TRANSACTION_TYPES",
    "SETTLEMENT_COMPONENTS",
    "SETTLEMENT_MONEY",
    "SOLD_TYPES",
    "blank_to_null",
    "first_token",
    "grade",
    "month_of",
    "norm_key",
    "parse_decimal",
    "parse_feed_date",
    "parse_int",
    "ratio",
    "sha256_hex",
    "zero_if_null",
]
