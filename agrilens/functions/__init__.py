"""Reusable Column expressions: raw-value decoding and series aggregates."""

from agrilens.functions.cleaning import (
    clean_argument,
    decode_value,
    is_plain_number,
    parse_digits,
    strip_text,
    value_class,
)
from agrilens.functions.series import cagr, pearson, relative_slope, trend_slope, volatility

__all__ = [
    "cagr",
    "clean_argument",
    "decode_value",
    "is_plain_number",
    "parse_digits",
    "pearson",
    "relative_slope",
    "strip_text",
    "trend_slope",
    "value_class",
    "volatility",
]
