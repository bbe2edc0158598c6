"""Column expressions that decode raw text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilens.constants import DIGITS_PATTERN, MISSING_SENTINELS, NUMBER_PATTERN, ZERO_SENTINEL


def decode_value(text: Column) -> Column:
    """Raw value text to DOUBLE by whole-text, case-sensitive match.

    '-' is a true zero, the suppression sentinels are NULL, a plain decimal
    number is parsed, and everything else (junk, empty, NULL) is NULL.  The
    regex guard comes first because a bare cast accepts '1d', 'NaN' or 'inf'.
    """
    return (
        F.when(text == F.lit(ZERO_SENTINEL), F.lit(0.0))
        .when(text.isin(*MISSING_SENTINELS), F.lit(None).cast("double"))
        .when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_digits(text: Column) -> Column:
    """Text to BIGINT only when it is a non-empty run of ASCII digits, else NULL."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def is_plain_number(text: Column) -> Column:
    """True when the text is digits once its first '.' is removed (unsigned, non-empty)."""
    return F.regexp_replace(text, r"^([^.]*)\.", "$1").rlike(DIGITS_PATTERN)


def value_class(text: Column) -> Column:
    """Classify a raw value text: dash, suppressed, number, unparseable or missing."""
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(text == F.lit(ZERO_SENTINEL), F.lit("dash"))
        .when(text.isin(*MISSING_SENTINELS), F.lit("suppressed"))
        .when(text.rlike(NUMBER_PATTERN), F.lit("number"))
        .otherwise(F.lit("unparseable"))
    )


def clean_argument(text: Column) -> Column:
    """Lower-case a text parameter and strip surrounding white space, tabs included."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def strip_text(text: Column) -> Column:
    """Strip surrounding white space (spaces, tabs, newlines) without changing case."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
