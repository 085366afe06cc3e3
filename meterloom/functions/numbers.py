"""Numeric helpers for parsing, handling non-finite values, rounding and exact summation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName, as_column

# Decimal places for stored floating-point values and for derived report metrics.
STORED_DIGITS = 10
REPORT_DIGITS = 6

_DECIMAL_NUMBER = r"\A[+-]?(?=\.?\d)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def round_finite(value: ColumnOrName, digits: int = STORED_DIGITS) -> Column:
    return F.round(finite_or_null(value), digits)


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum decimals before casting to double, so the result is independent of row order."""
    return F.sum(amount).cast("double")


def text_to_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent; null for any other text."""
    return F.when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def text_to_bigint(text: Column) -> Column:
    """Parse an integer-valued decimal such as ``3.0`` or ``3e2``; null for any other text.

    The check uses the digits directly, since a double would lose precision on long IDs.
    """
    integer, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_NUMBER, i) for i in (1, 2, 3)
    )
    digit_count = F.length(F.rtrim(F.concat(integer, fraction), F.lit("0")))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("smallint"))
    return (
        F.when(text.rlike(r"\A-?\d{1,18}\z"), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_NUMBER), None)
        .when(digit_count == 0, 0)
        .when(
            digit_count <= F.length(integer) + shift,
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )
