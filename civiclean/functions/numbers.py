"""Numeric parsing of messy text, and exact decimal arithmetic.

Spark's casts also accept tabs and exponents, and construct an exception for every value they reject.
Validating with a regex before casting keeps parsing strict and avoids that overhead on malformed values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from civiclean.functions.columns import ColumnOrName, as_column

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"


def remove_chars(text: ColumnOrName, symbols: str) -> Column:
    """Remove all occurrences of each character in ``symbols``."""
    text = as_column(text)
    for symbol in symbols:
        text = F.replace(text, F.lit(symbol))
    return text


def fit(value: Column, target: DecimalType) -> Column:
    """Cast to the target decimal type, rounding half away from zero. Returns null on overflow."""
    return value.try_cast(target.simpleString())


def to_int(text: ColumnOrName) -> Column:
    """Parse a signed 32-bit integer, or return null if invalid. ``12.0`` and ``1,234`` are rejected."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def to_decimal(text: ColumnOrName, target: DecimalType) -> Column:
    """Parse digits with an optional sign and decimal point, rounding to the target type. Returns null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), fit(text, target))


def parse_grouped_int(text: ColumnOrName) -> Column:
    """Parse an integer, ignoring commas in any position."""
    return to_int(remove_chars(text, ","))


def parse_currency(text: ColumnOrName, symbols: str = "£") -> Column:
    """Parse a monetary amount, ignoring currency symbols and commas in any position."""
    return to_decimal(remove_chars(text, symbols + ","), MONEY)


def rounded_ratio(
    numerator: Column, denominator: Column, target: DecimalType
) -> Column:
    """Return the exact quotient rounded half away from zero, or null on division by zero or overflow.

    Decimal division normally keeps enough digits to be rounded again safely, but not when wide operands, such as
    two monetary amounts, hit Spark's maximum precision of 38. To avoid double rounding, the quotient is first
    truncated exactly to one digit beyond the target scale.
    """
    scale = target.scale + 1
    scaled = numerator * Decimal(10**scale)
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return fit(truncated * Decimal(1).scaleb(-scale), target)


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio as a double, or null if ``denominator`` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def absolute_difference(reported: ColumnOrName, derived: ColumnOrName) -> Column:
    return F.abs(as_column(reported) - as_column(derived))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Cast to double and clamp to ``[low, high]``, preserving nulls."""
    number = as_column(value).cast("double")
    return (
        F.when(number < low, float(low))
        .when(number > high, float(high))
        .otherwise(number)
    )


def to_minor_units(value: ColumnOrName, source_type: DecimalType) -> Column:
    """Convert a decimal of up to 18 digits to integer minor units, such as pence."""
    return (as_column(value) * 10**source_type.scale).cast("long")


def from_minor_units(units: ColumnOrName, target: DecimalType) -> Column:
    return fit(as_column(units) * Decimal(1).scaleb(-target.scale), target)
