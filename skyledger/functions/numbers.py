"""Numeric cleaning: string parsing, NaN and infinity handling, and conversion of seconds to hours."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, rint, signum, when

SECONDS_PER_HOUR = 3600

_DECIMAL_PATTERN = r"(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DECIMAL_TEXT_PATTERN = rf"\A *[+-]?{_DECIMAL_PATTERN} *\z"
_READING_TEXT_PATTERN = rf"\A *[+-]?(?:{_DECIMAL_PATTERN}|Infinity|inf) *\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def not_missing_sql(*columns: str) -> str:
    """Return a SQL predicate that none of the numeric ``columns`` is null or NaN. The null check is pushed down."""
    return " AND ".join(f"{name} IS NOT NULL AND NOT isnan({name})" for name in columns)


def all_finite(*columns: str) -> Column:
    """Check whether all numeric ``columns`` are finite; null if any is null and the rest are finite."""
    return reduce(operator.and_, (F.abs(name) < math.inf for name in columns))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``, preserving nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def midpoint_temperature() -> Column:
    """Return the mean of the daily maximum and minimum temperatures; null if either is null."""
    return (col("temperature_max_c") + col("temperature_min_c")) / 2


def finite_from_text(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces; null on invalid input or overflow."""
    return finite_or_null(
        when(text.rlike(_DECIMAL_TEXT_PATTERN), text.try_cast("double"))
    )


def whole_from_text(text: Column) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero; null on invalid input or 64-bit overflow."""
    magnitude = F.abs(finite_from_text(text))
    # Cast via decimal to keep all 19 digits, which a double cannot. The bounds guard against extreme exponents.
    return when(magnitude < 0.5, 0).when(
        magnitude < 1e19, text.try_cast("decimal(38,18)").try_cast("bigint")
    )


def reading_from_text(text: Column) -> Column:
    """Parse a time series value as a double. Nulls and infinities are preserved; invalid input becomes NaN."""
    return when(text.rlike(_READING_TEXT_PATTERN), text.try_cast("double")).when(
        text.isNotNull(), math.nan
    )


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to hours, rounding the quotient's exact binary value to two decimals with ties to even.

    ``round`` and ``bround`` use the shortest decimal representation of a double, which changes the result for
    about one in 75 integer inputs. For example, 54 seconds is slightly under 0.015 hours as a double and gives 0.01.
    """
    hours = seconds / SECONDS_PER_HOUR
    hundredths = hours * 100
    # Recover the rounding error of the multiplication. Since 100 = 128 - 32 + 4, every step here is exact.
    rounding_error = hours * 128 - hundredths - hours * 32 + hours * 4
    is_tie = F.abs(hundredths - rint(hundredths)) == 0.5
    rounded = rint(
        when(is_tie, hundredths + signum(rounding_error) / 2).otherwise(hundredths)
    )
    return when(F.abs(hundredths) < 2.0**52, rounded / 100).otherwise(hours)
