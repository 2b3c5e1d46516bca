"""Safe casts for numeric feed columns, and exact decimal ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The feed uses the minimum 64-bit integer as a sentinel for a missing duration.
MISSING_DURATION = -9223372036854775808


def is_integer_text(text: Column) -> Column:
    """Check whether text is optionally signed ASCII digits, ignoring surrounding spaces."""
    return text.rlike(r"\A *[+-]?[0-9]+ *\z")


def parse_smallint(text: Column) -> Column:
    """Parse text as a smallint; null if it is malformed or out of range."""
    return F.when(is_integer_text(text), text.try_cast("smallint"))


def round_to_smallint(number: Column) -> Column:
    """Round a double to a smallint, half to even; null if it is NaN, infinite or out of range."""
    rounded = F.rint(number)
    return F.when(rounded.between(-32768, 32767), rounded.cast("smallint"))


def round_to_points(number: Column) -> Column:
    """A double rounded half away from zero to ``decimal(5,2)``; null if it does not fit."""
    return F.when(F.abs(number) < 1000, number.try_cast("decimal(5,2)"))


def nanos_to_seconds(nanos: Column) -> Column:
    """Convert nanoseconds to exact decimal seconds; null for the missing-duration sentinel."""
    seconds = nanos.cast("decimal(19,0)") * F.lit(Decimal("0.000000001"))
    return F.when(nanos != MISSING_DURATION, seconds.cast("decimal(19,9)"))


def coalesce_zero(number: Column) -> Column:
    """Replace null with zero, preserving the numeric type."""
    return F.coalesce(number, F.lit(0).cast("tinyint"))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide to 18 decimal places; null if the denominator is null or zero.

    At this scale, comparisons give the same result as on the exact fraction.
    """
    return F.try_divide(
        numerator.cast("decimal(20,2)"), denominator.cast("decimal(17,2)")
    )


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide integers, rounding half away from zero; null if the denominator is zero."""
    doubled_quotient = F.call_function(
        "div", 2 * numerator, F.nullif(denominator, F.lit(0))
    )
    return doubled_quotient - F.call_function("div", doubled_quotient, F.lit(2))


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Divide two amounts, rounding half away from zero; null if undefined or on overflow.

    Integer arithmetic is exact, and several times faster than decimal division.
    """
    scaled_numerator = to_hundredths(numerator) * 10**result_type.scale
    unscaled_value = rounded_quotient(scaled_numerator, to_hundredths(denominator))
    return unscaled_to_decimal(unscaled_value, result_type)


def rounded_mean(value: Column, result_type: DecimalType) -> Column:
    """Aggregate non-null values to their mean, rounded once from the exact value."""
    return rounded_ratio(F.sum(value), F.count(value), result_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null if the denominator is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def unrounded_mean(value: Column) -> Column:
    """Aggregate decimals to their mean as a double. The exact sum makes it order-independent."""
    return exact_ratio(F.sum(value), F.count(value)).cast("double")


def to_hundredths(amount: Column) -> Column:
    """Convert an amount with two decimal places to an integer number of hundredths."""
    return (amount * 100).cast("bigint")


def unscaled_to_decimal(unscaled_value: Column, result_type: DecimalType) -> Column:
    """Convert an unscaled integer to the given decimal type; null on overflow."""
    return (unscaled_value * F.lit(Decimal(1).scaleb(-result_type.scale))).try_cast(
        result_type
    )
