"""Exact decimal arithmetic. All rounding is half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when
from pyspark.sql.types import DecimalType

_MANTISSA_PATTERN = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_NUMBER_PATTERN = rf"^ *[+-]?{_MANTISSA_PATTERN}([eE][+-]?[0-9]+)? *\z"
_BOUNDED_EXPONENT_PATTERN = (
    rf"^ *[+-]?{_MANTISSA_PATTERN}([eE][+-]?0*[0-9]{{1,3}})? *\z"
)
_POSITIVE_PREFIX_PATTERN = r"^ *\+?[0.]*[1-9]"


def to_cents(amount: Column) -> Column:
    """Cast ``amount`` to decimal(12,2), returning null if it is non-finite or overflows."""
    return amount.try_cast(DecimalType(12, 2))


def discount_amount(price: Column, discount: Column, scale: int = 2) -> Column:
    """Compute the discount on a price as a negative amount with ``scale`` decimal places.

    The operands are cast to decimal before multiplying, because a floating-point product rounds
    to the wrong cent for about one line item in a thousand.
    """
    return (-to_cents(price) * to_cents(discount)).try_cast(DecimalType(16, scale))


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal number. A sign, an exponent and surrounding spaces are allowed."""
    return text.rlike(_NUMBER_PATTERN)


def is_positive_number(text: Column) -> Column:
    """Check whether the number in ``text`` is positive, based on its digits before any rounding."""
    return text.rlike(_POSITIVE_PREFIX_PATTERN)


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse ``text`` and round it to ``decimal_type``, returning null if it is non-numeric or overflows."""
    # Rounding with an exponent in the millions would stall the task, and can only yield zero or overflow.
    is_zero_as_double = is_number(text) & (text.try_cast("double") == 0)
    parsed = when(text.rlike(_BOUNDED_EXPONENT_PATTERN), text.try_cast(decimal_type))
    return coalesce(parsed, when(is_zero_as_double, lit(0).cast(decimal_type)))


def percent_of(part: Column, total: Column) -> Column:
    """Compute ``100 * part / total`` rounded exactly to four decimal places, or null if ``total`` is 0.

    Spark rounds the quotient of two decimal(38,8) values once, to six decimal places, which equals
    four decimal places of the percentage. A higher-scale quotient would cause double rounding.
    """
    wide_type = DecimalType(38, 8)
    return (try_divide(part.cast(wide_type), total.cast(wide_type)) * 100).cast(
        DecimalType(28, 4)
    )


def deviation_from_mean(value: Column, total: Column, count: Column) -> Column:
    """Compute the percentage deviation of a decimal(20,8) value from the exact mean ``total / count``."""
    # These precisions add up to 38; above that, Spark would reduce the scale of the product.
    total = total.cast(DecimalType(36, 8))
    return percent_of(value * count.cast(DecimalType(16, 0)) - total, total)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
