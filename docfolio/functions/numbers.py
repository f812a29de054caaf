"""Parse numeric strings and format numbers as labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, replace, when

# Spark's cast validates syntax but also accepts "NaN", "Infinity", "1.5d" and hex. This allowlist rejects those.
DECIMAL_CHARS_PATTERN = r"\A[0-9eE+. -]*+\z"

# Fast path for nearly all values: a string this short with no exponent is either a finite number or fails the cast.
FINITE_NUMBER_PATTERN = r"\A[+-9]{1,300}+\z"

# Label suffixes and the minimum value for each.
MAGNITUDES = (("K", 1e3), ("M", 1e6), ("B", 1e9))


def decimal_value(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or overflows.

    An exponent and surrounding spaces are allowed.
    """
    number = text.try_cast("double")
    return when(
        text.rlike(FINITE_NUMBER_PATTERN)
        | (text.rlike(DECIMAL_CHARS_PATTERN) & (F.abs(number) < float("inf"))),
        number,
    )


def round_to_long(text: Column) -> Column:
    """Round a decimal string to a long, half away from zero. Return null if it is invalid or out of range.

    Rounding uses a decimal cast, since a double would turn 2.49999999999999999 into 2.5 first. The double is only used
    to guard that cast against extreme exponents.
    """
    magnitude = F.abs(decimal_value(text))
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    return when(
        text.rlike(FINITE_NUMBER_PATTERN) | magnitude.between(0.25, 1e19), rounded
    ).when(magnitude < 0.25, 0)


def abbreviate_number(number: Column) -> Column:
    """Format a number as a chart label such as ``999``, ``1.2K``, ``3.4M`` or ``5.6B``, rounding half to even."""
    label = format_number(number, 0)
    for suffix, unit in MAGNITUDES:
        label = when(
            number >= unit, concat(format_number(number / unit, 1), lit(suffix))
        ).otherwise(label)
    return replace(label, lit(","), lit(""))
