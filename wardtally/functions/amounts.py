"""Exactly rounded ratios of monetary amounts and counts.

Rounding a double is unreliable (57 / 200 is represented as just below 0.285), and rounding the result of Spark's
decimal division would round twice. These helpers truncate the exact quotient to three decimal places, which is
enough to round correctly to two. A zero denominator returns null, so that one unbilled group cannot fail a
whole report.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_DECIMAL = "decimal(30,2)"


def _divide_and_round(
    numerator: Column, denominator: Column, multiplier: int
) -> Column:
    scaled_numerator = numerator.cast(_WIDE_DECIMAL) * (1000 * multiplier)
    divisor = F.when(denominator != 0, denominator.cast(_WIDE_DECIMAL))
    return F.round((scaled_numerator - scaled_numerator % divisor) / divisor / 1000, 2)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator to two decimal places, rounding half away from zero."""
    return _divide_and_round(numerator, denominator, 1).cast("double")


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole to two decimal places, rounding half away from zero."""
    return _divide_and_round(part, whole, 100).cast("double")


def whole_percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole to the nearest whole number, rounding half away from zero."""
    return (_divide_and_round(part, whole, 1) * 100).cast("double")
