"""Ratios of counts, rounded or compared without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, when


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Divide an integer by a count, rounding half up once; return null if the count is zero.

    Dividing first would round twice: 202/201 must give 1.00, and 201/200 must give 1.01.
    """
    scale = 10**decimal_places
    doubled = F.abs(numerator).cast("decimal(20,0)") * (2 * scale) + denominator
    scaled_ratio = call_function("div", doubled, nullif(denominator, lit(0)) * 2)
    return when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to one decimal place; null if ``whole`` is 0."""
    return rounded_ratio(part * 100, whole, 1)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a sort key that exactly orders fractions of counts up to 10^12.

    Distinct fractions in this range differ by at least 10^-24, so 25 decimal places are enough.
    """
    return numerator.cast("decimal(38,25)") / denominator.cast("decimal(13,0)")


def total(counts: Column | str) -> Column:
    """Sum ``counts``, returning 0 instead of null when there are no rows."""
    return coalesce(F.sum(counts), lit(0))
