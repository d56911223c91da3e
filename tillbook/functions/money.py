"""Exact monetary sums and the ratios derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import TOTAL


def total(amount: Column | str = "total_cost") -> Column:
    """Sum the non-null amounts of a group; null if there are none."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount (no sales) with 0 and cast to ``TOTAL``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def sum_or_zero(amount: Column | str = "total_cost") -> Column:
    """Sum the non-null amounts of a group; 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in floating point; null where the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
