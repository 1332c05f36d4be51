"""Exact monetary sums whose decimal type stays fixed across repeated aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

TOTAL_TYPE = "decimal(20,2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    return coalesce_zero(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if `denominator` is 0."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
