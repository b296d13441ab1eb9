"""Column expressions for exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    try_divide,
    when,
)


def exact_ratio(total: Column, count: Column) -> Column:
    """Divide two integers, rounding half away from zero to two decimals; null if `count` is 0.

    A double can't represent a mean such as 1.005 and could round it either way. The decimal
    quotient has a scale of 19, which avoids double-rounding errors while `count` is below 10^16.
    """
    quotient = try_divide(total.cast("decimal(19,0)"), count.cast("decimal(19,0)"))
    return quotient.cast("decimal(21,2)")


def exact_mean(column: str) -> Column:
    """Aggregate an integer column to its mean, rounded to two decimals by `exact_ratio`."""
    return exact_ratio(F.sum(column), F.count(column))


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Floor-divide an integer by a positive divisor without floating-point arithmetic."""
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(column), lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum `column` over the rows matching `condition`, returning 0 if none match."""
    return sum_or_zero(when(condition, col(column)))
