"""Scalar column expressions used across the rules and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_value(col: str | Column = "claim_amount") -> Column:
    """The amount with NaN turned into NULL.

    In Spark NaN poisons averages and compares greater than every number, so
    statistics and thresholds work on this value; the stored column keeps NaN.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def sum_or_zero(col: Column) -> Column:
    """SUM that gives 0.0 instead of NULL when nothing is summed."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the divisor is 0 or NULL."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0)
    )


def month_start(col: str | Column) -> Column:
    """First day of the calendar month of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def month_number(col: str | Column) -> Column:
    """Months since year 0 of a date, for differences in calendar months."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c)


def week_start(col: str | Column) -> Column:
    """Monday of the Monday-to-Sunday week holding a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")


def day_number(col: str | Column) -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_date(c)
