"""Lagged window means that exclude the current row to prevent target leakage."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def lagged_rolling_mean(value: Column | str, window: WindowSpec, size: int) -> Column:
    """Average the non-null values in the previous ``size`` rows. Nulls count toward ``size``."""
    return F.avg(value).over(window.rowsBetween(-size, -1))


def lagged_expanding_mean(value: Column | str, window: WindowSpec) -> Column:
    """Average the non-null values in all preceding rows."""
    return F.avg(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
