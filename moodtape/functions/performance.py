"""Equity curves and performance metrics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from moodtape.config import TRADING_DAYS_PER_YEAR
from moodtape.functions.stats import has_multiple_values


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-series window ordered by date. One row per day bounds the partition size."""
    return Window.partitionBy(*keys).orderBy("date")


def cumulative_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window from the first row of a series through the current row."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def equity_curve(returns: Column, keys: Sequence[str]) -> Column:
    """Compute the cumulative product of 1 + return, which may reach zero or turn negative."""
    return F.product(1 + returns).over(cumulative_window(keys))


def running_peak(curve: Column | str, keys: Sequence[str]) -> Column:
    """Compute the running maximum of a curve. Initial capital does not count as a peak."""
    return F.max(curve).over(cumulative_window(keys))


def compound_returns(returns: Column) -> Column:
    """Aggregate: total compounded return."""
    return F.product(1 + returns) - 1


def volatility(
    returns: Column | str, days_per_year: int = TRADING_DAYS_PER_YEAR
) -> Column:
    """Aggregate: annualized sample standard deviation; null for a single day."""
    return F.stddev_samp(returns) * math.sqrt(days_per_year)


def sharpe(returns: Column | str, days_per_year: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Aggregate: annualized Sharpe ratio with a zero risk-free rate; 0 for constant returns."""
    ratio = F.try_divide(F.avg(returns), F.stddev_samp(returns)) * math.sqrt(
        days_per_year
    )
    return F.when(has_multiple_values(returns), ratio).otherwise(0.0)
