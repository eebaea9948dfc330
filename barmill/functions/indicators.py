"""Technical indicators over a ticker's time series.

``series`` is a window spec that is partitioned and ordered but has no frame. Lengths are measured
in rows, not days, and include the current row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, last, lead, stddev_samp, try_divide, when

from barmill.functions.numeric import relative_change


def forward_fill(value: Column, series: WindowSpec) -> Column:
    """Return the last non-null value at or before the current row, with unbounded lookback."""
    cumulative_window = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last(value, ignorenulls=True).over(cumulative_window)


def difference(value: Column, series: WindowSpec) -> Column:
    """Return the change from the previous row."""
    return value - lag(value).over(series)


def trailing_return(price: Column, series: WindowSpec, length: int) -> Column:
    """Compute the simple return over the last ``length`` rows."""
    return relative_change(price, lag(price, length).over(series))


def forward_return(price: Column, series: WindowSpec, length: int) -> Column:
    """Compute the simple return over the next ``length`` rows."""
    return relative_change(lead(price, length).over(series), price)


def moving_average(value: Column, series: WindowSpec, length: int) -> Column:
    """Compute the mean of the last ``length`` values; null if any is missing."""
    return _aggregate_full_window(F.sum, value, series, length) / length


def moving_deviation(value: Column, series: WindowSpec, length: int) -> Column:
    """Compute the sample standard deviation of the last ``length`` values; null if any is missing."""
    return _aggregate_full_window(stddev_samp, value, series, length)


def gain(change: Column) -> Column:
    """Return ``change`` if it is positive; zero otherwise, including for null."""
    return when(change > 0, change).otherwise(0.0)


def loss(change: Column) -> Column:
    """Return the magnitude of ``change`` if it is negative; zero otherwise, including for null."""
    return gain(-change)


def relative_strength_index(mean_gain: Column, mean_loss: Column) -> Column:
    """Compute the RSI, from 0 to 100; null when the mean gain and loss are both zero."""
    return 100 * try_divide(mean_gain, mean_gain + mean_loss)


def relative_deviation(value: Column, average: Column) -> Column:
    """Return the signed deviation of ``value`` from ``average``, as a fraction of ``average``."""
    return try_divide(value - average, average)


def range_ratio(high: Column, low: Column, close: Column) -> Column:
    """Return a bar's high-low range as a fraction of its close."""
    return try_divide(high - low, close)


def _aggregate_full_window(
    agg_func: Callable[[Column], Column], value: Column, series: WindowSpec, length: int
) -> Column:
    """Aggregate over a sliding window; null unless it contains ``length`` non-null values.

    Spark re-evaluates a sliding frame for each row, so the check uses running counts instead.
    """
    running_count, count_before_frame = (
        count(value).over(series.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, -length)
    )
    frame = series.rowsBetween(1 - length, Window.currentRow)
    return when(
        running_count - count_before_frame == length, agg_func(value).over(frame)
    )
