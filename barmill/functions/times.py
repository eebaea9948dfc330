"""Helpers for bar timestamps, which are exchange-local and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    from_utc_timestamp,
    lit,
    rint,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from barmill.schemas import EXCHANGE_TIME_ZONE, MONTH

_MAX_EPOCH_SECONDS = 253_402_300_799
_BAR_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"


def epoch_to_local(seconds: Column, time_zone: str = EXCHANGE_TIME_ZONE) -> Column:
    """Convert UTC epoch seconds to local time; null if fractional or outside years 1970 to 9999."""
    valid_seconds = when(
        seconds.between(0, _MAX_EPOCH_SECONDS) & (seconds == rint(seconds)), seconds
    )
    local_ts = from_utc_timestamp(
        timestamp_seconds(valid_seconds.cast("bigint")), time_zone
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(local_ts), epoch)


def parse_bar_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` (as midnight) or ``yyyy-MM-dd HH:mm:ss``; null otherwise."""
    return when(text.rlike(_BAR_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_bar_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which shifts times that fall in a DST gap of the session time zone.
    """
    return substring_index(timestamp.cast("string"), ".", 1)


def trade_date() -> Column:
    """Return the calendar date of the ``date`` column, aliased as ``trade_date``."""
    return col("date").cast("date").alias("trade_date")


def trade_month() -> Column:
    """Return the ``date`` column truncated to the month, aliased as ``trade_month``."""
    return trunc(trade_date(), "month").alias(MONTH)
