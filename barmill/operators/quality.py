"""Data quality checks for bars and gaps that would distort features.

The windows here run over one row per ticker and day, so partition size is bounded by the number
of days, regardless of how many rows a ticker has in the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from barmill.functions.times import trade_date
from barmill.operators.bars import (
    select_dated_bars,
    get_trading_days,
    is_empty_bar,
    nullify_non_finite_measures,
)
from barmill.operators.rows import all_not_null
from barmill.runtime import create_local_df
from barmill.schemas import MEASURES


def with_reject_reason(bars: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check that a bar fails, or null for a valid bar."""
    below_low = least("open", "close") < col("low")
    above_high = greatest("open", "close") > col("high")
    reason = (
        when(col("date").isNull(), "no_date")
        .when(is_empty_bar(), "empty")
        .when(~all_not_null(MEASURES), "partial")
        .when(least("open", "high", "low", "close") <= 0, "bad_price")
        .when(col("volume") < 0, "bad_volume")
        .when(below_low | above_high, "bad_range")
    )
    return nullify_non_finite_measures(bars).withColumn("reason", reason)


def find_conflicting_bars(archive: DataFrame) -> DataFrame:
    """Find the (ticker, date) keys that have more than one distinct bar in the archive."""
    grouped = select_dated_bars(archive, "landed_at").groupBy("ticker", "date")
    return grouped.agg(
        count_distinct(struct(*MEASURES)).alias("n_versions"),
        count("*").alias("n_rows"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max("landed_at").alias("last_landed_at"),
    ).filter(col("n_versions") > 1)


def find_price_jumps(daily: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find days on which a positive close rose or fell from the previous one by ``factor`` or more."""
    close = col("close")
    previous_close = col("previous_close")
    with_previous = daily.filter(close > 0).select(
        "ticker",
        "trade_date",
        lag("trade_date").over(_ticker_window()).alias("previous_day"),
        lag("close").over(_ticker_window()).alias("previous_close"),
        "close",
    )
    jumps = with_previous.filter(
        (close >= factor * previous_close) | (factor * close <= previous_close)
    )
    return jumps.withColumn("ratio", close / previous_close)


def find_missing_trading_days(bars: DataFrame) -> DataFrame:
    """Find the ranges of missing trading days between each ticker's first and last day."""
    days = sorted(row.trade_date for row in get_trading_days(bars).collect())
    calendar = create_local_df(
        bars.sparkSession, enumerate(days), "day_no bigint, trade_date date"
    )

    def join_calendar(df: DataFrame, index_column: str, date_column: str) -> DataFrame:
        return df.join(
            broadcast(calendar.toDF(index_column, date_column)), index_column
        )

    day_no = col("day_no")
    ticker_days = bars.select("ticker", trade_date()).join(
        broadcast(calendar), "trade_date"
    )
    gaps = (
        ticker_days.select("ticker", day_no)
        .distinct()
        .withColumn("first_no", lag(day_no).over(_ticker_window("day_no")) + 1)
        .withColumns({"last_no": day_no - 1, "n_days": day_no - col("first_no")})
        .filter(col("n_days") > 0)
    )
    dated_gaps = join_calendar(
        join_calendar(gaps, "first_no", "first_day"), "last_no", "last_day"
    )
    return dated_gaps.select("ticker", "first_day", "last_day", "n_days")


def find_halted_streaks(daily: DataFrame, min_bars: int = 2) -> DataFrame:
    """Find streaks of bars with no volume; ``ongoing`` marks those that include the ticker's last bar."""
    has_no_volume = coalesce("volume", lit(0.0)) == 0
    # Gaps and islands: all bars in a streak share the same running count of traded bars.
    streak_columns = {
        "run": count_if(~has_no_volume).over(_ticker_window()),
        "is_last": lead("trade_date").over(_ticker_window()).isNull(),
    }
    grouped = (
        daily.withColumns(streak_columns).filter(has_no_volume).groupBy("ticker", "run")
    )
    streaks = grouped.agg(
        F.min("trade_date").alias("first_day"),
        F.max("trade_date").alias("last_day"),
        count("*").alias("n_bars"),
        count_if(is_empty_bar()).alias("n_empty"),
        bool_or("is_last").alias("ongoing"),
    )
    return streaks.filter(col("n_bars") >= min_bars).drop("run")


def _ticker_window(order_column: str = "trade_date") -> WindowSpec:
    return Window.partitionBy("ticker").orderBy(order_column)
