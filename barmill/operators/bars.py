"""Clean, select and count bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    desc,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from barmill.functions.numeric import finite
from barmill.functions.times import trade_date
from barmill.runtime import create_local_df
from barmill.schemas import BAR_COLUMNS, MEASURES

# 2**14 retained hashes give a standard error of 0.8%, and exact counts below that size.
_SKETCH_LG_NOM_ENTRIES = 14


def is_empty_bar() -> Column:
    """Return a predicate that is true when all five measures are null."""
    return coalesce(*MEASURES).isNull()


def nullify_non_finite_measures(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null, the only missing value used downstream."""
    return bars.withColumns({name: finite(col(name)) for name in MEASURES})


def select_dated_bars(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the bar columns and ``extra_columns`` from rows with a non-null date."""
    return nullify_non_finite_measures(bars.filter(col("date").isNotNull())).select(
        *BAR_COLUMNS, *extra_columns
    )


def clean_bars(bars: DataFrame, required: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Drop exact duplicates and bars whose ``required`` columns are all null.

    Conflicting bars for one ticker and timestamp are kept. Pass ``MEASURES`` to drop empty bars too.
    """
    return bars.select(*BAR_COLUMNS).dropna(how="all", subset=list(required)).distinct()


def count_duplicates(bars: DataFrame) -> DataFrame:
    """Deduplicate non-empty bars, recording each bar's row count in ``n_copies``."""
    non_empty_bars = nullify_non_finite_measures(bars).filter(~is_empty_bar())
    return non_empty_bars.groupBy(*BAR_COLUMNS).agg(count("*").alias("n_copies"))


def sort_panel(bars: DataFrame) -> DataFrame:
    """Sort by ticker and timestamp, with null dates last."""
    return _with_partition_id(bars).orderBy(*_panel_sort_keys()).drop("_origin")


def repartition_panel(bars: DataFrame) -> DataFrame:
    """Range-partition the panel evenly by ticker and time, without sorting within partitions."""
    return (
        _with_partition_id(bars).repartitionByRange(*_panel_sort_keys()).drop("_origin")
    )


def get_ticker_history(bars: DataFrame, ticker: str) -> DataFrame:
    """Return all rows for ``ticker`` in chronological order."""
    return sort_panel(nullify_non_finite_measures(bars.filter(col("ticker") == ticker)))


def get_trading_days(bars: DataFrame) -> DataFrame:
    """Return the distinct calendar days on which any ticker has a row."""
    return bars.filter(col("date").isNotNull()).select(trade_date()).distinct()


def get_latest_trading_days(bars: DataFrame, n_days: int) -> DataFrame:
    """Return the ``n_days`` most recent trading days, newest first."""
    return get_trading_days(bars).orderBy(desc("trade_date")).limit(n_days)


def get_recent_bars(bars: DataFrame, n_days: int) -> DataFrame:
    """Return distinct bars for the last ``n_days`` trading days; ``days_back`` 0 is the latest."""
    days = [row.trade_date for row in get_latest_trading_days(bars, n_days).collect()]
    day_offsets = create_local_df(
        bars.sparkSession, enumerate(days), "days_back int, trade_date date"
    )
    # A literal bound allows predicate pushdown, so the scan skips the row groups of older days.
    recent_bars = bars.filter(
        col("date") >= lit(min(days, default=None)).cast("timestamp_ntz")
    )
    distinct_bars = (
        select_dated_bars(recent_bars).distinct().withColumn("trade_date", trade_date())
    )
    return distinct_bars.join(broadcast(day_offsets), "trade_date").select(
        *BAR_COLUMNS, "days_back"
    )


def summarize_tickers(bars: DataFrame) -> DataFrame:
    """Return the row count, trading day count and date range for each ticker."""
    return bars.groupBy("ticker").agg(
        count("*").alias("n_rows"),
        count_distinct(trade_date()).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def estimate_distinct_counts(bars: DataFrame) -> DataFrame:
    """Estimate distinct tickers and ticker-days per month, plus an ``all`` row for the total.

    The input is scanned once and only sketches are shuffled. A theta union retains the smallest
    hashes, so estimates are unaffected by row order or duplicates.
    """

    def build_sketch(*key_columns: str | Column) -> Column:
        return theta_sketch_agg(xxhash64(*key_columns), _SKETCH_LG_NOM_ENTRIES)

    def estimate_cardinality(sketch_column: str) -> Column:
        return theta_sketch_estimate(
            theta_union_agg(sketch_column, _SKETCH_LG_NOM_ENTRIES)
        )

    monthly_sketches = (
        bars.filter(col("date").isNotNull())
        .groupBy(trunc(trade_date(), "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            build_sketch("ticker").alias("tickers"),
            build_sketch("ticker", trade_date()).alias("ticker_days"),
        )
    )
    totals = monthly_sketches.rollup("month").agg(
        F.sum("n_rows").alias("n_rows"),
        estimate_cardinality("tickers").alias("approx_tickers"),
        estimate_cardinality("ticker_days").alias("approx_ticker_days"),
    )
    period = coalesce(date_format("month", "yyyy-MM"), lit("all"))
    return totals.select(
        period.alias("period"), "n_rows", "approx_tickers", "approx_ticker_days"
    )


def _with_partition_id(bars: DataFrame) -> DataFrame:
    return bars.withColumn("_origin", spark_partition_id())


def _panel_sort_keys() -> list[Column]:
    """Return sort keys, breaking ties on measures and partition id to avoid skew from duplicates."""
    return [asc_nulls_last(name) for name in (*BAR_COLUMNS, "_origin")]
