"""Queries on the bar archive: extracts, counts, data quality checks and the derived daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barmill.operators import bars, csv_files, history, quality, reconcile
from barmill.plans.history import merge_responses, quarantine_bars, initialize_history
from barmill.queries import inputs
from barmill.runtime import materialize, new_scratch_path
from barmill.schemas import MEASURES
from barmill.sources import csv_tables, tables

INDEX_FUND = "ZOVIQ11"


def ticker_history(
    spark: SparkSession, data_dir: str, ticker: str = INDEX_FUND
) -> DataFrame:
    """Return all archive rows for one ticker in chronological order."""
    return bars.get_ticker_history(tables.daily_bars(spark, data_dir), ticker)


def latest_days_extract(
    spark: SparkSession, data_dir: str, n_days: int = 60
) -> DataFrame:
    """Return the distinct bars of the latest ``n_days`` trading days."""
    return bars.get_recent_bars(tables.daily_bars(spark, data_dir), n_days)


def rows_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, day count and date range of each ticker in the archive."""
    return bars.summarize_tickers(tables.daily_bars(spark, data_dir))


def approx_panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tickers and ticker-days, by month and overall."""
    return bars.estimate_distinct_counts(tables.daily_bars(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, retaining empty bars and bars with a null date."""
    return bars.clean_bars(
        bars.nullify_non_finite_measures(tables.daily_bars(spark, data_dir))
    )


def drop_empty_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct bars with at least one non-null measure, and the occurrence count of each."""
    return bars.count_duplicates(tables.daily_bars(spark, data_dir))


def ticker_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to CSV by ticker and read it back."""
    export_dir = new_scratch_path(spark, "export")
    csv_tables.write_by_ticker(tables.daily_bars(spark, data_dir), export_dir)
    return csv_tables.read_by_ticker(spark, export_dir)


def bar_quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bars and return them with their reject reasons."""
    archive = tables.daily_bars(spark, data_dir)
    work_dir = new_scratch_path(spark, "quality")
    return quarantine_bars(archive, f"{work_dir}/clean", f"{work_dir}/quarantine")


def conflicting_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (ticker, date) keys that have more than one distinct bar."""
    return quality.find_conflicting_bars(tables.daily_bars(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of trading days missing from each ticker's history."""
    return quality.find_missing_trading_days(tables.daily_bars(spark, data_dir))


def current_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently landed bar per ticker and day, with its version count."""
    return history.get_current_daily_bars_with_versions(
        tables.daily_bars(spark, data_dir)
    )


def price_jumps(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Return day-over-day price jumps that suggest an unadjusted stock split."""
    return quality.find_price_jumps(inputs.load_daily_history(spark, data_dir), factor)


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current daily bars adjusted for announced stock splits."""
    adjusted_cols = [col(name).alias(f"adjusted_{name}") for name in MEASURES]
    adjusted = inputs.load_adjusted_history(spark, data_dir)
    return adjusted.select(
        "ticker", "trade_date", "split_ratio", "adjustment", *adjusted_cols
    )


def halted_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's runs of consecutive bars with zero or null volume."""
    return quality.find_halted_streaks(inputs.load_daily_history(spark, data_dir))


def folder_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw folder with the archive, counting matched and mismatched days per ticker."""
    parsed = materialize(
        csv_files.parse_files(tables.eod_files(spark, data_dir)), "parsed-lines"
    )
    folder_bars = csv_files.bars(
        parsed, csv_files.filter_unreadable_files(csv_files.validate_files(parsed))
    )
    return reconcile.reconcile_days(
        folder_bars, inputs.load_daily_history(spark, data_dir)
    )


def bar_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily history from the archive, upsert the fetched bars and return the table."""
    history_dir = new_scratch_path(spark, "history")
    initialize_history(tables.daily_bars(spark, data_dir), history_dir)
    return merge_responses(
        *inputs.load_responses_and_universe(spark, data_dir), history_dir
    )
