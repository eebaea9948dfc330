"""Queries for the feature table, its intermediate columns and its full and incremental refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barmill.functions.times import trade_date
from barmill.operators import features, statistics
from barmill.operators.features import FEATURE_NAMES, FeatureSpec
from barmill.operators.rows import all_not_null
from barmill.plans.features import IncrementalFeatureTable, build_feature_table
from barmill.queries import archive, inputs
from barmill.runtime import new_scratch_path
from barmill.schemas import BAR_COLUMNS, MONTH, SERIES_COLUMNS
from barmill.sources import tables

AUDIT_MOMENTS = (
    datetime(2018, 6, 1, tzinfo=UTC),
    datetime(2018, 12, 1, tzinfo=UTC),
    datetime(2019, 3, 11, tzinfo=UTC),
)
LAST_FULL_BUILD = datetime(2019, 3, 1, tzinfo=UTC)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the 14 features and the 5-bar forward return for every bar."""
    return inputs.materialize_features(spark, data_dir).drop(MONTH)


def forward_fill_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with its forward-filled close and that value's staleness in bars."""
    return features.forward_filled_closes(tables.daily_bars(spark, data_dir))


def rsi_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's relative strength index with its gain, loss and their rolling averages."""
    return features.rsi_components(tables.daily_bars(spark, data_dir))


def returns_without_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, volatility and the label without forward fill, avoiding false zeros at gaps."""
    features_df = features.feature_table(
        tables.daily_bars(spark, data_dir), FeatureSpec(fill_gaps=False)
    )
    return_cols = [
        name for name in FEATURE_NAMES if name.startswith(("return_", "volatility_"))
    ]
    return features_df.select(*BAR_COLUMNS, *return_cols, "target")


def latest_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest features, flagged as ``scorable`` if none is null."""
    latest_df = features.compute_latest_features(tables.daily_bars(spark, data_dir))
    return latest_df.withColumn("scorable", all_not_null(FEATURE_NAMES))


def features_as_known_at(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = AUDIT_MOMENTS
) -> DataFrame:
    """Return each ticker's point-in-time features as of each timestamp in ``moments``."""
    snapshots = features.compute_point_in_time_features(
        tables.daily_bars(spark, data_dir), moments
    )
    return snapshots.select("as_of", "ticker", "date", "close", *FEATURE_NAMES)


def merged_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the features of the daily history (one bar per ticker and day)."""
    history = archive.bar_history_upsert(spark, data_dir)
    features_df = build_feature_table(history, new_scratch_path(spark, "features"))
    return features_df.select(
        "ticker", trade_date(), *SERIES_COLUMNS, *FEATURE_NAMES, "target"
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, cut_off: datetime = LAST_FULL_BUILD
) -> DataFrame:
    """Build the feature table as of ``cut_off``, then update it with the bars that landed since."""
    bars = tables.daily_bars(spark, data_dir)
    is_before_cut_off = col("landed_at") < cut_off
    table = IncrementalFeatureTable(spark, new_scratch_path(spark, "features"))
    table.update(bars.filter(is_before_cut_off))
    table.update(bars.filter(~is_before_cut_off))
    return table.read().withColumn("is_new", col("added_in") > 0).drop("added_in")


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and null count of every numeric column in the feature table."""
    return statistics.compute_column_ranges(
        inputs.compute_archive_features(spark, data_dir)
    )


def daily_return_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of one-bar returns across all tickers for each day."""
    return statistics.compute_daily_return_percentiles(
        inputs.compute_archive_features(spark, data_dir)
    )
