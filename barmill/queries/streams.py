"""Queries that backfill each streaming job from a stored table and return its output."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barmill.queries import inputs
from barmill.runtime import new_scratch_path, session_settings
from barmill.sources import tables
from barmill.streaming import bars, feeds, quotes
from barmill.streaming.folder import FolderIngestJob

BACKFILL_BATCHES = 3

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_PARTITION_ROWS = 50_000


def stream_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listed tickers' responses and return the bars; failures go to a dead-letter table."""
    responses_df, universe_df = inputs.load_responses_and_universe(spark, data_dir)
    job = quotes.QuoteIngestJob(spark, new_scratch_path(spark, "quote-ingest"))
    _backfill(
        lambda stream_df: job.start(stream_df, universe_df), responses_df, "response_id"
    )
    return job.read()


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each listed ticker's stored bars from its latest successful response."""
    responses_df, universe_df = inputs.load_responses_and_universe(spark, data_dir)
    job = quotes.SnapshotRefreshJob(spark, new_scratch_path(spark, "newest-histories"))
    _backfill(
        lambda stream_df: job.start(stream_df, universe_df), responses_df, "response_id"
    )
    return job.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and retries by 15-minute window and outcome."""
    job = quotes.FetchHealthJob(spark, new_scratch_path(spark, "fetch-health"))
    _backfill(job.start, tables.quote_responses(spark, data_dir), "response_id")
    return job.read()


def stream_folder_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw folder's files into a single table of deduplicated bars."""
    job = FolderIngestJob(
        spark,
        inputs.restore_raw_folder(spark, data_dir),
        new_scratch_path(spark, "combined"),
    )
    n_files = tables.eod_files(spark, data_dir).count()
    job.catch_up(files_per_batch=max(1, math.ceil(n_files / BACKFILL_BATCHES)))
    return job.read()


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bar stream, emitting each distinct bar once."""
    job = bars.DistinctBars(spark, new_scratch_path(spark, "distinct-bars"))
    _backfill(job.start, tables.daily_bars(spark, data_dir), "landed_at")
    return job.read()


def stream_daily_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bar stream, keeping the latest bar per ticker and day."""
    job = bars.CurrentDailyBars(spark, new_scratch_path(spark, "daily-bars"))
    _backfill(job.start, tables.daily_bars(spark, data_dir), "landed_at")
    return job.read()


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally from the bar stream."""
    job = bars.StreamedFeatureTable(spark, new_scratch_path(spark, "features"))
    _backfill(job.start, tables.daily_bars(spark, data_dir), "landed_at")
    return job.read().drop("added_in")


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ticker's latest bar with the saved ensemble as bars stream in."""
    ensemble = inputs.load_saved_ensemble(spark, data_dir)
    job = bars.LiveForecasts(spark, new_scratch_path(spark, "forecasts"), ensemble)
    _backfill(job.start, tables.daily_bars(spark, data_dir), "landed_at")
    return job.read()


def _backfill(
    start: Callable[[DataFrame], StreamingQuery], source_df: DataFrame, arrival_col: str
) -> None:
    """Replay ``source_df`` through a streaming query in micro-batches ordered by ``arrival_col``.

    Spark never coalesces state store partitions, so small inputs get fewer shuffle partitions.
    """
    spark = source_df.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism, source_df.count() // _MIN_PARTITION_ROWS
    )
    n_partitions = min(max_partitions, int(spark.conf.get(_PARTITIONS_SETTING)))
    with session_settings(spark, {_PARTITIONS_SETTING: n_partitions}):
        feeds.replay(
            source_df,
            arrival_col,
            new_scratch_path(spark, "feed"),
            start,
            BACKFILL_BATCHES,
        )
