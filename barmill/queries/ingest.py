"""Queries on quote responses, the raw folder, and the jobs that ingest responses into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import csv_files, quotes, reconcile, revisions
from barmill.operators.bars import sort_panel
from barmill.plans import ingest
from barmill.queries import inputs
from barmill.runtime import new_scratch_path
from barmill.sources import tables
from barmill.sources.raw_folder import RawFolder


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed response's outcome, with the truncated body for auth and HTTP errors."""
    return quotes.select_outcomes(_load_classified_responses(spark, data_dir)).drop(
        "fetched_at"
    )


def quote_payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of every successful response, in the exchange time zone."""
    return quotes.explode_bars(_load_classified_responses(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars the quote service added, removed or changed between a ticker's fetches."""
    return revisions.find_bar_revisions(_load_classified_responses(spark, data_dir))


def quote_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars from each listed ticker's latest successful response."""
    log_dir = new_scratch_path(spark, "logs")
    return ingest.collect_current_bars(
        *inputs.load_responses_and_universe(spark, data_dir), log_dir
    )


def fetch_eod_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listed ticker's CSV file to an empty folder and return the outcome per ticker."""
    work_dir = new_scratch_path(spark, "fetch")
    return ingest.fetch_to_folder(
        *inputs.load_responses_and_universe(spark, data_dir),
        f"{work_dir}/raw",
        f"{work_dir}/logs",
    )


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw folder's bars after a fetch; ``refreshed`` flags the tickers it overwrote."""
    raw_dir = inputs.restore_raw_folder(spark, data_dir)
    log_dir = new_scratch_path(spark, "logs")
    report = ingest.fetch_to_folder(
        *inputs.load_responses_and_universe(spark, data_dir), raw_dir, log_dir
    )
    return ingest.with_refreshed_flag(ingest.load_bars(spark, raw_dir, log_dir), report)


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed tickers whose latest fetch failed, and whether to retry, wait or investigate."""
    universe = tables.ticker_universe(spark, data_dir)
    return quotes.build_refetch_queue(
        _load_classified_responses(spark, data_dir), universe
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status, line count and malformed line count of each raw file."""
    return _validate_files(spark, data_dir).drop("header")


def csv_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header layouts of the readable files, with their missing and extra columns."""
    return csv_files.summarize_header_layouts(_validate_files(spark, data_dir))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, row, ticker and column counts for a load of the raw folder."""
    return csv_files.summarize_load(_validate_files(spark, data_dir))


def panel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bars from the raw folder's readable files, sorted by ticker and timestamp."""
    raw_dir = inputs.restore_raw_folder(spark, data_dir)
    log_dir = new_scratch_path(spark, "logs")
    return sort_panel(ingest.load_bars(spark, raw_dir, log_dir))


def csv_scan_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude unreadable files, then load the raw folder's bars in strict (fail-fast) mode."""
    raw_dir = new_scratch_path(spark, "raw")
    log_dir = new_scratch_path(spark, "logs")
    files = tables.eod_files(spark, data_dir)
    file_checks = _validate_files(spark, data_dir)
    RawFolder(spark, raw_dir).restore(
        files.join(csv_files.filter_unreadable_files(file_checks), "file_name", "anti")
    )
    return ingest.load_bars(spark, raw_dir, log_dir, strict=True)


def clean_and_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw folder's bars, write them as one CSV dataset and read it back."""
    raw_dir = inputs.restore_raw_folder(spark, data_dir)
    work_dir = new_scratch_path(spark, "clean")
    return ingest.clean_and_combine(
        spark, raw_dir, f"{work_dir}/combined", f"{work_dir}/logs"
    )


def nightly_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch into the raw folder, clean its bars and return the combined CSV dataset."""
    raw_dir = inputs.restore_raw_folder(spark, data_dir)
    work_dir = new_scratch_path(spark, "nightly")
    responses, universe = inputs.load_responses_and_universe(spark, data_dir)
    return ingest.run_nightly_ingest(
        responses, universe, raw_dir, f"{work_dir}/combined", f"{work_dir}/logs"
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every known ticker as current, stale, missing or unlisted."""
    responses, universe = inputs.load_responses_and_universe(spark, data_dir)
    return reconcile.compute_universe_coverage(
        universe, tables.eod_files(spark, data_dir), responses
    )


def _load_classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.classify(tables.quote_responses(spark, data_dir))


def _validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.validate_files(
        csv_files.parse_files(tables.eod_files(spark, data_dir))
    )
