"""Jobs that maintain the full daily history and the cleaned archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barmill.functions.times import trade_month
from barmill.operators import history, quotes
from barmill.operators.quality import with_reject_reason
from barmill.operators.series import aggregate_series
from barmill.runtime import materialize
from barmill.schemas import EXCHANGE_TIME_ZONE
from barmill.sources import parquet
from barmill.sources.commits import CommitLog, UpsertTable


def open_history_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the history table, which holds one bar per ticker and day."""
    commit_log = CommitLog(spark, path)
    return UpsertTable(
        commit_log, "bars", history.HISTORY_SCHEMA, history.DAY_KEY, trade_month()
    )


def initialize_history(archive: DataFrame, path: str) -> None:
    """Backfill a new history table from the archive. Do nothing if it already has commits."""
    table = open_history_table(archive.sparkSession, path)
    if not table.folder.head().n_commits:
        with table.folder.commit() as head:
            daily_bars = aggregate_series(
                archive, history.archived_history, head.n_buckets
            )
            table.merge(head, daily_bars, by_bucket=True)


def merge_responses(
    responses: DataFrame,
    universe: DataFrame,
    path: str,
    time_zone: str = EXCHANGE_TIME_ZONE,
) -> DataFrame:
    """Upsert the fetched bars of listed tickers into the history and return the updated table.

    A fetch covers only a few months, so the merge applies its corrections and new days while
    retaining all older days. The merge is idempotent and independent of response order and batching.
    """
    table = open_history_table(responses.sparkSession, path)
    updates = history.build_history_from_responses(
        quotes.classify(responses, time_zone)
    )
    updates = materialize(quotes.filter_listed(updates, universe), "fetched-days")
    # Few stored bars are recent enough to supersede a fetched bar, so filter out the rest before the join.
    # Including superseded versions is safe because they rank below the current ones.
    is_recent = col("as_of") >= updates.agg(F.min("as_of")).scalar()
    table.upsert(
        history.filter_newer_than_stored(
            updates, table.versions(near=updates).filter(is_recent)
        )
    )
    return table.read()


def quarantine_bars(
    archive: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid bars to the clean table and invalid bars, with a reject reason, to quarantine.

    Returns the quarantine table. Every input row is written to exactly one of the two tables.
    """
    validated = with_reject_reason(archive)
    is_valid = col("reason").isNull()
    parquet.write(validated.filter(is_valid).drop("reason"), clean_path)
    return parquet.overwrite_table(validated.filter(~is_valid), quarantine_path)
