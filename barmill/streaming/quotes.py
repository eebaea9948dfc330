"""Streaming jobs that consume the feed of raw quote responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, max_by, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from barmill.operators import quotes
from barmill.schemas import BARS_SCHEMA
from barmill.sources.commits import AppendTable, CommitLog, UpsertTable
from barmill.streaming import feeds

_SECONDS_PER_WEEK = 604_800


class QuoteIngestJob:
    """Appends the bars of successful responses and a reject row per failed one, exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"response_id bigint, bar_no int, fetched_at timestamp, {BARS_SCHEMA}"
        self.folder = CommitLog(spark, folder)
        self._bars = AppendTable(self.folder, "bars", schema)
        self._rejects = AppendTable(self.folder, "rejects", quotes.OUTCOMES_SCHEMA)

    def start(
        self, responses: DataFrame, universe: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting responses for the tickers in ``universe``."""

        def append_batch(classified_df: DataFrame, label: str) -> None:
            with feeds.cached(classified_df), self.folder.commit(label) as head:
                listed_df = quotes.filter_listed_responses(classified_df, universe)
                self._bars.append(head, quotes.explode_bars(listed_df, "fetched_at"))
                self._rejects.append(
                    head, quotes.select_outcomes(listed_df.filter(~quotes.is_ok()))
                )

        return feeds.start(
            quotes.classify(responses).drop("body"), self.folder, append_batch, interval
        )

    def read(self) -> DataFrame:
        """Return the bars from all successful responses."""
        return self._bars.read()

    def rejects(self) -> DataFrame:
        """Return the failed responses with their outcome and detail."""
        return self._rejects.read()


class SnapshotRefreshJob:
    """Upserts each ticker's bars from its latest successful response, whatever the arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"response_id bigint, bar_no int, {BARS_SCHEMA}"
        self.table = UpsertTable(CommitLog(spark, folder), "bars", schema, ["ticker"])

    def start(
        self, responses: DataFrame, universe: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start refreshing the tickers in ``universe``. State holds one response per ticker."""
        successful_df = quotes.classify(responses).filter(quotes.is_ok())
        latest_response = max_by(
            struct("response_id", "outcome", "bars"), quotes.recency_key()
        )
        latest_df = (
            successful_df.groupBy("ticker")
            .agg(latest_response.alias("newest"))
            .select("ticker", "newest.*")
        )
        # Stateful streams get no skew join optimization, so join after the aggregation.
        bars = quotes.explode_bars(quotes.filter_listed(latest_df, universe))
        return feeds.start(
            bars, self.table.folder, self.table.upsert, interval, "update"
        )

    def read(self) -> DataFrame:
        """Return the stored bars with the ID of their source response."""
        return self.table.read()


class FetchHealthJob:
    """Maintains response and retry counts per 15-minute window and outcome."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "window_start timestamp, outcome string, n_responses bigint, n_retries bigint"
        key_columns = ["window_start", "outcome"]
        week = floor(unix_seconds("window_start") / _SECONDS_PER_WEEK)
        self.table = UpsertTable(
            CommitLog(spark, folder), "counts", schema, key_columns, week
        )

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start counting all responses, including those for tickers outside the universe."""
        counts = quotes.aggregate_fetch_health(quotes.classify(responses))
        return feeds.start(
            counts, self.table.folder, self.table.upsert, interval, "update"
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.table.read()
