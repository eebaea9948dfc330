"""Jobs that build and maintain stored feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from barmill.functions.times import trade_month
from barmill.operators import narrowing, refresh
from barmill.operators.bars import select_dated_bars
from barmill.operators.features import DEFAULT_FEATURE_SPEC, FeatureSpec, feature_table
from barmill.runtime import materialize, create_local_df
from barmill.schemas import BAR_COLUMNS, MONTH
from barmill.sources import parquet
from barmill.sources.commits import CommitLog, UpsertTable


def build_feature_table(
    bars_df: DataFrame, folder: str, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Compute features and overwrite the table at ``folder`` using :func:`store_by_month`.

    Prices move in ticks, so bars with similar closes often share prices, averages and returns.
    Sorting each file by close clusters these repeated values, which improves compression.
    """
    features_df = feature_table(bars_df, replace(spec, batched=True))
    return store_by_month(features_df, folder, file_order=["close"])


def store_by_month(
    df: DataFrame, folder: str, file_order: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table partitioned by ``trade_month`` and return a scan of it."""
    with_month_df = df.withColumn(MONTH, trade_month())
    output_df = (
        with_month_df.sortWithinPartitions(MONTH, *file_order)
        if file_order
        else with_month_df
    )
    return parquet.overwrite_table(output_df, folder, MONTH, parquet.DENSE)


def write_downcast_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` with the narrowest numeric types that fit, and return the downcast plan."""
    plan = narrowing.plan_downcasts(df)
    parquet.write(narrowing.apply_downcasts(df, plan), folder)
    return create_local_df(df.sparkSession, plan, narrowing.DOWNCAST_PLAN_SCHEMA)


class IncrementalFeatureTable:
    """A stored feature table that upserts new, late and corrected bars without a full rebuild.

    Each row has ``added_in``, the zero-based number of the update that first inserted its bar. A
    small table of closes per ticker and month determines which partitions an update must read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
    ) -> None:
        self.spec = spec
        self.folder = CommitLog(spark, folder)
        schema = f"{spec.schema}, added_in int"
        self.table = UpsertTable(
            self.folder, "features", schema, BAR_COLUMNS, trade_month()
        )
        self._closes = UpsertTable(
            self.folder, "closes", refresh.MONTHLY_CLOSES, refresh.MONTH_KEY
        )

    def read(self) -> DataFrame:
        """Return the feature table for all bars received so far."""
        return self.table.read()

    def update(self, bars_df: DataFrame, label: str | None = None) -> None:
        """Upsert the feature rows added or changed by ``bars_df``. Updates are idempotent."""
        incoming_df = select_dated_bars(bars_df)
        with self.folder.commit(label) as head:
            update_no = head.n_commits
            closes_df = self._closes.read(near=incoming_df)
            if update_no == 0:
                updates_df = feature_table(
                    incoming_df, self.spec, n_buckets=head.n_buckets
                )
                updates_df = updates_df.withColumn("added_in", lit(update_no))
            else:
                existing_df = self._known_bars(
                    refresh.months_near(closes_df, incoming_df, self.spec)
                )
                updates_df = refresh.changed_feature_rows(
                    existing_df, incoming_df, update_no, self.spec, head.n_buckets
                )
            written_df = self.table.merge(head, updates_df, by_bucket=True)
            new_bars_df = written_df.filter(col("added_in") == update_no)
            self._closes.merge(head, refresh.monthly_closes(new_bars_df, closes_df))

    def _known_bars(self, months_df: DataFrame) -> DataFrame:
        """Return the stored bars for the given ticker-months.

        Filtering to each bar's first version deduplicates without a shuffle.
        """
        months_df = materialize(months_df, "affected-months")
        versions_df = self.table.versions(
            near=months_df.withColumnRenamed(MONTH, "date")
        )
        first_versions_df = versions_df.filter(
            coalesce("changed_in", "added_in") == col("added_in")
        )
        bars_df = first_versions_df.select(*BAR_COLUMNS, "added_in", trade_month())
        return bars_df.join(months_df, refresh.MONTH_KEY, "left_semi").drop(MONTH)
