"""Deduplicate archived and fetched bars to one current bar per ticker and day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from barmill.functions.times import trade_date
from barmill.operators.bars import select_dated_bars
from barmill.operators.quotes import explode_bars
from barmill.operators.rows import sift, union_by_name
from barmill.operators.series import aggregate_series
from barmill.schemas import BAR_COLUMNS, MEASURES, SERIES_SCHEMA, SERIES_COLUMNS

DAY_KEY = ("ticker", "trade_date")
HISTORY_SCHEMA = f"ticker string, trade_date date, {SERIES_SCHEMA}, as_of timestamp, response_id bigint"


def get_latest_arrival_per_day(
    bars: DataFrame, count_column: str, by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the most recently landed row per ticker and day, with the group's row count.

    Ties are broken by the later bar time, then by the greater measures. Supports streaming
    DataFrames. Besides the ticker, ``by`` may include columns that are functionally dependent on it.
    """
    return _aggregate_latest_arrival(bars, by, {count_column: F.count("*")})


def compute_daily_upserts(
    stored: DataFrame, incoming: DataFrame, n_buckets: int
) -> DataFrame:
    """Return the most recently landed bar and ``n_received`` for each ticker and day in ``incoming``.

    ``stored`` holds earlier results. Superseded rows in it are harmless, as they never have a
    later arrival or a higher count than the current row.
    """
    existing, _ = sift(stored, incoming, ["ticker", col("date").cast("date")])
    candidates = union_by_name(
        [incoming, existing.select(*incoming.columns, "n_received")]
    )
    n_new = count_if(col("n_received").isNull())
    counts = {
        "n_new": n_new,
        "n_received": n_new + coalesce(F.max("n_received"), lit(0)),
    }
    tickers = incoming.select("ticker").union(stored.select("ticker"))
    daily = aggregate_series(
        candidates,
        lambda df, by: _aggregate_latest_arrival(df, by, counts),
        n_buckets,
        sized_by=tickers,
    )
    return daily.filter("n_new > 0").drop("n_new")


def get_current_daily_bars(
    archive: DataFrame, by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Deduplicate the archive to one bar per ticker and day, keeping the latest arrival."""
    bars = select_dated_bars(
        archive, "landed_at", *(name for name in by if name != "ticker")
    )
    return get_latest_arrival_per_day(bars, "n_rows", by).drop("n_rows")


def get_current_daily_bars_with_versions(archive: DataFrame) -> DataFrame:
    """Return :func:`get_current_daily_bars` plus ``n_versions``, the day's distinct bar count."""
    versions = select_dated_bars(archive, "landed_at").groupBy(*BAR_COLUMNS)
    return get_latest_arrival_per_day(
        versions.agg(F.max("landed_at").alias("landed_at")), "n_versions"
    )


def archived_history(archive: DataFrame, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Return the archive's current bars in the history schema."""
    current = get_current_daily_bars(archive, by).withColumnRenamed(
        "landed_at", "as_of"
    )
    return current.withColumn("response_id", lit(None).cast("bigint"))


def build_history_from_responses(classified: DataFrame) -> DataFrame:
    """Return the most recently fetched bar per ticker and day in the history schema."""
    bars = explode_bars(classified, "fetched_at").filter(col("date").isNotNull())
    as_of = col("fetched_at").alias("as_of")
    latest = F.max(struct(as_of, "response_id", "date", "bar_no", *MEASURES))
    bar_fields = [f"bar.{name}" for name in (*SERIES_COLUMNS, "as_of", "response_id")]
    return (
        bars.groupBy("ticker", trade_date())
        .agg(latest.alias("bar"))
        .select(*DAY_KEY, *bar_fields)
    )


def filter_newer_than_stored(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep fetched bars that have no stored bar for their ticker and day, or are newer than it.

    Archived bars have no response id, so a fetched bar takes precedence on equal ``as_of``. A bar
    is never newer than itself, which makes applying a response idempotent.
    """

    def version_key(alias: str) -> Column:
        return struct(f"{alias}.as_of", f"{alias}.response_id")

    same_day = [col(f"fetched.{name}") == col(f"stored.{name}") for name in DAY_KEY]
    is_not_newer = [*same_day, version_key("stored") >= version_key("fetched")]
    return fetched.alias("fetched").join(
        stored.alias("stored"), is_not_newer, "left_anti"
    )


def _aggregate_latest_arrival(
    bars: DataFrame, by: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    daily = bars.groupBy(*by, trade_date()).agg(
        F.max(struct("landed_at", *SERIES_COLUMNS)).alias("bar"),
        *[count.alias(name) for name, count in counts.items()],
    )
    bar_fields = [f"bar.{name}" for name in (*SERIES_COLUMNS, "landed_at")]
    return daily.select(*DAY_KEY, *bar_fields, *counts)
