"""Reconcile the ticker universe, the raw folder, fetched responses and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    unix_seconds,
    when,
)

from barmill.functions.csv_text import is_ticker_file, ticker_from_file_name
from barmill.functions.times import trade_date
from barmill.operators.history import DAY_KEY
from barmill.operators.quotes import classify, is_ok
from barmill.operators.rows import union_by_name
from barmill.schemas import MEASURES

_SECONDS_PER_DAY = 86_400


def compute_universe_coverage(
    universe: DataFrame, files: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return every ticker found in any source, with its coverage ``state``.

    A listed ticker is ``current`` if it had a successful response on the UTC day of the latest
    fetch, ``stale`` if it only has older data and ``missing`` if it has none. All other tickers
    are ``unlisted``. ``files`` must have ``file_name`` and ``modified_at`` columns.
    """

    def utc_day(timestamp_column: str) -> Column:
        return floor(unix_seconds(timestamp_column) / _SECONDS_PER_DAY)

    file_name = col("file_name")
    sources = [
        universe.select("ticker", lit(True).alias("listed")).dropna(),
        files.filter(is_ticker_file(file_name)).select(
            ticker_from_file_name(file_name).alias("ticker"), "modified_at"
        ),
        classify(responses).select(
            "ticker", when(is_ok(), col("fetched_at")).alias("ok_at")
        ),
    ]
    tickers = union_by_name(sources).groupBy("ticker")
    latest_day = responses.agg(F.max(utc_day("fetched_at"))).scalar()
    state = (
        when(~col("listed"), "unlisted")
        .when(utc_day("last_ok_at") == latest_day, "current")
        .when(coalesce("file_modified_at", "last_ok_at").isNotNull(), "stale")
        .otherwise("missing")
    )
    return tickers.agg(
        (count("listed") > 0).alias("listed"),
        F.max("modified_at").alias("file_modified_at"),
        F.max("ok_at").alias("last_ok_at"),
    ).withColumn("state", state)


def reconcile_days(folder_bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare the folder with the ``daily`` bars and count equal, different and missing days per ticker.

    Only tickers in the folder are reported. A day is equal only if all of the folder's bars for it
    match. Archive-only days are counted only within the date range of the ticker's file.
    """
    measures = struct(*MEASURES)
    day = col("trade_date")
    folder_days = (
        folder_bars.filter(col("date").isNotNull())
        .groupBy("ticker", trade_date())
        .agg(F.min(measures).alias("least"), F.max(measures).alias("greatest"))
    )
    joined = folder_days.join(
        daily.select(*DAY_KEY, measures.alias("kept")), list(DAY_KEY), "full"
    )
    in_folder = col("least").isNotNull()
    in_archive = col("kept").isNotNull()
    is_equal = (col("least") == col("kept")) & (col("greatest") == col("kept"))
    folder_day = when(in_folder, day)
    ticker_window = Window.partitionBy("ticker")
    date_range = F.min(folder_day).over(ticker_window), F.max(folder_day).over(
        ticker_window
    )
    days_in_range = joined.withColumn("in_span", day.between(*date_range)).filter(
        "in_span"
    )
    return days_in_range.groupBy("ticker").agg(
        count_if(is_equal).alias("n_equal"),
        count_if(~is_equal).alias("n_different"),
        count_if(~in_archive).alias("n_folder_only"),
        count_if(~in_folder).alias("n_archive_only"),
    )
