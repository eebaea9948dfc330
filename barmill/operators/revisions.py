"""Detect bar revisions between consecutive quote service responses for a ticker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    explode,
    get,
    greatest,
    lag,
    map_from_entries,
    map_keys,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from barmill.operators.rows import with_column_evaluated_once
from barmill.operators.series import WindowExtent, apply_series_window
from barmill.runtime import materialize
from barmill.schemas import MEASURES


def find_bar_revisions(classified_df: DataFrame) -> DataFrame:
    """Return the days added, removed or changed between each ticker's consecutive responses.

    Each response stays a single row with a map from day to measures, which avoids shuffling
    individual bars. Days before the start of either response are ignored, since they have only
    dropped out of the fetch window.
    """
    responses_df = materialize(_with_daily_measures(classified_df), "answers")

    def with_previous_id(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous_id", lag("response_id").over(window))

    order = ["fetched_at", "response_id"]
    pairs_df = apply_series_window(
        responses_df.select("ticker", *order),
        with_previous_id,
        WindowExtent(before=1),
        order,
    )
    old_df = responses_df.select(
        col("response_id").alias("previous_id"), col("days").alias("old")
    )
    new_df = responses_df.select("response_id", col("days").alias("new"))
    first_day = greatest(array_min(map_keys("old")), array_min(map_keys("new")))
    zipped_days = map_zip_with(
        "old", "new", lambda _, a, b: struct(a.alias("old"), b.alias("new"))
    )
    days_df = (
        pairs_df.join(old_df, "previous_id")
        .join(new_df, "response_id")
        .withColumn("first_day", first_day)
        .select("*", explode(zipped_days).alias("trade_date", "bar"))
    )
    old, new = col("bar.old"), col("bar.new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return days_df.filter(
        (col("trade_date") >= col("first_day")) & ~old.eqNullSafe(new)
    ).select(
        "response_id",
        "trade_date",
        "ticker",
        "previous_id",
        change_type.alias("change"),
        old["close"].alias("old_close"),
        new["close"].alias("new_close"),
    )


def _with_daily_measures(classified_df: DataFrame) -> DataFrame:
    """Return responses with dated bars, with ``days`` mapping each day to its latest measures."""

    def to_entry(bar: Column, index: Column) -> Column:
        measures = struct(*[bar[name].alias(name) for name in MEASURES])
        day = bar["date"].cast("date")
        return struct(day.alias("day"), bar["date"], index, measures.alias("measures"))

    dated_entries = F.filter(
        transform("bars", to_entry), lambda bar: bar["day"].isNotNull()
    )
    responses_df = with_column_evaluated_once(
        classified_df, "entries", sort_array(dated_entries)
    )
    latest_per_day = F.filter(
        "entries", lambda bar, i: ~bar["day"].eqNullSafe(get("entries", i + 1).day)
    )
    measures_by_day = map_from_entries(
        transform(latest_per_day, lambda bar: struct(bar.day, bar.measures))
    )
    return responses_df.filter(size("entries") > 0).select(
        "response_id", "ticker", "fetched_at", measures_by_day.alias("days")
    )
