"""Point-in-time features for each ticker and past night, computed in one pass over the archive.

As long as bars arrive in order, each night's series is a prefix of the next night's, so one window
covers many nights. Only a late-arriving bar changes history. It starts a new segment (``era``) for
its ticker, into which the lookback bars are replicated. The cost therefore scales with the number
of late arrivals rather than the number of nights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    floor,
    greatest,
    lead,
    unix_seconds,
)

from barmill.functions.times import trade_date
from barmill.operators.bars import select_dated_bars
from barmill.operators.features import (
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
    feature_table,
    select_lookback_bars,
)
from barmill.operators.rows import repartition_for_sort
from barmill.operators.series import oldest_first
from barmill.runtime import materialize
from barmill.schemas import BAR_COLUMNS
from barmill.sources.parquet import DENSE

_SECONDS_PER_DAY = 86_400


def compute_nightly_features(
    archive: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Compute features for the last bar per ticker and day that had landed by midnight UTC.

    The features use only rows that had landed by that cutoff, while ``target`` is computed from
    the full archive.
    """
    landing_day = date_from_unix_date(
        floor(unix_seconds("landed_at") / _SECONDS_PER_DAY)
    )
    landed = select_dated_bars(archive, "landed_at")
    landed = landed.withColumn("night", greatest(landing_day, trade_date()))
    bars = feature_table(landed, spec, least=["night"]).select(
        *BAR_COLUMNS, "night", "target"
    )
    bars = materialize(bars.withColumnRenamed("target", "outcome"), "nights", DENSE)
    # Only each night's lookback bars matter, so rows per ticker are now bounded by the number of days.
    lookback_bars = materialize(
        select_lookback_bars(bars, spec, ["night"], ["outcome"]), "night-ends", DENSE
    )
    # Each segment is at least as long as its windows, so size the partitions for the replicated rows.
    n_rows = 2 * lookback_bars.count()
    segments = _split_at_late_arrivals(
        repartition_for_sort(
            lookback_bars.select("ticker", "night", "date", "close"), n_rows, "ticker"
        ),
        spec,
    )

    is_needed = (col("night") <= col("last_night")) & (
        trade_date() >= col("oldest_day")
    )
    replicated = (
        repartition_for_sort(lookback_bars, n_rows, "ticker")
        .join(segments, "ticker")
        .filter(is_needed)
    )
    window = Window.partitionBy("ticker", "era").orderBy(*oldest_first())
    is_last_of_day = ~lead(trade_date()).over(window).eqNullSafe(trade_date())
    features = spec.add_columns(
        replicated.withColumn("ends_its_day", is_last_of_day), window
    )
    nightly = features.filter(
        col("ends_its_day") & (trade_date() >= col("first_night"))
    )
    return nightly.select(
        trade_date(), *BAR_COLUMNS, *spec.names, col("outcome").alias("target")
    )


def _split_at_late_arrivals(lookback_bars: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Split each ticker's nights into segments at late arrivals, with each one's lookback start day."""
    is_on_time = col("night") == trade_date()
    nights = lookback_bars.groupBy("ticker", "night").agg(
        bool_or(is_on_time).alias("has_bar"),
        count_if(~is_on_time).alias("n_late"),
        count_if(is_on_time & col("close").isNotNull()).alias("n_closes"),
        F.min(trade_date()).alias("first_day"),
    )

    def cumulative(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("ticker").orderBy("night"))

    running_totals = nights.select(
        "ticker",
        "night",
        "has_bar",
        cumulative(F.sum("n_late")).alias("era"),
        cumulative(F.min("first_day")).alias("first_day"),
        (cumulative(F.sum("n_closes")) - col("n_closes")).alias("closes_before"),
    )
    # On-time closes are visible on every later night, so enough of them will fill any lookback window.
    close_count_window = Window.partitionBy("ticker").orderBy("closes_before")
    before_lookback = close_count_window.rangeBetween(
        Window.unboundedPreceding, -spec.reach.before - 1
    )
    oldest_day = coalesce(F.max("night").over(before_lookback), "first_day")
    return (
        running_totals.filter("has_bar")
        .withColumn("oldest_day", oldest_day)
        .groupBy("ticker", "era")
        .agg(
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
            F.min("oldest_day").alias("oldest_day"),
        )
    )
