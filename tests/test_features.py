"""Tests for features against hand-computed and reference values, and for skew handling."""

from __future__ import annotations

import math
import re
import statistics
from dataclasses import replace
from datetime import UTC

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    timestamp_seconds,
    xxhash64,
)

from barmill import schemas
from barmill.functions import indicators
from barmill.operators import features, series
from barmill.operators.features import FEATURE_NAMES, FeatureSpec, feature_table
from barmill.operators.nightly import compute_nightly_features
from barmill.operators.rows import with_global_position
from barmill.plans.features import build_feature_table
from barmill.runtime import session_settings
from barmill.sources import tables
from tests import market
from tests.compare import assert_same_rows

# For closes 101, 102, ...: (first non-null row, value in row 50). Row numbers are 1-based.
RAMP_EXPECTED_FEATURES = {
    "return_1d": (2, 0.006711409),
    "return_5d": (6, 0.034482759),
    "return_21d": (22, 0.162790698),
    "volatility_5d": (6, 0.000073184),
    "volatility_21d": (22, 0.000322487),
    "sma_5": (5, 148),
    "sma_21": (21, 140),
    "sma_50": (50, 125.5),
    "distance_sma5": (5, 0.013513514),
    "distance_sma21": (21, 0.071428571),
    "rsi": (14, 100),
    "volume_sma_21": (21, 40_000),
    "volume_ratio": (21, 1.25),
    "hl_ratio": (1, 0.02),
    "target": (1, 0.033333333),
}


def collect_columns(spark, bars, compute=feature_table):
    df = compute(spark.createDataFrame(bars, schemas.BARS_SCHEMA)).orderBy(
        *series.oldest_first()
    )
    return df.toArrow().to_pydict()


def reference_features(bars):
    """Compute the features and label for one ticker row by row in pure Python."""
    distinct_bars = {
        (
            bar[1],
            *[
                value if value is None or math.isfinite(value) else None
                for value in bar[2:]
            ],
        )
        for bar in bars
    }
    sorted_bars = sorted(
        distinct_bars, key=lambda bar: [(value is None, value or 0) for value in bar]
    )
    _, _, highs, lows, closes, volumes = zip(*sorted_bars)
    close_histories = [
        [close for close in closes[: i + 1] if close is not None]
        for i in range(len(closes))
    ]
    filled_closes = {
        i: history[-1] for i, history in enumerate(close_histories) if history
    }

    def ratio(numerator, denominator, offset=0):
        return (
            numerator / denominator - offset
            if numerator is not None and denominator
            else None
        )

    def rolling(agg_func, values, i, n):
        frame = values[max(i + 1 - n, 0) : i + 1]
        return agg_func(frame) if len(frame) == n and None not in frame else None

    returns = [
        ratio(filled_closes.get(i), filled_closes.get(i - 1), 1)
        for i in range(len(closes))
    ]
    deltas = [0 if None in (a, b) else b - a for a, b in zip([None, *closes], closes)]
    for i, close in enumerate(closes):
        means = [rolling(statistics.fmean, closes, i, n) for n in (5, 21, 50)]
        mean_volume = rolling(statistics.fmean, volumes, i, 21)
        yield [
            *[
                ratio(filled_closes.get(i), filled_closes.get(i - n), 1)
                for n in (1, 5, 21)
            ],
            *[rolling(statistics.stdev, returns, i, n) for n in (5, 21)],
            *means,
            *[ratio(close, mean, 1) for mean in means[:2]],
            rolling(
                lambda xs: ratio(100 * sum(x for x in xs if x > 0), sum(map(abs, xs))),
                deltas,
                i,
                14,
            ),
            mean_volume,
            ratio(volumes[i], mean_volume),
            None if None in (highs[i], lows[i]) else ratio(highs[i] - lows[i], close),
            ratio(filled_closes.get(i + 5), filled_closes.get(i), 1),
        ]


@pytest.fixture(scope="module")
def uneven(spark):
    """Return bars with skewed series lengths and null gaps that span several segments."""
    bars = market.random_walk("LONG", 500, dirt=0.03) + market.random_walk(
        "MID", 130, dirt=0.2
    )
    bars += market.make_series(
        "GAPS", [None] * 70 + [1, 2, 3] * 25 + [None] * 180 + [4] + [None] * 90
    )
    return spark.createDataFrame(
        bars + market.make_series("TINY", [1, 2]), schemas.BARS_SCHEMA
    )


def test_warm_up_periods_and_values_for_linear_prices(spark):
    bars = [
        ("A", market.day(i), 99.0 + i, 101.0 + i, 98.0 + i, 100.0 + i, 1e3 * i)
        for i in range(1, 61)
    ]
    columns = collect_columns(spark, bars)
    assert list(columns) == [*schemas.BAR_COLUMNS, *RAMP_EXPECTED_FEATURES]
    for name, (first_row, expected) in RAMP_EXPECTED_FEATURES.items():
        non_null_rows = [
            row for row, value in enumerate(columns[name], start=1) if value is not None
        ]
        assert non_null_rows == list(
            range(first_row, 56 if name == "target" else 61)
        ), name
        assert columns[name][49] == pytest.approx(expected, abs=1e-9), name


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([10, 11] * 7 + [10], [700 / 13, 50]),
        (range(30, 15, -1), [0, 0]),
        ([7] * 15, [None, None]),
    ],
)
def test_rsi_values_and_edge_cases(spark, closes, expected):
    assert collect_columns(spark, market.make_series("A", closes))["rsi"][
        13:
    ] == pytest.approx(expected)


def test_forward_fills_gaps_only_when_enabled(spark):
    bars = market.make_series("A", [None, 10, None, 12])
    unfilled = collect_columns(
        spark, bars, lambda df: feature_table(df, FeatureSpec(fill_gaps=False))
    )
    assert collect_columns(spark, bars)["return_1d"] == pytest.approx(
        [None, None, 0, 0.2]
    )
    assert unfilled["return_1d"] == [None] * 4
    assert collect_columns(spark, bars, features.forward_filled_closes)[
        "bars_stale"
    ] == [None, 0, 1, 0]


def test_features_match_reference_on_dirty_bars(spark):
    bars = market.random_walk("A", 400, dirt=0.04)
    columns = collect_columns(spark, bars)
    for name, expected in zip(
        RAMP_EXPECTED_FEATURES, zip(*reference_features(bars)), strict=True
    ):
        assert columns[name] == pytest.approx(list(expected), abs=1e-9), name


@pytest.mark.parametrize("max_rows", [100, 480])
@pytest.mark.parametrize(
    "compute",
    [
        feature_table,
        features.forward_filled_closes,
        features.rsi_components,
        lambda df: feature_table(
            df, FeatureSpec((70,), (3,), (4,), (), 2, 2, horizon=30)
        ),
    ],
)
def test_segmenting_long_series_preserves_results(spark, uneven, compute, max_rows):
    expected_df = compute(uneven)
    with session_settings(spark, {series.MAX_ROWS_SETTING: max_rows}):
        assert_same_rows(compute(uneven.repartition(7)), expected_df)


def test_segments_only_skewed_tickers_regardless_of_their_count(
    spark, uneven, monkeypatch
):
    expected_df = feature_table(uneven)
    with session_settings(spark, {series.MAX_ROWS_SETTING: 100}):
        n_short = series._split_skewed_tickers(uneven).short.count()
        monkeypatch.setattr(series, "_MAX_NAMED_TICKERS", 1)
        assert series._split_skewed_tickers(uneven).short.count() == n_short > 0
        assert_same_rows(feature_table(uneven), expected_df)


def test_skewed_ticker_with_identical_timestamps_spans_partitions(spark):
    measures = [col("id").cast("double").alias(name) for name in schemas.MEASURES]
    date_col = lit("2019-01-02").cast("timestamp_ntz").alias("date")
    bars_df = spark.range(40_000).select(
        lit("HOT").alias("ticker"), date_col, *measures
    )
    with session_settings(spark, {series.MAX_ROWS_SETTING: 8_000}):
        by_partition = (
            feature_table(bars_df)
            .withColumn("task", spark_partition_id())
            .groupBy("task")
        )
        partition_sizes = [
            row[1] for row in by_partition.agg(count("sma_50")).collect()
        ]
    assert sum(partition_sizes) == 40_000 - 49 and max(partition_sizes) <= 10_000


def test_unskewed_series_use_one_shuffle_and_one_sort(spark, dirty_dir, capsys):
    feature_table(tables.daily_bars(spark, dirty_dir)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)
    assert "landed_at" not in plan and "Python" not in plan


def test_latest_features_match_last_rows_of_full_table(uneven):
    last_row = max_by(struct(*FEATURE_NAMES), "date").alias("row")
    last_rows_df = feature_table(uneven).groupBy("ticker").agg(last_row)
    assert_same_rows(
        features.compute_latest_features(uneven).select("ticker", *FEATURE_NAMES),
        last_rows_df.select("ticker", "row.*"),
    )


def test_point_in_time_features_use_only_bars_landed_before_as_of(spark):
    early, late = (market.day(n).replace(tzinfo=UTC) for n in (10, 20))
    landing_times = [
        market.day(5).replace(tzinfo=UTC),
        early,
        market.day(5).replace(tzinfo=UTC),
    ]
    rows = [
        (*bar, landed_at)
        for bar, landed_at in zip(market.make_series("A", [10, 16, 20]), landing_times)
    ]
    archive_df = spark.createDataFrame(rows, schemas.DAILY_BARS_SCHEMA)
    features_df = features.compute_point_in_time_features(archive_df, [late, early])
    assert [row.return_1d for row in features_df.orderBy("as_of").collect()] == [
        1.0,
        0.25,
    ]


def test_global_positions_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        indexed_df = with_global_position(
            spark.range(5_000).repartition(5), [desc("id")]
        )
    assert len(indexed_df.inputFiles()) > 1
    assert (
        indexed_df.count() == indexed_df.filter("position = 4999 - id").count() == 5_000
    )


def test_spec_rejects_distance_without_matching_moving_average():
    with pytest.raises(ValueError, match="moving average"):
        FeatureSpec(distances=(7,))


@pytest.mark.parametrize("task_rows", [4, 750_000])
def test_nightly_labels_include_late_arriving_bars(spark, monkeypatch, task_rows):
    monkeypatch.setattr("barmill.runtime.SORT_TASK_ROWS", task_rows)
    bars = market.make_series("A", range(1, 9))
    late_landed_at = market.day(30).replace(tzinfo=UTC)
    rows = [(*bar, bar[1].replace(tzinfo=UTC)) for bar in bars[:1] + bars[2:]]
    rows += [(*bar, late_landed_at) for bar in bars[:3]]
    nightly_df = compute_nightly_features(
        spark.createDataFrame(rows, schemas.DAILY_BARS_SCHEMA)
    ).orderBy("date")
    actual = nightly_df.toArrow().to_pydict()
    assert actual["close"] == [1, 3, 4, 5, 6, 7, 8] and actual["return_1d"][:2] == [
        None,
        2,
    ]
    assert actual["target"] == pytest.approx([5, 8 / 3 - 1, *[None] * 5])


def test_partition_count_scales_with_input_size(spark, monkeypatch, capsys):
    monkeypatch.setattr("barmill.runtime.SORT_TASK_ROWS", 1_000)
    measures = [col("id").cast("double").alias(name) for name in schemas.MEASURES]
    date_col = timestamp_seconds("id").cast("timestamp_ntz").alias("date")
    ticker_col = (col("id") % 2_000).cast("string").alias("ticker")
    features_df = feature_table(
        spark.range(20_000).select(ticker_col, date_col, *measures)
    )
    features_df.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    partition_sizes = [
        row[1] for row in features_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1_500


def test_moving_average_detects_full_frames_with_running_counts(spark, capsys):
    values = [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0, math.inf, -math.inf]
    df = spark.createDataFrame(enumerate(values), "place int, value double")
    window = Window.partitionBy(col("place") < 0).orderBy("place")
    means_df = df.select("place", indicators.moving_average(col("value"), window, 3))
    expected = [None, None, 2, None, None, None, 6, math.inf, math.nan]
    assert [mean for _, mean in sorted(means_df.collect())] == pytest.approx(
        expected, nan_ok=True
    )
    means_df.explain()
    frame_starts = re.findall(
        r"count\(value.*?RowFrame, ([\w-]+)", capsys.readouterr().out
    )
    assert set(frame_starts) == {"unboundedpreceding"}


def test_stored_table_is_lossless_and_smaller_than_plain_zstd(spark, tmp_path):
    def random_ticks(salt, limit):
        return pmod(xxhash64("id", lit(salt)), lit(limit))

    # Synthetic bars: 100 tickers, each with 400 hourly prices in whole cents, all in one month.
    ticker_id = col("id") % 100
    hour = floor(col("id") / 100)
    bars_df = spark.range(40_000).select(
        ticker_id.cast("string").alias("ticker"),
        timestamp_seconds((hour + 24) * 3_600).cast("timestamp_ntz").alias("date"),
        *[
            ((500 + 7 * ticker_id + random_ticks(name, 60)) / 100).alias(name)
            for name in schemas.MEASURES
        ],
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        stored_df = build_feature_table(bars_df, str(tmp_path / "stored")).drop(
            schemas.MONTH
        )
        plain_writer = feature_table(bars_df).write.option(
            "parquet.enable.dictionary", False
        )
        plain_writer.parquet(str(tmp_path / "plain"), compression="zstd")
    (stored_file,), (plain_file,) = (
        (tmp_path / name).rglob("*.parquet") for name in ("stored", "plain")
    )
    assert stored_file.stat().st_size < 0.98 * plain_file.stat().st_size
    assert (
        stored_df.count() == 40_000
        and feature_table(bars_df).exceptAll(stored_df).isEmpty()
    )


@pytest.mark.parametrize(
    ("spec", "batch_rows", "max_rows"),
    [
        (FeatureSpec(), 10_000, series.DEFAULT_MAX_ROWS),
        (FeatureSpec(), 17, 100),
        (FeatureSpec((2,), (1, 3), (1, 70), (1,), 1, 2, fill_gaps=False), 64, 480),
    ],
)
def test_batched_features_exactly_match_window_features(
    spark, uneven, spec, batch_rows, max_rows
):
    # Synthetic edge cases: closes whose returns overflow, and constant closes.
    edge_cases = market.make_series(
        "WILD", [1e-300, 1e300, 0.0] * 30
    ) + market.make_series("FLAT", [0.1] * 90)
    bars_df = uneven.select(*schemas.BAR_COLUMNS).union(
        spark.createDataFrame(edge_cases, schemas.BARS_SCHEMA)
    )
    expected = feature_table(bars_df, spec).collect()
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    with session_settings(spark, {series.MAX_ROWS_SETTING: max_rows, **arrow_conf}):
        actual = feature_table(bars_df, replace(spec, batched=True)).collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_build_feature_table_avoids_sliding_windows(uneven, monkeypatch, capsys):
    monkeypatch.setattr(
        "barmill.plans.features.store_by_month", lambda df, *_, **__: df
    )
    build_feature_table(uneven, "unused").explain()
    frame_starts = re.findall(
        r"(?:sum|stddev_samp)\(.*?RowFrame, ([\w-]+)", capsys.readouterr().out
    )
    assert not frame_starts
