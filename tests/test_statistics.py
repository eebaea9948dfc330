"""Tests for error bounds of approximate statistics and null results for constant columns."""

from __future__ import annotations

import numpy as np
import pytest

from barmill.functions.numeric import sample_stddev
from barmill.operators import bars, statistics
from barmill.operators.features import FEATURE_NAMES
from barmill.queries import archive, features, features_sql, splits, splits_sql
from barmill.sources import tables
from tests.compare import assert_same_rows, run_sql


def assert_quantiles_within_error(estimates, values, probabilities, rank_error):
    values = np.sort(values)
    estimates = np.array(estimates)
    probabilities = np.array(probabilities)
    min_ranks = values.searchsorted(estimates - 1e-9)
    max_ranks = values.searchsorted(estimates + 1e-9, "right")
    assert (np.diff(estimates) >= 0).all()
    assert (min_ranks <= (probabilities + rank_error) * len(values) + 1).all()
    assert (max_ranks >= (probabilities - rank_error) * len(values) - 1).all()


def test_bin_edges_are_within_rank_error(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    train_rows = run_sql(
        f"FROM ({splits_sql.PREPARE_TRAINING_DATA}) WHERE split = 'train'", data_dir
    )
    edges = splits.feature_bin_edges(spark, data_dir).toPandas()
    edges = edges.pivot(index="edge_no", columns="feature", values="edge")
    assert list(edges.index) == list(range(1, 256)) and set(edges) == set(FEATURE_NAMES)
    for name in FEATURE_NAMES:
        assert_quantiles_within_error(
            edges[name], train_rows[name].to_numpy(), edges.index / 256, 0.001
        )


def test_return_percentiles_are_within_rank_error(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    sql = f"""SELECT date::DATE, list(return_1d) FROM ({features_sql.FEATURE_TABLE})
              WHERE return_1d IS NOT NULL GROUP BY 1"""
    returns_by_date = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    percentile_rows = features.daily_return_percentiles(spark, data_dir).collect()
    assert sorted(row.trade_date for row in percentile_rows) == sorted(returns_by_date)
    for row in percentile_rows:
        assert row.n_returns == len(returns_by_date[row.trade_date])
        assert_quantiles_within_error(
            row[2:],
            returns_by_date[row.trade_date],
            [0.01, 0.25, 0.5, 0.75, 0.99],
            0.005,
        )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, sample_dirs
):
    data_dir = str(sample_dirs / "sf0.1")
    sql = """SELECT coalesce(month, 'all') AS period, count(*) AS n_rows,
                    count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, date::DATE)) AS days
             FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM daily_bars)
             WHERE date IS NOT NULL GROUP BY ROLLUP (month) ORDER BY period"""
    estimates_df = archive.approx_panel_counts(spark, data_dir)
    exact_counts = run_sql(sql, data_dir).to_pylist()
    for estimate, exact in zip(
        sorted(estimates_df.collect()), exact_counts, strict=True
    ):
        assert estimate[:2] == (exact["period"], exact["n_rows"])
        assert estimate[2:] == pytest.approx(
            (exact["tickers"], exact["days"]), rel=0.03
        )
    bars_df = tables.daily_bars(spark, data_dir)
    estimates_with_duplicates_df = bars.estimate_distinct_counts(
        bars_df.unionByName(bars_df).repartition(7)
    )
    assert_same_rows(
        estimates_with_duplicates_df.drop("n_rows"), estimates_df.drop("n_rows")
    )


def test_constant_columns_have_null_correlation_and_drift(spark):
    for n_rows in (30, 49, 77):
        constant_df = spark.range(n_rows, numPartitions=4).selectExpr(
            "rand(1) * 0 + 0.9 AS flat"
        )
        assert constant_df.agg(sample_stddev(constant_df.flat)).first()[0] == 0
    rows = [(1e12 + n, -2.0 * n, 0.1, "train" if n < 7 else "valid") for n in range(9)]
    df = spark.createDataFrame(rows, ["far", "falling", "flat", "split"]).repartition(3)
    correlations = statistics.compute_correlations(df, df.columns[:3]).collect()
    assert {row[:2]: row.correlation for row in correlations} == pytest.approx(
        {("far", "falling"): -1, ("far", "flat"): None, ("falling", "flat"): None}
    )
    shifts = {
        row[0]: row.shift
        for row in statistics.compute_drift(df, ["falling", "flat"]).collect()
    }
    assert shifts == pytest.approx(
        {"falling": -4.5 / np.std(range(7), ddof=1), "flat": None}
    )
