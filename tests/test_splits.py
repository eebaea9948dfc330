"""Tests for date-based train/validation splits, fold assignment and training data downcasting."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from barmill import schemas
from barmill.errors import InsufficientHistoryError
from barmill.operators.narrowing import find_smallest_type
from barmill.operators.splits import SplitConfig, TrainingData
from barmill.plans.features import store_by_month, write_downcast_table
from barmill.queries import inputs
from barmill.queries.splits import fold_design_matrix
from barmill.runtime import session_settings
from tests import market
from tests.compare import assert_same_rows


def make_training_data(spark, n_days, **rule):
    """Build training data with two complete rows per day, at different times.

    One extra day at the end has a single row with a null target.
    """
    rows = [(*bar, 1.0, 2.0) for bar in market.make_series("A", [1] * n_days)]
    rows += [("B", row[1].replace(hour=16), *row[2:]) for row in rows]
    rows += [("A", market.day(n_days), *rows[0][2:-1], None)]
    features_df = spark.createDataFrame(
        rows, f"{schemas.BARS_SCHEMA}, signal double, target double"
    )
    return TrainingData(features_df, SplitConfig(**rule))


def test_days_are_split_and_assigned_to_folds_round_robin(spark):
    data = make_training_data(spark, 170)
    assert [day.split for day in data.days] == ["skip"] * 100 + ["train"] * 10 + [
        "valid"
    ] * 60
    assert [day.date_idx for day in data.days if day.omitted_fold == 0] == [101, 106]
    assert sorted(data.fold_sizes().collect()) == [
        (fold, 8, 16, 4, 120) for fold in range(5)
    ]
    matrix_df = data.design_matrix()
    assert dict(matrix_df.groupBy("split").count().collect()) == {
        "train": 4 * 20,
        "valid": 5 * 120,
    }
    assert data.features == ["signal"]


def test_reading_split_prunes_month_partitions(spark, tmp_path):
    bars_df = spark.createDataFrame(
        market.make_series("A", [1] * 200), schemas.BARS_SCHEMA
    )
    validation_df = TrainingData(store_by_month(bars_df, str(tmp_path))).rows("valid")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = validation_df._jdf.queryExecution().executedPlan().toString()
    (filters,) = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert (
        ">= 2018-08-01" in filters
        and "<= 2018-10-01" in filters
        and validation_df.count() == 60
    )


def test_minimum_history_gives_every_fold_a_training_day(spark):
    fold_sizes_df = make_training_data(spark, 162).fold_sizes().orderBy("fold")
    assert [row.n_train_days for row in fold_sizes_df.collect()] == [1, 1, 2, 2, 2]
    with pytest.raises(
        InsufficientHistoryError, match="found 161 trading days .* at least 162"
    ):
        make_training_data(spark, 161)


def test_split_config_accepts_custom_values_and_rejects_invalid_ones(spark):
    data = make_training_data(spark, 5, skip_days=0, valid_days=2, n_folds=2)
    assert [day.omitted_fold for day in data.days] == [0, 1, 0, None, None]
    for invalid_kwargs in ({"valid_days": 0}, {"n_folds": 1}, {"skip_days": -1}):
        with pytest.raises(ValueError):
            SplitConfig(**invalid_kwargs)


@pytest.mark.parametrize(
    ("lowest", "highest", "is_integer", "expected"),
    [
        (-127, 126, True, "tinyint"),
        (0, 127, True, "smallint"),
        (-128, 0, True, "smallint"),
        (0, 32_767, True, "int"),
        (-(2**31) + 1, 2**31 - 2, True, "int"),
        (0, 2**31 - 1, True, "bigint"),
        (-3e38, 3e38, False, "float"),
        (-4e38, 0, False, "double"),
    ],
)
def test_smallest_type_strictly_contains_value_range(
    lowest, highest, is_integer, expected
):
    assert find_smallest_type(lowest, highest, is_integer) == expected


@pytest.mark.parametrize(
    ("volume", "volume_type"), [(2.0**24 + 1, "int"), (0.5, "float")]
)
def test_downcast_table_schema_matches_plan(spark, tmp_path, volume, volume_type):
    schema = "ticker string, close double, volume double, huge double, number bigint"
    source_df = spark.createDataFrame(
        [("A", 0.1, volume, 1e39, 7), ("B", *[None] * 4)], schema
    )
    plan_df = write_downcast_table(source_df, str(tmp_path / "narrow"))
    downcast_df = spark.read.parquet(str(tmp_path / "narrow"))
    expected_types = {
        "close": "float",
        "volume": volume_type,
        "huge": "double",
        "number": "tinyint",
    }
    assert dict(plan_df.select("column_name", "new_type").collect()) == expected_types
    assert dict(downcast_df.dtypes[1:]) == expected_types
    assert sorted(downcast_df.collect()) == [
        ("A", np.float32(0.1), volume, 1e39, 7),
        ("B", *[None] * 4),
    ]


def test_design_matrix_does_not_read_materialized_features(spark, tmp_path):
    bars_df = spark.createDataFrame(market.random_walk("A", 230), schemas.BARS_SCHEMA)
    archive_df = bars_df.withColumn("landed_at", timestamp_seconds(lit(0)))
    archive_df.write.parquet(str(tmp_path / "daily_bars.parquet"))
    matrix_df = fold_design_matrix(spark, str(tmp_path))
    assert {path.split("/")[-2] for path in matrix_df.inputFiles()} == {
        "daily_bars.parquet"
    }
    assert_same_rows(
        matrix_df, inputs.build_training_data(spark, str(tmp_path)).design_matrix()
    )


def test_reading_materialized_training_rows_prunes_columns(spark, tmp_path, capsys):
    bars_df = spark.createDataFrame(market.random_walk("A", 230), schemas.BARS_SCHEMA)
    archive_df = bars_df.withColumn("landed_at", timestamp_seconds(lit(0)))
    archive_df.write.parquet(str(tmp_path / "daily_bars.parquet"))
    inputs.build_training_data(spark, str(tmp_path)).rows("valid").select(
        "target"
    ).explain()
    (read_schema,) = re.findall(r"ReadSchema: (.*)", capsys.readouterr().out)
    assert read_schema == "struct<date:timestamp_ntz,target:double>"
