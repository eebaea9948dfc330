"""Tests for column expressions against hand-computed values."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from barmill.functions import numeric, times


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of values."""

    def apply_to_values(column_func, values, data_type):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_func(col("value"))).collect()]

    return apply_to_values


def test_finite_replaces_nan_and_infinity_with_null(apply):
    values = [1.5, 0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert apply(numeric.finite, values, "double") == [
        1.5,
        0.0,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_epoch_to_local_converts_to_exchange_time(apply):
    expected = {
        1760706000.0: datetime(2025, 10, 17, 10),
        1760666400.0: datetime(2025, 10, 16, 23),
        1550367000.0: datetime(2019, 2, 16, 23, 30),
        1550370600.0: datetime(2019, 2, 16, 23, 30),
        1520746200.0: datetime(2018, 3, 11, 2, 30),
        0.0: datetime(1969, 12, 31, 21),
        253402300799.0: datetime(9999, 12, 31, 20, 59, 59),
        253402300800.0: None,
        1760706000.5: None,
        -1.0: None,
        1e300: None,
        None: None,
    }
    assert apply(times.epoch_to_local, expected, "double") == list(expected.values())


def test_epoch_to_local_accepts_custom_time_zone(apply):
    tokyo_times = apply(
        lambda seconds: times.epoch_to_local(seconds, "Asia/Tokyo"), [0.0], "double"
    )
    assert tokyo_times == [datetime(1970, 1, 1, 9)]


def test_parse_bar_time_accepts_only_valid_times_in_supported_formats(apply):
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        "2018-03-11 02:30:00": datetime(2018, 3, 11, 2, 30),
    }
    invalid = [
        "2019-02-29",
        "2019-1-2",
        "2019-01-02T10:00:00",
        "2019-01-02 24:00:00",
        "2019-01-02 ",
    ]
    invalid += ["2019-01-02 10:00", "2019-01-02 10:00:60", "0000-01-01", "2019", ""]
    assert apply(times.parse_bar_time, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * 10,
    ]


def test_r2_is_weighted_and_uncentred(spark):
    df = spark.createDataFrame(
        [(1.5, 1.0, 1.0), (1.5, 2.0, 2.0), (2.0, 3.0, 1.0)], list("pyw")
    )
    weighted_r2, zero_weight_r2 = (
        numeric.uncentred_r2(df.p, df.y, w) for w in (df.w, df.w * 0)
    )
    assert tuple(df.agg(weighted_r2, zero_weight_r2).first()) == (
        pytest.approx(1 - 1.75 / 18),
        None,
    )


def test_correlation_with_constant_column_is_null(spark):
    df = spark.createDataFrame(
        [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, 0.1)], list("abc")
    )
    result = df.agg(
        numeric.pearson_corr(df.a, df.b), numeric.pearson_corr(df.a, df.c)
    ).first()
    assert tuple(result) == (pytest.approx(-1), None)
