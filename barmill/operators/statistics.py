"""Summary statistics of feature columns. Only partial aggregates and sketches are shuffled."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from barmill.functions.numeric import clamp, sample_stddev
from barmill.functions.times import trade_date
from barmill.runtime import ship_package
from barmill.schemas import TRAIN, VALID

RETURN_PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def compute_column_ranges(df: DataFrame) -> DataFrame:
    """Return one row per numeric column with its non-null count, null count, min and max."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            (count("*") - count(name)).alias("n_missing"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in get_numeric_columns(df)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def compute_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's train-to-validation mean shift, in training standard deviations."""
    moments = []
    for split in (TRAIN, VALID):
        value = when(col("split") == split, col("value"))
        moments += [
            avg(value).alias(f"{split}_mean"),
            sample_stddev(value).alias(f"{split}_std"),
        ]
    shift = try_divide(col("valid_mean") - col("train_mean"), "train_std")
    return _aggregate_per_column(df, columns, *moments).withColumn("shift", shift)


def compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int = 256, accuracy: int = 5_000
) -> DataFrame:
    """Compute equal-frequency bin edges for each column, with a rank error of 1/``accuracy``."""
    probabilities = [edge_no / n_bins for edge_no in range(1, n_bins)]
    edges = percentile_approx("value", probabilities, accuracy).alias("edges")
    edges_df = _aggregate_per_column(df, columns, edges).select(
        col("column_name").alias("feature"),
        posexplode("edges").alias("edge_no", "edge"),
    )
    return edges_df.withColumn("edge_no", col("edge_no") + 1)


def compute_daily_return_percentiles(
    features_df: DataFrame,
    probabilities: Mapping[str, float] = RETURN_PERCENTILES,
    accuracy: int = 1_000,
) -> DataFrame:
    """Compute percentiles of each day's one-bar returns, with a rank error of 1/``accuracy``."""
    percentiles = percentile_approx("return_1d", list(probabilities.values()), accuracy)
    daily_df = (
        features_df.filter(col("return_1d").isNotNull())
        .groupBy(trade_date())
        .agg(count("*").alias("n_returns"), percentiles.alias("percentiles"))
    )
    percentile_columns = [
        col("percentiles")[i].alias(name) for i, name in enumerate(probabilities)
    ]
    return daily_df.select("trade_date", "n_returns", *percentile_columns)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations; null if either column is constant or has nulls.

    The first pass computes means and standard deviations. The second multiplies the standardized
    columns, which avoids precision loss when the means are large.
    """
    value = col("value")
    summary_df = _aggregate_per_column(
        df, columns, avg(value).alias("mean"), sample_stddev(value).alias("std")
    )
    moments = {row.column_name: row for row in summary_df.collect()}
    standardized = [
        try_divide(col(name) - moments[name].mean, lit(moments[name].std))
        for name in columns
    ]
    products_df = compute_cross_products(df, array(*standardized)).filter(
        col("i") < col("j")
    )
    column_names = lit(list(columns))
    coefficient = nanvl(try_divide("total", col("n_rows") - 1), lit(None))
    return products_df.select(
        column_names[col("i")].alias("column_a"),
        column_names[col("j")].alias("column_b"),
        "n_rows",
        clamp(coefficient, -1.0, 1.0).alias("correlation"),
    )


def compute_cross_products(df: DataFrame, vector: Column) -> DataFrame:
    """Sum ``vector[i] * vector[j]`` over ``n_rows`` rows as ``total``; NaN if either has a null.

    Each task computes the Gram matrix of its partition and shuffles one partial sum per index pair.
    """
    ship_package(df.sparkSession)
    partial_sums_df = df.select(vector.alias("vector")).mapInArrow(
        _partial_cross_products, "i bigint, j bigint, total double, n_rows bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("total", "n_rows")]
    return partial_sums_df.groupBy("i", "j").agg(*sums)


def _partial_cross_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total, n_rows = 0.0, 0
    for batch in batches:
        matrix = (
            batch["vector"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        total += np.einsum("ri,rj->ij", matrix, matrix)
        n_rows += len(batch)
    if n_rows:
        i, j = np.indices(total.shape).reshape(2, -1)
        row_counts = np.full(total.size, n_rows)
        yield pa.record_batch(
            {"i": i, "j": j, "total": total.ravel(), "n_rows": row_counts}
        )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Unpivot ``columns`` into ``value`` and apply ``aggregates``, one row per ``column_name``."""
    values = array(*[col(name).cast("double") for name in columns])
    unpivoted_df = df.select("*", posexplode(values).alias("column_no", "value"))
    summary_df = unpivoted_df.groupBy("column_no").agg(*aggregates)
    name = lit(list(columns))[col("column_no")]
    return summary_df.select(name.alias("column_name"), "*").drop("column_no")
