"""Numeric expressions that return null for invalid or undefined values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    covar_samp,
    lit,
    size,
    stddev_samp,
    try_divide,
    when,
)

# Avoids division by zero in R squared when every label is zero.
R2_EPSILON = 1e-38


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def relative_change(new: Column, old: Column) -> Column:
    """Return ``new / old - 1``; null when ``old`` is zero."""
    return try_divide(new, old) - 1


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value) / size(values)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean; null when the weights sum to zero."""
    return try_divide(F.sum(value * weight), F.sum(weight))


def mean_squared_error(prediction: Column, target: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean squared error."""
    error = prediction - target
    return weighted_mean(error * error, weight)


def uncentred_r2(prediction: Column, target: Column, weight: Column) -> Column:
    """Aggregate function: return R squared relative to a baseline that always predicts zero.

    The label's mean is not subtracted, because the mean return is unknown at prediction time.
    """
    baseline_mse = weighted_mean(target * target, weight) + R2_EPSILON
    return 1 - mean_squared_error(prediction, target, weight) / baseline_mse


def sample_stddev(value: Column) -> Column:
    """Aggregate function: return the sample standard deviation, exactly zero for constant input.

    Merging partial aggregates can leave rounding error that would defeat zero-divisor checks.
    """
    return stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")


def pearson_corr(left: Column, right: Column) -> Column:
    """Aggregate function: return the Pearson correlation.

    Returns null instead of raising an error when either column is constant.
    """
    stddev_product = sample_stddev(left) * sample_stddev(right)
    return clamp(try_divide(covar_samp(left, right), stddev_product), -1.0, 1.0)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
