"""Evaluation metrics for an ensemble and its members."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from barmill.boosting.blending import solve_blend_weights
from barmill.boosting.model import Ensemble
from barmill.boosting.scoring import with_member_predictions
from barmill.functions.numeric import array_mean, mean_squared_error, uncentred_r2
from barmill.operators.statistics import compute_cross_products
from barmill.runtime import create_local_df


def evaluate_members(rows: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute MSE and R squared on complete ``rows`` for each member and their mean (``ensemble``)."""
    names = [*ensemble.names, "ensemble"]
    predictions = array_append("predictions", array_mean(col("predictions")))
    exploded = with_member_predictions(rows, ensemble).select(
        "target", posexplode(predictions).alias("model", "prediction")
    )
    metric_args = col("prediction"), col("target"), lit(1.0)
    scores = exploded.groupBy("model").agg(
        count("*").alias("n_valid"),
        mean_squared_error(*metric_args).alias("mse"),
        uncentred_r2(*metric_args).alias("r2"),
    )
    return scores.select(
        lit(names)[col("model")].alias("model_name"), "n_valid", "mse", "r2"
    )


def compare_ensembles(rows: DataFrame, before: Ensemble, after: Ensemble) -> DataFrame:
    """Compare R squared between two versions of an ensemble and flag the refitted members.

    Scores are computed as in :func:`evaluate_members`. The rows are scanned once, and a member
    shared by both versions is evaluated once.
    """
    refitted = [member for member in after.members if member not in before.members]
    combined = Ensemble(
        sorted({*before.features, *after.features}), [*before.members, *refitted]
    )

    def align_predictions(version: Ensemble) -> Column:
        by_name = {
            m.name: col("predictions")[combined.members.index(m)]
            for m in version.members
        }
        mean = array_mean(array(*by_name.values()))
        return array(*[by_name.get(name, lit(None)) for name in after.names], mean)

    pairs = arrays_zip(
        align_predictions(before).alias("before"),
        align_predictions(after).alias("after"),
    )
    exploded = with_member_predictions(rows, combined).select(
        "target", posexplode(pairs).alias("model", "prediction")
    )
    scores = exploded.groupBy("model").agg(
        count("*").alias("n_valid"),
        uncentred_r2(col("prediction.before"), col("target"), lit(1.0)).alias(
            "r2_before"
        ),
        uncentred_r2(col("prediction.after"), col("target"), lit(1.0)).alias(
            "r2_after"
        ),
    )
    members = [(m.name, m in refitted, len(m.trees)) for m in after.members]
    model_rows = [
        (index, *info)
        for index, info in enumerate([*members, ("ensemble", False, None)])
    ]
    schema = "model int, model_name string, refitted boolean, n_trees int"
    return (
        create_local_df(rows.sparkSession, model_rows, schema)
        .join(scores, "model")
        .drop("model")
    )


def volume_weighted_r2(scored: DataFrame) -> DataFrame:
    """Compute volume-weighted R squared per ticker; null if the ticker never traded."""
    weight = greatest("volume", lit(0.0))
    return scored.groupBy("ticker").agg(
        count("*").alias("n_rows"),
        F.sum(weight).alias("total_weight"),
        uncentred_r2(col("prediction"), col("target"), weight).alias("r2"),
    )


def early_stops(loss_curves: DataFrame, patience: int = 50) -> DataFrame:
    """Find the early-stopping round and the best round of each loss curve.

    A curve stops after ``patience`` rounds without improvement. Lower losses after that point are
    ignored, since training would never have reached them.
    """
    running_window = Window.partitionBy("model_name").orderBy("round")
    with_best = loss_curves.withColumn(
        "best", F.min(struct("loss", "round")).over(running_window)
    )
    point = struct("round", "best")
    endpoints = with_best.groupBy("model_name").agg(
        F.min(when(col("round") - col("best.round") >= patience, point)).alias("stop"),
        F.max(point).alias("last"),
    )
    endpoint = coalesce("stop", "last")
    return endpoints.select(
        "model_name",
        endpoint["best"]["round"].alias("best_round"),
        endpoint["best"]["loss"].alias("best_loss"),
        endpoint["round"].alias("stop_round"),
        col("stop").isNotNull().alias("stopped_early"),
    )


def fit_blend_weights(rows: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Fit member weights that minimize MSE on complete ``rows`` and compare with equal weights.

    A single pass sums the cross products of the members' errors. That small matrix determines the
    MSE of every possible blend, so the solver does not need to scan the data.
    """
    errors = transform("predictions", lambda prediction: prediction - col("target"))
    products = np.zeros((len(ensemble.members),) * 2)
    for pair in compute_cross_products(
        with_member_predictions(rows, ensemble), errors
    ).collect():
        products[pair.i, pair.j] = pair.total / pair.n_rows
    weights = solve_blend_weights(products)
    blend_mse = weights @ products @ weights
    equal_mse = products.mean()
    members = zip(ensemble.names, weights, products.diagonal(), strict=True)
    return create_local_df(
        rows.sparkSession,
        [(*member, blend_mse, equal_mse) for member in members],
        "model_name string, weight double, member_mse double, blend_mse double, equal_mse double",
    )
