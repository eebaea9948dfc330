"""Score feature rows with an ensemble. Scoring adds no shuffle.

The ensemble is broadcast. Its size is bounded by the profiles (at most 63 nodes per tree of depth
five) and does not grow with the data. Trees are evaluated on Arrow batches, because thousands of
nested ``CASE`` expressions would be too large for Spark to compile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, struct

from barmill.boosting.model import Batch, Ensemble
from barmill.runtime import ship_package


def with_prediction(
    rows: DataFrame, ensemble: Ensemble, column: str = "prediction"
) -> DataFrame:
    """Add the unweighted mean of the members' predictions; null if any feature is missing."""
    ensemble_bc = _broadcast_ensemble(rows, ensemble)

    @arrow_udf("double")
    def mean_prediction(features: pa.Array) -> pa.Array:
        predictions, is_incomplete = _predict(ensemble_bc.value, features)
        return pa.array(predictions.mean(axis=0), mask=is_incomplete)

    return rows.withColumn(column, mean_prediction(struct(*ensemble.features)))


def with_member_predictions(
    rows: DataFrame, ensemble: Ensemble, column: str = "predictions"
) -> DataFrame:
    """Add an array with each member's prediction; null if any feature is missing."""
    ensemble_bc = _broadcast_ensemble(rows, ensemble)

    @arrow_udf("array<double>")
    def member_predictions(features: pa.Array) -> pa.Array:
        values, is_incomplete = _predict(ensemble_bc.value, features)
        offsets = np.arange(0, values.size + 1, len(values), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, values.T.ravel(), mask=pa.array(is_incomplete)
        )

    return rows.withColumn(column, member_predictions(struct(*ensemble.features)))


def with_fold_prediction(rows: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add ``prediction`` from the member for each row's ``fold``; null if a feature is missing."""
    ensemble_bc = _broadcast_ensemble(rows, ensemble)

    @arrow_udf("double")
    def fold_prediction(features: pa.Array, folds: pa.Array) -> pa.Array:
        return _predict_by_fold(ensemble_bc.value, features, folds)

    return rows.withColumn(
        "prediction", fold_prediction(struct(*ensemble.features), "fold")
    )


def compute_loss_curves(rows: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute each member's mean squared error after every boosting ``round``.

    ``rows`` must have no missing values. Errors are pre-aggregated per partition, so only one
    value per partition and tree is shuffled.
    """
    ensemble_bc = _broadcast_ensemble(rows, ensemble)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = ensemble_bc.value.members
        totals = [np.zeros(len(member.trees)) for member in members]
        n_rows = 0
        for arrow_batch in batches:
            batch = _to_numpy(arrow_batch.column_names, arrow_batch.columns)
            n_rows += len(arrow_batch)
            for member, total in zip(members, totals):
                stages = member.staged_predictions(batch)
                total += [np.square(stage - batch["target"]).sum() for stage in stages]
        if n_rows:
            names = ensemble_bc.value.names
            row_counts = [n_rows] * len(members)
            yield pa.record_batch(
                {"model_name": names, "errors": totals, "n_rows": row_counts}
            )

    partial_sums_df = rows.select(*ensemble.features, "target").mapInArrow(
        sum_errors, "model_name string, errors array<double>, n_rows bigint"
    )
    # Repartition by member so that all of its rounds are summed in the same order. A tree that
    # changes no predictions then has exactly the same loss as the previous round.
    errors_df = partial_sums_df.repartition("model_name").select(
        "model_name", "n_rows", posexplode("errors").alias("tree", "error")
    )
    return errors_df.groupBy("model_name", (col("tree") + 1).alias("round")).agg(
        (F.sum("error") / F.sum("n_rows")).alias("loss")
    )


def _broadcast_ensemble(rows: DataFrame, ensemble: Ensemble) -> Broadcast[Ensemble]:
    ship_package(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(ensemble)


def _to_numpy(names: Sequence[str], columns: Sequence[pa.Array]) -> Batch:
    """Convert Arrow columns to float64 vectors, mapping null to NaN."""
    vectors = [
        np.asarray(column.to_numpy(zero_copy_only=False), float) for column in columns
    ]
    return dict(zip(names, vectors, strict=True))


def _predict(
    ensemble: Ensemble, features: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return predictions indexed by member and row, and a mask of rows with non-finite features."""
    batch = _to_numpy(ensemble.features, features.flatten())
    predictions = np.array([member.predict(batch) for member in ensemble.members])
    return predictions, ~np.isfinite(list(batch.values())).all(axis=0)


def _predict_by_fold(
    ensemble: Ensemble, features: pa.StructArray, folds: pa.Array
) -> pa.Array:
    batch = _to_numpy(ensemble.features, features.flatten())
    is_complete = np.isfinite(list(batch.values())).all(axis=0)
    predictions = np.zeros(len(folds))
    is_missing = np.ones(len(folds), bool)
    for member in ensemble.members:
        idx = np.flatnonzero(
            is_complete & (folds.to_numpy(zero_copy_only=False) == member.fold)
        )
        predictions[idx] = member.predict(
            {name: values[idx] for name, values in batch.items()}
        )
        is_missing[idx] = False
    return pa.array(predictions, mask=is_missing)
