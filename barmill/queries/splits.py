"""Queries for the training data's calendar, splits, folds and feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import statistics
from barmill.operators.splits import (
    TrainingData,
    drop_incomplete_rows,
    find_label_overlaps,
)
from barmill.plans.features import write_downcast_table
from barmill.queries import inputs
from barmill.runtime import materialize, new_scratch_path
from barmill.schemas import TRAIN, VALID


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature table's complete rows, split by day into skip, train or valid."""
    training_data = TrainingData(inputs.materialize_features(spark, data_dir))
    return training_data.rows().drop("date_idx", "omitted_fold")


def calendar_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day's split and, for training days, the fold that omits it."""
    return (
        TrainingData(inputs.compute_archive_features(spark, data_dir))
        .calendar()
        .drop("n_rows")
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and the day, row and ticker counts of each split."""
    keys_df = drop_incomplete_rows(
        inputs.compute_archive_features(spark, data_dir)
    ).select("ticker", "date")
    return TrainingData(materialize(keys_df, "complete-keys")).split_summary()


def interleaved_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training days of each fold."""
    return TrainingData(inputs.compute_archive_features(spark, data_dir)).fold_days()


def fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training, omitted and validation rows of each fold."""
    return TrainingData(inputs.compute_archive_features(spark, data_dir)).fold_sizes()


def fold_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, label and weight of each fold's training and validation rows."""
    return TrainingData(
        inputs.compute_archive_features(spark, data_dir)
    ).design_matrix()


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training data with downcast numeric columns and return the chosen types."""
    df = inputs.build_training_data(spark, data_dir).rows().drop("omitted_fold")
    return write_downcast_table(df, new_scratch_path(spark, "narrowed"))


def label_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label leakage: training rows whose label horizon overlaps the validation period."""
    return find_label_overlaps(
        inputs.build_training_data(spark, data_dir, label_dates=True)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and the label on the training set."""
    training_data = inputs.build_training_data(spark, data_dir)
    return statistics.compute_correlations(
        training_data.rows(TRAIN), [*training_data.features, "target"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift between the training and validation periods."""
    training_data = inputs.build_training_data(spark, data_dir)
    return statistics.compute_drift(
        training_data.rows(TRAIN, VALID), [*training_data.features, "target"]
    )


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edges of 256 quantile bins per feature on the training set."""
    # Quantile sketches depend on row order, so a different data layout would shift the edges.
    training_data = inputs.build_training_data(spark, data_dir, by_month=True)
    return statistics.compute_quantile_edges(
        training_data.rows(TRAIN), training_data.features
    )
