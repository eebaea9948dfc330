"""Input loaders and setup helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.boosting.model import Ensemble
from barmill.boosting.profiles import list_member_names
from barmill.operators import features, history
from barmill.operators.adjustments import adjust_for_splits
from barmill.operators.splits import TrainingData, drop_incomplete_rows
from barmill.plans.features import build_feature_table, store_by_month
from barmill.runtime import new_scratch_path
from barmill.sources import parquet, tables
from barmill.sources.models import ModelFolder, ensemble_from_table
from barmill.sources.raw_folder import RawFolder


def load_responses_and_universe(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the landed quote responses and the ticker universe."""
    return tables.quote_responses(spark, data_dir), tables.ticker_universe(
        spark, data_dir
    )


def restore_raw_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the ``eod_files`` snapshot to a scratch raw folder and return its path."""
    raw_dir = new_scratch_path(spark, "raw")
    RawFolder(spark, raw_dir).restore(tables.eod_files(spark, data_dir))
    return raw_dir


def load_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current bar for each ticker and day from the archive."""
    return history.get_current_daily_bars(tables.daily_bars(spark, data_dir))


def load_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily history, back-adjusted for stock splits."""
    corporate_actions = tables.corporate_actions(spark, data_dir)
    return adjust_for_splits(load_daily_history(spark, data_dir), corporate_actions)


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's feature table to a scratch folder, partitioned by month, and return it."""
    features_dir = new_scratch_path(spark, "features")
    return build_feature_table(tables.daily_bars(spark, data_dir), features_dir)


def compute_archive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's feature table as a lazy plan, so Spark can prune unused columns."""
    return features.feature_table(tables.daily_bars(spark, data_dir))


def build_training_data(
    spark: SparkSession,
    data_dir: str,
    label_dates: bool = False,
    by_month: bool = False,
) -> TrainingData:
    """Materialize the archive's complete feature rows and return them with their trading calendar.

    ``by_month`` partitions the rows by month, as for a persistent table. If they are scanned only
    a few times, this costs more than it saves.
    """
    compute_features = (
        features.feature_table_with_label_dates
        if label_dates
        else features.feature_table
    )
    features_df = compute_features(
        tables.daily_bars(spark, data_dir), features.FeatureSpec(batched=True)
    )
    complete_df = drop_incomplete_rows(features_df)
    output_dir = new_scratch_path(spark, "training-data")
    if by_month:
        stored_df = store_by_month(complete_df, output_dir)
    else:
        stored_df = parquet.overwrite_table(
            complete_df, output_dir, codec=parquet.DENSE, level=parquet.FAST_LEVEL
        )
    return TrainingData(stored_df, is_complete=True)


def load_saved_ensemble(spark: SparkSession, data_dir: str) -> Ensemble:
    """Load the ensemble from ``saved_models``, failing if any profile is missing for any fold."""
    models = tables.saved_models(spark, data_dir)
    return ensemble_from_table(
        models, features.FEATURE_NAMES, required=list_member_names()
    )


def restore_model_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the ``saved_models`` snapshot to a scratch model folder and return its path."""
    model_dir = new_scratch_path(spark, "models")
    ModelFolder(spark, model_dir).save(
        load_saved_ensemble(spark, data_dir), version="restored"
    )
    return model_dir
