"""Jobs that score, backfill and truncate using a saved ensemble."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barmill.boosting.model import Ensemble
from barmill.boosting.scoring import compute_loss_curves, with_prediction
from barmill.operators.evaluation import early_stops
from barmill.operators.features import (
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
    compute_latest_features,
)
from barmill.operators.nightly import compute_nightly_features
from barmill.operators.quotes import filter_listed
from barmill.operators.splits import require_features
from barmill.plans.features import store_by_month
from barmill.plans.ingest import fetch_to_folder, load_bars, with_refreshed_flag
from barmill.plans.run_log import RunLog
from barmill.schemas import EXCHANGE_TIME_ZONE, MONTH
from barmill.sources import parquet
from barmill.sources.models import ModelFolder


def run_daily_forecast(
    responses_df: DataFrame,
    universe_df: DataFrame,
    ensemble: Ensemble,
    raw_folder: str,
    forecast_folder: str,
    log_folder: str,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    time_zone: str = EXCHANGE_TIME_ZONE,
) -> DataFrame:
    """Refresh the raw folder, score each listed ticker's latest bar and write the forecasts.

    A ticker whose fetch failed is scored from its existing file, with ``refreshed`` set to false.
    If the latest bar is missing a feature, the prediction is null; older bars are never a fallback.
    """
    spark = responses_df.sparkSession
    run_log = RunLog(spark, log_folder)
    with run_log.step("fetch"):
        fetch_report_df = fetch_to_folder(
            responses_df, universe_df, raw_folder, log_folder, time_zone
        )
    with run_log.step("forecast"):
        latest_features_df = compute_latest_features(
            load_bars(spark, raw_folder, log_folder), spec
        )
        scored_df = with_prediction(
            filter_listed(latest_features_df, universe_df), ensemble
        )
        forecasts_df = scored_df.select("ticker", "date", "close", "prediction")
        return parquet.overwrite_table(
            with_refreshed_flag(forecasts_df, fetch_report_df), forecast_folder
        )


def score_stored_features(
    spark: SparkSession,
    feature_folder: str,
    model_folder: str,
    forecast_folder: str,
    required_members: Sequence[str] | None = None,
) -> DataFrame:
    """Score every row of a Parquet feature table and overwrite the forecast table.

    The saved model defines the feature columns; all other columns are passed through. Nothing is
    written if a feature or one of the ``required_members`` (default: the standard 15) is missing.
    """
    ensemble = ModelFolder(spark, model_folder).load(required_members)
    features_df = spark.read.parquet(feature_folder)
    require_features(features_df.columns, ensemble.features)
    forecasts_df = with_prediction(features_df, ensemble).drop(*ensemble.features)
    return parquet.overwrite_table(forecasts_df, forecast_folder, codec=parquet.DENSE)


def backfill_forecast_log(
    archive_df: DataFrame,
    ensemble: Ensemble,
    log_folder: str,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
) -> DataFrame:
    """Backfill point-in-time nightly forecasts along with their realized targets and errors.

    Each forecast uses only the bars that had landed by that night. ``target`` is the same bar's
    label as known today. Both ``target`` and ``error`` are null until enough later bars arrive.
    """
    scored_df = with_prediction(compute_nightly_features(archive_df, spec), ensemble)
    result_exprs = "prediction", "target", "prediction - target AS error"
    log_df = scored_df.selectExpr(
        "trade_date", "ticker", "date", "close", *result_exprs
    )
    return store_by_month(log_df, log_folder).drop(MONTH)


def truncate_ensemble(
    validation_df: DataFrame, ensemble: Ensemble, model_folder: str, patience: int = 50
) -> DataFrame:
    """Publish a copy of the ensemble with each member truncated to its best early-stopping round.

    Returns the early-stopping results, which are also written to ``<model_folder>/early_stops``.
    """
    early_stops_df = early_stops(compute_loss_curves(validation_df, ensemble), patience)
    early_stops_df = parquet.overwrite_table(
        early_stops_df, f"{model_folder}/early_stops"
    )
    best_rounds = dict(early_stops_df.select("model_name", "best_round").collect())
    truncated_ensemble = Ensemble(
        ensemble.features, [m.cut(best_rounds[m.name]) for m in ensemble.members]
    )
    ModelFolder(early_stops_df.sparkSession, model_folder).save(
        truncated_ensemble, version=uuid.uuid4().hex[:16]
    )
    return early_stops_df
