"""Queries for ensemble predictions, model evaluation, trading signals and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill.boosting.scoring import compute_loss_curves, with_prediction
from barmill.functions.times import trade_date
from barmill.operators import evaluation, ranking, trading
from barmill.operators.features import FEATURE_NAMES, get_last_row_per_day
from barmill.operators.rows import all_not_null
from barmill.plans import forecast
from barmill.plans.features import build_feature_table
from barmill.queries import archive, inputs
from barmill.runtime import new_scratch_path
from barmill.schemas import BAR_COLUMNS, VALID
from barmill.sources import tables


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with the ensemble's mean prediction, or null if a feature is missing."""
    scored_df = _score(
        spark, data_dir, inputs.compute_archive_features(spark, data_dir)
    )
    return scored_df.select(*BAR_COLUMNS, "prediction")


def daily_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the raw folder from the landed responses and forecast each listed ticker."""
    ensemble = inputs.load_saved_ensemble(spark, data_dir)
    raw_dir = inputs.restore_raw_folder(spark, data_dir)
    work_dir = new_scratch_path(spark, "forecast")
    return forecast.run_daily_forecast(
        *inputs.load_responses_and_universe(spark, data_dir),
        ensemble,
        raw_dir,
        f"{work_dir}/forecasts",
        f"{work_dir}/logs",
    )


def score_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and score the merged history's feature table, and return the daily forecasts."""
    work_dir = new_scratch_path(spark, "scoring")
    model_dir = inputs.restore_model_folder(spark, data_dir)
    build_feature_table(
        archive.bar_history_upsert(spark, data_dir), f"{work_dir}/features"
    )
    scored_df = forecast.score_stored_features(
        spark, f"{work_dir}/features", model_dir, f"{work_dir}/forecasts"
    )
    return scored_df.select("ticker", trade_date(), "date", "close", "prediction")


def forecast_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill nightly point-in-time forecasts and return them with the realized returns."""
    ensemble = inputs.load_saved_ensemble(spark, data_dir)
    log_path = new_scratch_path(spark, "forecast-log")
    return forecast.backfill_forecast_log(
        tables.daily_bars(spark, data_dir), ensemble, log_path
    )


def member_validation_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation MSE and R squared for each member and for the ensemble mean."""
    ensemble = inputs.load_saved_ensemble(spark, data_dir)
    return evaluation.evaluate_members(_load_validation_rows(spark, data_dir), ensemble)


def weighted_r2_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble's volume-weighted validation R squared for each ticker."""
    return evaluation.volume_weighted_r2(
        _score(spark, data_dir, _load_validation_rows(spark, data_dir))
    )


def member_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ensemble member's validation loss after every boosting round."""
    ensemble = inputs.load_saved_ensemble(spark, data_dir)
    return compute_loss_curves(_load_validation_rows(spark, data_dir), ensemble)


def early_stop_round(
    spark: SparkSession, data_dir: str, patience: int = 50
) -> DataFrame:
    """Return each member's early stopping round and save a copy truncated to its best round."""
    ensemble = inputs.load_saved_ensemble(spark, data_dir)
    model_dir = new_scratch_path(spark, "models")
    return forecast.truncate_ensemble(
        _load_validation_rows(spark, data_dir), ensemble, model_dir, patience
    )


def ensemble_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blend weights for the ensemble members on the validation set."""
    ensemble = inputs.load_saved_ensemble(spark, data_dir)
    return evaluation.fit_blend_weights(
        _load_validation_rows(spark, data_dir), ensemble
    )


def daily_top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers by prediction for each day."""
    scorable_df = inputs.compute_archive_features(spark, data_dir).filter(
        all_not_null(FEATURE_NAMES)
    )
    return ranking.get_top_predictions(
        _score(spark, data_dir, get_last_row_per_day(scorable_df))
    )


def daily_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of predictions and forward returns per validation day."""
    daily_df = get_last_row_per_day(_load_validation_rows(spark, data_dir))
    return ranking.compute_rank_correlations(_score(spark, data_dir, daily_df))


def prediction_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and realized returns by daily prediction decile on the validation set."""
    daily_df = get_last_row_per_day(_load_validation_rows(spark, data_dir))
    return ranking.compute_decile_returns(_score(spark, data_dir, daily_df))


def signal_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a buy, hold or sell signal per ticker and day from the last bar's prediction."""
    return _generate_signals(spark, data_dir).select(
        "ticker", "trade_date", "close", "prediction", "conviction", "signal", "changed"
    )


def risk_management(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size daily positions by prediction and volatility, within liquidity and exposure limits."""
    return trading.size_positions(_generate_signals(spark, data_dir))


def strategy_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the sized positions and return daily returns, gross and net of trading costs."""
    prices_df = inputs.load_adjusted_history(spark, data_dir)
    return trading.compute_daily_returns(risk_management(spark, data_dir), prices_df)


def _load_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.build_training_data(spark, data_dir).rows(VALID)


def _score(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return with_prediction(rows, inputs.load_saved_ensemble(spark, data_dir))


def _generate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_df = get_last_row_per_day(inputs.compute_archive_features(spark, data_dir))
    return trading.generate_signals(_score(spark, data_dir, daily_df))
