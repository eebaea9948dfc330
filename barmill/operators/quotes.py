"""Classify landed quote service responses and parse them into bars."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
    window,
)

from barmill.functions import quote_json
from barmill.operators.rows import with_column_evaluated_once
from barmill.schemas import EXCHANGE_TIME_ZONE

OK = "ok"
NOT_FETCHED = "not_fetched"
MAX_DETAIL_LENGTH = 100
OUTCOMES_SCHEMA = "response_id bigint, ticker string, fetched_at timestamp, outcome string, detail string"

# A request with a missing or malformed response gets three attempts per run, with linear backoff.
MAX_ATTEMPTS = 3
BACKOFF_PER_ATTEMPT = timedelta(seconds=0.5)


def is_ok() -> Column:
    """Return whether a classified response contains bars."""
    return col("outcome") == OK


def recency_key() -> Column:
    """Return the sort key for a ticker's responses: request time, then arrival order."""
    return struct("fetched_at", "response_id")


def get_listed_tickers(universe: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers in the universe."""
    return universe.select("ticker").dropna().distinct()


def filter_listed(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep the rows of listed tickers. Spark broadcasts the ticker list only if it is small."""
    # Avoid a semi-join: Spark would push it below the windows that first reduce a skewed ticker's rows.
    return df.join(get_listed_tickers(universe), "ticker").select(*df.columns)


def filter_listed_responses(responses: DataFrame, universe: DataFrame) -> DataFrame:
    """Like :func:`filter_listed`, for large rows: join only ids on ticker, which may be skewed."""
    unlisted = responses.select("response_id", "ticker").join(
        universe, "ticker", "left_anti"
    )
    return responses.join(unlisted, "response_id", "left_anti")


def classify(responses: DataFrame, time_zone: str = EXCHANGE_TIME_ZONE) -> DataFrame:
    """Add each response's ``outcome``, plus ``detail`` for auth or HTTP errors and ``bars`` on success.

    The outcome is the first failed check (status code first, then body), or ``ok``. Bars are only
    built if a downstream step reads them. Supports streaming DataFrames.
    """
    status = col("status_code")
    body = col("body")
    parsed = col("_parsed")
    outcome = (
        when(status == 401, "auth")
        .when(status == 429, "rate_limit")
        .when(status >= 400, "http_error")
        .when(~quote_json.is_single_json_object(parsed, body), "bad_response")
        .when(quote_json.has_measure_keys(parsed), OK)
        .when(~quote_json.has_result(parsed), "no_results")
        .when(~quote_json.has_history(parsed), "no_history")
        .when(quote_json.has_history_keys(parsed), "no_ohlcv")
        .otherwise("empty")
    )
    classified = responses.withColumn(
        "_parsed", when(status < 400, quote_json.parse(body))
    )
    classified = with_column_evaluated_once(classified, "outcome", outcome)
    detail = when(
        col("outcome").isin("auth", "http_error"), body.substr(1, MAX_DETAIL_LENGTH)
    )
    bars = when(is_ok(), quote_json.bars(parsed, body, time_zone))
    return classified.select(
        *responses.columns, "outcome", detail.alias("detail"), bars.alias("bars")
    )


def select_outcomes(classified: DataFrame) -> DataFrame:
    """Select the outcome columns of classified responses, dropping the large payload columns."""
    return classified.select("response_id", "ticker", "fetched_at", "outcome", "detail")


def explode_bars(classified: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode successful responses to one row per bar; ``bar_no`` is its 1-based index in the body."""
    successful = classified.filter(is_ok())
    # A non-outer explode would make Spark build each array twice more, just to check it is non-empty.
    bars = successful.select(
        "response_id", *extra_columns, "ticker", posexplode_outer("bars")
    )
    return bars.select(
        "response_id",
        (col("pos") + 1).alias("bar_no"),
        *extra_columns,
        "ticker",
        "col.*",
    )


def get_ticker_outcomes(response_outcomes: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each listed ticker's latest outcome and the id of its latest successful response.

    These refer to different responses when the latest attempt failed after an earlier success.
    """
    latest = response_outcomes.groupBy("ticker").agg(
        max_by("outcome", recency_key()).alias("outcome"),
        F.max(when(is_ok(), recency_key()))["response_id"].alias("response_id"),
    )
    return (
        get_listed_tickers(universe)
        .join(latest, "ticker", "left")
        .fillna({"outcome": NOT_FETCHED})
    )


def classify_selected_responses(
    responses: DataFrame,
    ticker_outcomes: DataFrame,
    time_zone: str = EXCHANGE_TIME_ZONE,
) -> DataFrame:
    """Classify the responses selected by :func:`get_ticker_outcomes`."""
    selected = responses.join(
        ticker_outcomes.select("response_id"), "response_id", "left_semi"
    )
    return classify(selected, time_zone)


def build_refetch_queue(classified: DataFrame, universe: DataFrame) -> DataFrame:
    """Return listed tickers whose latest response failed or is missing, with a suggested ``action``.

    ``retry`` is due at ``retry_at``, and ``next_run`` waits for a transient error to clear.
    ``check_credentials`` and ``check_ticker`` are not retryable and need manual intervention.
    """
    outcome = col("outcome")
    attempt = col("attempt")
    attempt_info = struct(
        "fetched_at", "response_id", "attempt", "status_code", "outcome"
    )
    latest = classified.groupBy("ticker").agg(F.max(attempt_info).alias("newest"))
    tickers = get_listed_tickers(universe).join(
        latest.select("ticker", "newest.*"), "ticker", "left"
    )
    should_retry = (outcome == "bad_response") & (attempt < MAX_ATTEMPTS)
    is_transient = outcome.isin(NOT_FETCHED, "bad_response", "rate_limit")
    action = (
        when(should_retry, "retry")
        .when(is_transient | (col("status_code") >= 500), "next_run")
        .when(outcome == "auth", "check_credentials")
        .otherwise("check_ticker")
    )
    retry_at = when(
        should_retry, col("fetched_at") + attempt * lit(BACKOFF_PER_ATTEMPT)
    )
    failing = tickers.fillna({"outcome": NOT_FETCHED}).filter(~is_ok())
    return failing.select(
        "ticker",
        outcome,
        "fetched_at",
        attempt,
        action.alias("action"),
        retry_at.alias("retry_at"),
    )


def aggregate_fetch_health(
    classified: DataFrame, interval: str = "15 minutes"
) -> DataFrame:
    """Count responses and retries per request-time window and outcome. Supports streaming DataFrames."""
    counts = classified.groupBy(window("fetched_at", interval), "outcome").agg(
        count("*").alias("n_responses"), count_if(col("attempt") > 1).alias("n_retries")
    )
    window_start = col("window.start").alias("window_start")
    return counts.select(window_start, "outcome", "n_responses", "n_retries")
