"""Tests for classifying and parsing quote responses. All bodies, valid or not, are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from barmill import schemas
from barmill.operators import quotes, revisions
from tests.market import FETCH_TIME, body, day, element, make_response

GOOD = body(element(0))

OUTCOME_CASES = [
    (401, GOOD, "auth"),
    (429, GOOD, "rate_limit"),
    (400, GOOD, "http_error"),
    (503, None, "http_error"),
    (None, GOOD, "bad_response"),
    (200, None, "bad_response"),
    (204, "", "bad_response"),
    (200, "<html>", "bad_response"),
    (200, GOOD[:-1], "bad_response"),
    (200, GOOD + GOOD, "bad_response"),
    (200, GOOD + "]", "bad_response"),
    (200, GOOD + ",1", "bad_response"),
    (200, f"[{GOOD}]", "bad_response"),
    (200, GOOD.replace('"', "'"), "bad_response"),
    (200, body({"close": float("nan")}), "bad_response"),
    (200, "{}", "no_results"),
    (200, '{"results": []}', "no_results"),
    (200, '{"results": "[1]"}', "no_results"),
    (200, GOOD.replace("results", "Results"), "no_results"),
    (200, '{"results": [null]}', "no_history"),
    (200, '{"results": [{"historicalDataPrice": {"close": 1}}]}', "no_history"),
    (200, '{"results": [{}, {"historicalDataPrice": [{"close": 1}]}]}', "no_history"),
    (200, body(), "no_history"),
    (200, body({}, None, 3, ["close"]), "empty"),
    (200, body({}, {"date": 1, "Close": 2}), "no_ohlcv"),
    (200, body({"nested": {"close": 1}}), "no_ohlcv"),
    (200, body({}, {"volume": None}), "ok"),
    (200, body({"volume": None}).replace("{", '{"twice": 1, "twice": 2, '), "ok"),
    (200, GOOD[:-1] + ', "results": []}', "no_results"),
    (304, f"\n\t {GOOD.replace(',', ' , ')} \r\n", "ok"),
]


def classify_rows(spark, *rows):
    return quotes.classify(spark.createDataFrame(rows, schemas.QUOTE_RESPONSES_SCHEMA))


def parse_bars(spark, text):
    bars_df = quotes.explode_bars(
        classify_rows(spark, make_response(1, "A", text))
    ).orderBy("bar_no")
    return [tuple(row) for row in bars_df.select(*schemas.SERIES_COLUMNS).collect()]


def test_first_failed_check_determines_outcome(spark):
    rows = [
        make_response(n, "A", text, status)
        for n, (status, text, _) in enumerate(OUTCOME_CASES)
    ]
    actual_df = (
        classify_rows(spark, *rows)
        .orderBy("response_id")
        .select("status_code", "body", "outcome")
    )
    assert [tuple(row) for row in actual_df.collect()] == OUTCOME_CASES


def test_detail_contains_truncated_body_only_for_auth_and_http_errors(spark):
    text = " " + "🔒" * 120
    rows = [make_response(status, "A", text, status) for status in (200, 401, 429, 500)]
    details = dict(
        classify_rows(spark, *rows).select("response_id", "detail").collect()
    )
    assert details == {200: None, 401: text[:100], 429: None, 500: text[:100]}


def test_invalid_value_becomes_null_without_affecting_other_values(spark):
    invalid_date_bar = {
        "date": "1",
        "open": "12",
        "high": True,
        "low": [1],
        "close": 2.5,
        "volume": "NaN",
    }
    valid_date_bar = {
        "date": 1.760706e9,
        "open": {"close": 9},
        "volume": 10**20,
        "extra": 1,
    }
    expected = [
        (None, None, None, None, 2.5, None),
        (datetime(2025, 10, 17, 10), None, None, None, None, 1e20),
    ]
    null_row = (None,) * 6
    assert parse_bars(spark, body(invalid_date_bar, valid_date_bar, {}, None)) == [
        *expected,
        null_row,
        null_row,
    ]
    assert parse_bars(
        spark, body("stray", invalid_date_bar, valid_date_bar, [valid_date_bar])
    ) == [null_row, *expected, null_row]


def test_duplicate_json_key_uses_last_value(spark):
    text = body({"close": 2}).replace('"close"', '"close": 1, "close"')
    assert parse_bars(spark, text) == [(None, None, None, None, 2.0, None)]


def test_parses_only_first_result(spark):
    for second_result in (
        "5",
        '{"historicalDataPrice": [1, {"close": 7}]}',
        '{"historicalDataPrice": 3}',
    ):
        text = f'{{"results": [{{"historicalDataPrice": [{{"close": 1}}]}}, {second_result}]}}'
        assert parse_bars(spark, text) == [(None, None, None, None, 1.0, None)]


def test_keeps_latest_successful_response_after_later_failure(spark):
    responses_df = classify_rows(
        spark,
        make_response(9, "A", GOOD, minute=0),
        make_response(2, "A", GOOD, minute=1),
        make_response(3, "A", GOOD, minute=1),
        make_response(1, "A", None, 429, minute=2),
        make_response(4, "a", GOOD),
    )
    universe_df = spark.createDataFrame(
        [("A",), ("A",), ("A ",), (None,)], schemas.TICKER_UNIVERSE_SCHEMA
    )
    outcomes = sorted(quotes.get_ticker_outcomes(responses_df, universe_df).collect())
    assert outcomes == [("A", "rate_limit", 3), ("A ", "not_fetched", None)]


def test_retries_only_missing_or_malformed_responses_at_most_twice(spark):
    attempts = {
        "A": (1, None),
        "B": (2, 200),
        "C": (3, None),
        "D": (1, 503),
        "E": (1, 401),
    }
    attempts |= {"F": (1, 404), "G": (1, 429)}
    rows = [
        (n, ticker, FETCH_TIME, *attempts[ticker], "<html>")
        for n, ticker in enumerate(attempts)
    ]
    responses_df = classify_rows(spark, *rows, make_response(9, "GOOD", GOOD))
    queue_df = quotes.build_refetch_queue(responses_df, responses_df).orderBy("ticker")
    assert queue_df.selectExpr("action", "retry_at - fetched_at").collect() == [
        ("retry", timedelta(seconds=0.5)),
        ("retry", timedelta(seconds=1)),
        ("next_run", None),
        ("next_run", None),
        ("check_credentials", None),
        ("check_ticker", None),
        ("next_run", None),
    ]


def test_revisions_ignore_days_before_the_sliding_history_window(spark):
    later_same_day_bar = {**element(1), "date": element(1)["date"] + 60}
    revised_body = body(
        later_same_day_bar, element(1, 99.0), element(3, None), element(4)
    )
    responses_df = classify_rows(
        spark,
        make_response(7, "A", body(*map(element, range(4))), minute=0),
        make_response(6, "A", body({"close": 1}), minute=1),
        make_response(5, "A", revised_body, minute=2),
        make_response(4, "A", revised_body, minute=3),
    )
    assert sorted(
        revisions.find_bar_revisions(responses_df).drop("ticker").collect()
    ) == [
        (5, day(2).date(), 7, "removed", 10.0, None),
        (5, day(3).date(), 7, "changed", 10.0, None),
        (5, day(4).date(), 7, "added", None, 10.0),
    ]
