"""Fuzz tests for the JSON response and CSV parsers against pure Python reference parsers."""

from __future__ import annotations

import json
import math
import random
import re
from datetime import datetime
from zoneinfo import ZoneInfo

from barmill import schemas
from barmill.operators import csv_files, quotes
from barmill.schemas import MEASURES, SERIES_COLUMNS
from tests.compare import assert_same_rows
from tests.market import make_response


def random_body(rng):
    def random_invalid_value():
        return rng.choice(
            [None, 0, "", "12", "[{}]", "Infinity", True, [], [[1]], {}, {"open": 1}]
        )

    def maybe_corrupt(value):
        return value if rng.random() < 0.85 else random_invalid_value()

    def random_number():
        return rng.choice(
            [rng.randrange(-9, 4 * 10**9), rng.uniform(0, 99), 1.5e9, 10**30, 1e-320]
        )

    def random_bar():
        keys = rng.sample([*SERIES_COLUMNS, "Close", "extra"], rng.choice([0, 1, 7]))
        return maybe_corrupt({key: maybe_corrupt(random_number()) for key in keys})

    def random_result():
        history = maybe_corrupt([random_bar() for _ in range(rng.randrange(5))])
        return maybe_corrupt(
            {
                "symbol": random_invalid_value(),
                "historicalDataPrice": history,
                "after": random_invalid_value(),
            }
        )

    document = maybe_corrupt(
        {
            "results": maybe_corrupt(
                [random_result() for _ in range(rng.choice([0, 1, 1, 1, 3]))]
            )
        }
    )
    text = json.dumps(document, indent=rng.choice([None, 1]))
    offset = rng.randrange(len(text) + 1)
    return rng.choice(
        [text] * 12
        + [text[:offset], text + text[offset:], text[:offset] + text[offset + 1 :]]
    )


def reference_parse_body(text):
    """Return the expected outcome and bars for the body of an HTTP 200 response."""

    def get_list(parent, key):
        value = parent.get(key) if isinstance(parent, dict) else None
        return value if isinstance(value, list) else []

    def parse_bar(bar):
        values = [bar.get(name) for name in SERIES_COLUMNS]
        seconds, *measures = [
            (
                float(value)
                if type(value) in (int, float) and math.isfinite(value)
                else None
            )
            for value in values
        ]
        if seconds is None or not (
            seconds.is_integer() and 0 <= seconds < 253_402_300_800
        ):
            return None, *measures
        local_time = datetime.fromtimestamp(
            seconds, ZoneInfo(schemas.EXCHANGE_TIME_ZONE)
        )
        return local_time.replace(tzinfo=None), *measures

    try:
        document = json.loads(text)
    except ValueError:
        document = None
    results = get_list(document, "results")
    history = get_list(results[0], "historicalDataPrice") if results else []
    bars = [bar if isinstance(bar, dict) else {} for bar in history]
    checks = {
        "bad_response": isinstance(document, dict),
        "no_results": results,
        "no_history": bars,
        "empty": any(bars),
        "no_ohlcv": any(name in bar for bar in bars for name in MEASURES),
    }
    outcome = next((error for error, passed in checks.items() if not passed), "ok")
    return outcome, list(map(parse_bar, bars)) if outcome == "ok" else None


def random_file(rng):
    """Generate random CSV content and return it with its rows of unquoted fields."""
    header = rng.sample([*SERIES_COLUMNS, "Adj Close", "a,b"], rng.randrange(3, 9))
    header += rng.choice([[]] * 20 + [["CLOSE"]])
    invalid_values = [
        "1,5",
        'a"b',
        " 1",
        "1e",
        "--1",
        "2019-02-30",
        "2019-01-02 9:00:00",
        "٣",
        "NaN",
    ]

    def random_field(name):
        if rng.random() < 0.02:
            return rng.choice(invalid_values)
        if name == "date":
            return rng.choice(
                ["", "2016-02-29", "2018-11-04 00:30:00", "9999-12-31 23:59:59"]
            )
        return rng.choice(
            ["", "0", "1200.0", "-.5E+2", "7.", repr(rng.uniform(0, 1e9))]
        )

    def format_line(fields):
        needs_quotes = [
            bool(re.search('[,"]', text)) or rng.random() < 0.1 for text in fields
        ]
        quoted = ['"' + text.replace('"', '""') + '"' for text in fields]
        text = ",".join(
            q if needed else f for f, q, needed in zip(fields, quoted, needs_quotes)
        )
        return text + rng.choice(["\n", "\r\n", "\n\r\n"])

    rows = [[rng.choice([name, name.title()]) for name in header]]
    for _ in range(rng.randrange(4)):
        n_fields = len(header) + rng.choice([0] * 15 + [-1, -1, 1])
        rows.append([random_field(name) for name in [*header, "surplus"][:n_fields]])
    return rng.choice(["", "\ufeff", "\n"]) + "".join(map(format_line, rows)), rows


def reference_parse_rows(rows):
    """Return the expected status and bars for a CSV file with the given rows, header first."""

    def parse_value(name, text):
        if not text:
            return None
        value = datetime.fromisoformat(text) if name == "date" else float(text)
        if name != "date" and not set(text) <= set("0123456789+-.eE"):
            raise ValueError(text)
        return value

    header = [name.lower() for name in rows[0]]
    if "date" not in header or len(set(header)) < len(header):
        return "bad_header", []
    if any(len(fields) > len(header) for fields in rows):
        return "bad_line", []
    records = [dict(zip(header, fields)) for fields in rows[1:]]
    try:
        return "ok", [
            [parse_value(key, record.get(key)) for key in SERIES_COLUMNS]
            for record in records
        ]
    except ValueError:
        return "bad_line", []


def test_response_parser_matches_reference(spark):
    rng = random.Random(0)
    rows = [
        make_response(response_id, "A", random_body(rng))
        for response_id in range(20_000)
    ]
    classified = quotes.classify(
        spark.createDataFrame(rows, schemas.QUOTE_RESPONSES_SCHEMA)
    ).collect()
    assert len({row.outcome for row in classified}) == 6
    for row in classified:
        assert (row.outcome, row.bars) == reference_parse_body(row.body), row.body


def test_csv_parser_matches_reference(spark):
    rng = random.Random(0)
    files = {f"T{i}": random_file(rng) for i in range(5_000)}
    expected = {
        ticker: reference_parse_rows(rows) for ticker, (_, rows) in files.items()
    }
    contents = [(f"{ticker}.csv", content) for ticker, (content, _) in files.items()]
    parsed_df = csv_files.parse_files(
        spark.createDataFrame(contents, ["file_name", "content"])
    )
    validation_df = csv_files.validate_files(parsed_df)
    expected_statuses = {
        f"{ticker}.csv": status for ticker, (status, _) in expected.items()
    }
    assert (
        dict(validation_df.select("file_name", "status").collect()) == expected_statuses
    )
    expected_bars = [
        (ticker, *bar)
        for ticker, (_, file_bars) in expected.items()
        for bar in file_bars
    ]
    actual_df = csv_files.bars(
        parsed_df, csv_files.filter_unreadable_files(validation_df)
    )
    assert_same_rows(
        actual_df, spark.createDataFrame(expected_bars, schemas.BARS_SCHEMA)
    )
