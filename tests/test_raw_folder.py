"""Tests for validating, reading and writing per-ticker CSV files. All test data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, lower, rand, timestamp_seconds

from barmill import schemas
from barmill.operators import csv_files
from barmill.runtime import session_settings
from barmill.sources import csv_tables
from tests.compare import assert_same_rows
from tests.market import (
    HEADER,
    EDGE_CASE_TICKERS,
    make_csv_content,
    random_walk,
    make_series,
)

FILE_CHECK_CASES = {
    "plain.csv": (f"{HEADER}\n2019-01-02,1,2,3,4,5\n", "ok", 1, 0),
    "decorated.csv": ('\ufeff\r\n"Date",X\r\n\r\n"2019-01-02","a,b"\r\n', "ok", 1, 0),
    "short.csv": (f"{HEADER}\n2019-01-02\n,,,,,", "ok", 2, 0),
    "numbers.csv": (f"{HEADER}\n,+1,-.5,3.,1e3,2E-2", "ok", 1, 0),
    "headed.csv": (HEADER, "ok", 0, 0),
    "surplus.csv": (f"{HEADER}\n,,,,,\n,,,,,,", "bad_line", 2, 1),
    "texts.csv": (
        'date,close\n,NaN\n, 1\n,1d\n,0x1\n,.\n,"1,5"\n,inf\n,1',
        "bad_line",
        8,
        7,
    ),
    "again.csv": (f"{HEADER}\n{HEADER}", "bad_line", 1, 1),
    "spaces.csv": (f"{HEADER}\n \n", "bad_line", 1, 1),
    "cut.csv": ("date,close\r\n,1\r\n,2\r", "bad_line", 2, 1),
    "returns.csv": ("date,close\r\n,1\r\r\n\r", "bad_line", 2, 2),
    "marked.csv": ("\ufeffdate\n\ufeff2019-01-02\n\ufeff\n", "bad_line", 2, 2),
    "late_mark.csv": ("\n\ufeffdate\n", "bad_header", None, None),
    "dateless.csv": ("close\n1", "bad_header", None, None),
    "padded.csv": (" date,close\n", "bad_header", None, None),
    "repeated.csv": ("date,x,X\n", "bad_header", None, None),
    "nothing.csv": ("", "empty", None, None),
    "blank.csv": ("\ufeff\n\r\n", "empty", None, None),
    "old/plain.csv": (HEADER, "ignored", None, None),
    "plain.CSV": (HEADER, "ignored", None, None),
}


def collect_statuses(parsed_df):
    return {row[0]: row[1:4] for row in csv_files.validate_files(parsed_df).collect()}


@pytest.fixture
def files(spark):
    contents = [(name, case[0]) for name, case in FILE_CHECK_CASES.items()]
    return spark.createDataFrame(contents, "file_name string, content string")


def test_validation_assigns_first_matching_status(files):
    assert collect_statuses(csv_files.parse_files(files)) == {
        name: c[1:] for name, c in FILE_CHECK_CASES.items()
    }


def test_export_sorts_rows_and_overwrites_previous_output(spark, tmp_path):
    rows = [
        *reversed(make_series("007", [1.5, None, 2e7])),
        ("007", *[None] * 6),
        *make_series("gone", [1]),
    ]
    bars_df = spark.createDataFrame(rows, schemas.BARS_SCHEMA)
    csv_tables.write_by_ticker(bars_df, str(tmp_path / "export"))
    csv_tables.write_by_ticker(
        bars_df.filter("ticker = '007'"), str(tmp_path / "export")
    )
    (csv_path,) = tmp_path.glob("export/*/*.csv")
    assert csv_path.read_text().splitlines() == [
        HEADER,
        "2018-04-02 10:00:00,1.5,1.5,1.5,1.5,100",
        "2018-04-03 10:00:00,,,,,",
        "2018-04-04 10:00:00,20000000,20000000,20000000,20000000,100",
        ",,,,,",
    ]


def test_skewed_ticker_is_exported_by_multiple_tasks(spark, tmp_path):
    date_col = timestamp_seconds("id").cast("timestamp_ntz").alias("date")
    measure_cols = [rand(1).alias(name) for name in schemas.MEASURES]
    ticker_col = lit("HOT").alias("ticker")
    bars_df = spark.range(20_000, numPartitions=8).select(
        ticker_col, date_col, *measure_cols
    )
    export_dir = str(tmp_path / "export")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1_000}
    ):
        csv_tables.write_by_ticker(bars_df, export_dir)
    assert len(list(tmp_path.glob("export/ticker=HOT/*.csv"))) > 2
    assert_same_rows(csv_tables.read_by_ticker(spark, export_dir), bars_df)


@pytest.mark.parametrize(
    ("oddest", "is_split"), [("two\nlines", False), ("one line", True)]
)
def test_combined_csv_round_trips_edge_case_tickers(spark, tmp_path, oddest, is_split):
    tickers = [*EDGE_CASE_TICKERS, " padded ", 'a,"b"', oddest, "back\\slash", "#1", ""]
    bars_df = spark.createDataFrame(
        [make_series(t, [None])[0] for t in tickers], schemas.BARS_SCHEMA
    )
    csv_tables.write_combined(bars_df.coalesce(1), str(tmp_path / "combined"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        loaded_df = csv_tables.read_combined(spark, str(tmp_path / "combined"))
        assert (
            loaded_df.columns[-1] == "ticker"
            and (loaded_df.rdd.getNumPartitions() > 1) == is_split
        )
        assert_same_rows(loaded_df.select(*bars_df.columns), bars_df)


def test_direct_export_of_small_tickers_matches_spark_csv_format(spark, tmp_path):
    tickers = [*(f"T{i:02d}" for i in range(30)), *EDGE_CASE_TICKERS, "..", None]
    closes = [1.5, None, 2e7, 1e-9, 0.1 + 0.2]
    rows = [
        bar
        for name in tickers
        for bar in [(name, *[None] * 6), *make_series(name, closes)[::-1]]
    ]
    bars_df = spark.createDataFrame(rows, schemas.BARS_SCHEMA)
    export_dir = tmp_path / "export"
    csv_tables.write_by_ticker(
        bars_df.withColumn("ticker", lower("ticker")), str(export_dir)
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        csv_tables.write_by_ticker(bars_df, str(export_dir))
    csv_paths = list(export_dir.glob("*/*.csv"))
    assert (
        len(csv_paths) == len(tickers)
        and len({path.read_bytes() for path in csv_paths}) == 1
    )
    assert (
        len(tickers) / 2 < len(list(export_dir.glob("*/part-?????.csv"))) < len(tickers)
    )
    assert_same_rows(csv_tables.read_by_ticker(spark, str(export_dir)), bars_df)


def test_reading_incomplete_export_raises(spark, tmp_path):
    (tmp_path / "ticker=A").mkdir()
    (tmp_path / "ticker=A" / "part-00000.csv").write_text(
        make_csv_content(make_series("A", [1]))
    )
    with pytest.raises(FileNotFoundError, match="no finished export"):
        csv_tables.read_by_ticker(spark, str(tmp_path))
