"""Tests that every query with a DuckDB SQL definition returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from barmill.operators.csv_files import MAX_WHOLE_FILE_BYTES_KEY
from barmill.operators.series import MAX_ROWS_SETTING
from barmill.queries import (
    archive,
    archive_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
)
from barmill.runtime import session_settings
from tests.compare import assert_same_rows, run_sql

MODULES = [
    (ingest, ingest_sql),
    (archive, archive_sql),
    (features, features_sql),
    (splits, splits_sql),
    (scoring, scoring_sql),
    (streams, streams_sql),
]

# Pair each query with the uppercase constant of the same name in the matching SQL module.
QUERIES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dirs, query, sql):
    data_dir = str(sample_dirs / "sf0.001")
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_dirty_data_with_series_and_file_splitting(
    spark, dirty_dir, query, sql
):
    expected = run_sql(sql, dirty_dir)
    assert expected.num_rows > 0
    with session_settings(
        spark, {MAX_ROWS_SETTING: 250, MAX_WHOLE_FILE_BYTES_KEY: 3_000}
    ):
        assert_same_rows(query(spark, dirty_dir), expected)
