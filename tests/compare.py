"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.schemas import MEASURES

TABLES = (
    "daily_bars",
    "quote_responses",
    "eod_files",
    "ticker_universe",
    "corporate_actions",
    "saved_models",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a 1e-9 tolerance for computed floats only."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if _is_computed_float(field):
            mismatches = (
                actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy()
            )
            mismatches |= ~np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            mismatches = np.array(
                [
                    a != b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = np.flatnonzero(mismatches)[:1]
        assert not mismatches.any(), (
            f"{field.name} differs in {mismatches.sum()} rows, first in\n"
            f"{actual.take(first_mismatch).to_pylist()}, expected\n{expected.take(first_mismatch).to_pylist()}"
        )


def _is_computed_float(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type) and field.name not in MEASURES


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if getattr(field.type, "tz", None)
                else field.type
            ),
        )
        for field in table.schema
    ]
    sort_fields = sorted(table.schema, key=_is_computed_float)
    return table.cast(pa.schema(utc_fields)).sort_by(
        [(f.name, "ascending") for f in sort_fields]
    )
