"""Rolling means and standard deviations per series, using window functions or Arrow batches.

Spark re-aggregates a sliding frame for every row, one value at a time. The Arrow implementation
vectorizes the same operations in the same order, so the results are bitwise identical.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructField, StructType

from barmill.functions import indicators
from barmill.runtime import ship_package


class RollingStat(NamedTuple):
    """Mean or sample standard deviation of the last ``length`` values; null if any are missing."""

    column: str
    length: int
    is_deviation: bool = False


def add_rolling_with_windows(
    df: DataFrame, window: WindowSpec, wanted: Mapping[str, RollingStat]
) -> DataFrame:
    """Append the ``wanted`` columns using window functions, which Spark prunes if unused."""
    columns = {}
    for name, (column, length, is_deviation) in wanted.items():
        stat_fn = (
            indicators.moving_deviation if is_deviation else indicators.moving_average
        )
        columns[name] = stat_fn(col(column), window, length)
    return df.withColumns(columns)


def add_rolling_with_arrow(
    df: DataFrame, number: str, wanted: Mapping[str, RollingStat]
) -> DataFrame:
    """Append the ``wanted`` columns using Arrow batches, which is faster if all of them are used.

    ``df`` must keep the layout produced by a window, with each series sorted within a single
    partition. The ``number`` column holds that window's ``row_number`` and is dropped.
    """
    ship_package(df.sparkSession)
    new_fields = (StructField(name, DoubleType()) for name in wanted)
    schema = StructType([*df.drop(number).schema, *new_fields])
    return df.mapInArrow(
        functools.partial(_append_rolling_columns, number, wanted), schema
    )


def _append_rolling_columns(
    number: str, wanted: Mapping[str, RollingStat], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the rolling columns to each batch, buffering only the lookback rows between batches."""
    lookback = max(stat.length for stat in wanted.values()) - 1
    buffers = {
        stat.column: pa.nulls(lookback, pa.float64()) for stat in wanted.values()
    }
    for batch in batches:
        combined = {
            name: pa.concat_arrays([buffer, batch[name].cast(buffer.type, safe=False)])
            for name, buffer in buffers.items()
        }
        buffers = {name: array[len(batch) :] for name, array in combined.items()}
        row_numbers = batch[number].to_numpy()
        output = batch.drop_columns(number)
        for name, stat in wanted.items():
            values = combined[stat.column][lookback + 1 - stat.length :]
            output = output.append_column(
                name, _compute_rolling_stat(stat, values, row_numbers)
            )
        yield output


def _compute_rolling_stat(
    stat: RollingStat, values: pa.Array, row_numbers: np.ndarray
) -> pa.Array:
    """Compute one result per row number. ``values`` must begin at the first row's frame start."""
    length = stat.length
    vector = values.to_numpy(zero_copy_only=False)
    shifted_values = [
        vector[offset : offset + len(row_numbers)] for offset in range(length)
    ]
    cumulative_nulls = np.append(
        0, values.is_null().to_numpy(zero_copy_only=False).cumsum()
    )
    is_missing = (row_numbers < length) | (
        cumulative_nulls[length:] > cumulative_nulls[:-length]
    )
    with np.errstate(all="ignore"):
        if stat.is_deviation:
            return pa.array(
                _welford_stddev(shifted_values), mask=is_missing | (length < 2)
            )
        return pa.array(sum(shifted_values) / length, mask=is_missing)


def _welford_stddev(samples: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the sample standard deviation with Welford's method; exactly zero for constant input."""
    mean = m2 = 0.0
    for count, value in enumerate(samples, start=1):
        delta = value - mean
        mean_delta = delta / count
        mean += mean_delta
        m2 += delta * (delta - mean_delta)
    return np.sqrt(m2 / (len(samples) - 1))
