"""Downcast numeric columns to the smallest type that fits their values."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, rint, struct
from pyspark.sql.types import IntegralType

from barmill.operators.statistics import get_numeric_columns

DOWNCAST_PLAN_SCHEMA = (
    "column_name string, min_value double, max_value double, new_type string"
)

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
_FLOAT_MAX = float(np.finfo(np.float32).max)


class ColumnDowncast(NamedTuple):
    """A column's value range and target type."""

    column_name: str
    min_value: float | None
    max_value: float | None
    new_type: str


def plan_downcasts(
    df: DataFrame, count_columns: Collection[str] = ("volume",)
) -> list[ColumnDowncast]:
    """Profile all numeric columns in one pass and choose a target type for each.

    Integer columns stay integers. The ``count_columns``, which are read as doubles, also become
    integers if all their values are whole numbers. Any other column becomes ``float`` if it fits,
    which preserves about seven significant digits.
    """

    def profile_column(name: str) -> Column:
        value = col(name)
        if isinstance(df.schema[name].dataType, IntegralType):
            is_integer = lit(True)
        elif name in count_columns:
            fits_bigint = (value >= -(2.0**63)) & (value < 2.0**63)
            is_integer = bool_and(fits_bigint & (value == rint(value)))
        else:
            is_integer = lit(False)
        return struct(
            F.min(value).cast("double"), F.max(value).cast("double"), is_integer
        )

    names = get_numeric_columns(df)
    profiles = df.agg(*map(profile_column, names)).first()
    return [
        ColumnDowncast(
            name,
            min_value,
            max_value,
            find_smallest_type(min_value or 0, max_value or 0, is_integer),
        )
        for name, (min_value, max_value, is_integer) in zip(
            names, profiles, strict=True
        )
    ]


def find_smallest_type(min_value: float, max_value: float, is_integer: bool) -> str:
    """Return the smallest type whose bounds strictly contain the value range."""
    if not is_integer:
        return "float" if max(-min_value, max_value) < _FLOAT_MAX else "double"
    required_bits = max(-int(min_value), int(max_value) + 1).bit_length() + 1
    return next(
        (name for name, bits in _INTEGER_BITS.items() if bits >= required_bits),
        "bigint",
    )


def apply_downcasts(df: DataFrame, plan: Sequence[ColumnDowncast]) -> DataFrame:
    """Cast each column in ``plan`` to its target type."""
    return df.withColumns(
        {
            downcast.column_name: col(downcast.column_name).cast(downcast.new_type)
            for downcast in plan
        }
    )
