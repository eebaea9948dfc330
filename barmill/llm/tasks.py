"""Helpers for Python code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from barmill.llm.frames import text_or_empty
from barmill.runtime import ship_package

CHUNK_BYTES = 2**21

_MAX_CACHED_WORDS = 2**20
_MAX_CACHED_WORD_LENGTH = 32

Item = TypeVar("Item")


def encode_utf8(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes so that even malformed strings can be passed to Python."""
    return text_or_empty(text).cast("binary")


def map_texts(
    spark: SparkSession,
    func: Callable[[list[bytes]], Iterable],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, a few megabytes of text at a time."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        arrays = [
            pa.array(list(func(chunk)), arrow_type) for chunk in chunked(values(texts))
        ]
        return pa.concat_arrays(arrays or [pa.array([], arrow_type)])

    return map_chunks(encode_utf8(text))


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield each output batch's columns."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def values(column: pa.Array) -> Iterator:
    """Iterate lazily over a column's values to avoid a second in-memory copy of the batch."""
    return (value.as_py() for value in column)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of all ``batches`` as tuples."""
    for batch in batches:
        yield from zip(*map(values, batch.columns), strict=True)


def chunked(
    items: Iterable[Item],
    size_fn: Callable[[Item], int] = len,
    limit: int = CHUNK_BYTES,
) -> Iterator[list[Item]]:
    """Split ``items`` into chunks, emitting each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    numbers = (numbers ^ (numbers >> 30)) * 0xBF58476D1CE4E5B9
    numbers = (numbers ^ (numbers >> 27)) * 0x94D049BB133111EB
    return numbers ^ (numbers >> 31)


class WordCache(dict):
    """Memoize a function by word. A hit costs one lookup, and the cache is cleared when full.

    Long words rarely recur and are not cached, which also bounds the cache size in bytes.
    """

    def __init__(self, func: Callable[[Any], Any]) -> None:
        super().__init__()
        self._compute = func

    def __missing__(self, word: str | bytes) -> Any:
        value = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = value
        return value
