"""Read and write bars as CSV datasets of any size, either combined or partitioned by ticker."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import compute, csv
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count_if,
    lit,
    struct,
    substr,
    url_decode,
    url_encode,
    when,
)

from barmill.functions.csv_text import format_fields
from barmill.operators.bars import repartition_panel
from barmill.runtime import small_files_conf, ship_package
from barmill.schemas import BAR_COLUMNS, SERIES_SCHEMA, SERIES_COLUMNS
from barmill.sources import filesystem

_SCHEMA = f"{SERIES_SCHEMA}, ticker string"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fail on a malformed line or a reordered header instead of returning nulls or swapped columns.
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False}

# Prefix for tickers that are percent-encoded because they are not valid partition folder names.
_ENCODED_PREFIX = "~"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition values that Spark uses in folder names without escaping.
_SAFE_NAME_PATTERN = re.compile(r"[\w .+-]+")

# Marker file that Spark writes when a job succeeds.
_SUCCESS = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# Marker file for a combined dataset with no line breaks in any ticker, so its files are splittable.
_ONE_ROW_PER_LINE = "_ONE_ROW_PER_LINE"


def write_combined(bars: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with all bars. Each part file has a header, with the ticker last."""
    filesystem.check_safe_to_overwrite(bars.sparkSession, folder)
    observation = Observation()
    ticker = col("ticker")
    n_breaks = count_if(ticker.contains("\n") | ticker.contains("\r")).alias("n_breaks")
    _format_csv_columns(bars.observe(observation, n_breaks)).write.mode(
        "overwrite"
    ).options(**_CSV_OPTIONS).csv(folder)
    if not observation.get.get("n_breaks"):
        filesystem.write_bytes(_get_marker_uri(bars.sparkSession, folder), b"")


def read_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset written by :func:`write_combined`."""
    is_multiline = not filesystem.exists(_get_marker_uri(spark, folder))
    reader = spark.read.schema(_SCHEMA).options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=is_multiline
    )
    return reader.csv(folder).fillna({"ticker": ""})


def write_by_ticker(bars: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one ``ticker=...`` partition per ticker, each file sorted by date.

    A typical ticker almost always gets one file. A very large one is written by several tasks.
    Files become visible one at a time, so the export is complete only once ``_SUCCESS`` exists.
    """
    filesystem.check_safe_to_overwrite(bars.sparkSession, folder, parts="ticker=")
    ticker = col("ticker")
    unsupported_chars = filesystem.unsupported_chars_pattern(bars.sparkSession)
    needs_encoding = ticker.rlike(
        rf"\A({_NULL_PARTITION})?\z|\A{_ENCODED_PREFIX}|{unsupported_chars}"
    )
    partition_value = when(
        needs_encoding, concat(lit(_ENCODED_PREFIX), url_encode(ticker))
    ).otherwise(ticker)
    repartitioned_df = repartition_panel(bars.select(*BAR_COLUMNS)).withColumn(
        "ticker", partition_value
    )
    sort_keys = "ticker", asc_nulls_last("date")
    sorted_df = _format_csv_columns(repartitioned_df).sortWithinPartitions(*sort_keys)
    ship_package(bars.sparkSession)
    write_small = functools.partial(
        _write_small_tickers, filesystem.qualify_path(bars.sparkSession, folder)
    )
    remaining_df = sorted_df.mapInArrow(
        write_small, sorted_df.schema
    ).sortWithinPartitions(*sort_keys)
    remaining_df.write.mode("overwrite").partitionBy("ticker").options(
        **_CSV_OPTIONS, **_SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    ).csv(folder)


def read_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset written by :func:`write_by_ticker`. Ticker filters prune partitions."""
    if not filesystem.exists(f"{filesystem.qualify_path(spark, folder)}/{_SUCCESS}"):
        raise FileNotFoundError(f"{folder} holds no finished export")
    with small_files_conf(spark):
        bars = (
            spark.read.schema(_SCHEMA)
            .options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
            .csv(folder)
        )
    partition_value = col("ticker")
    ticker = when(
        partition_value.startswith(_ENCODED_PREFIX),
        url_decode(substr(partition_value, lit(2))),
    )
    return bars.select(
        ticker.otherwise(partition_value).alias("ticker"), *SERIES_COLUMNS
    )


def _write_small_tickers(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ticker that needs no escaping and lies within one batch; yield all other rows.

    Spark's writer spends far longer opening and committing a file than writing a few hundred bars
    to it. A retried task receives the same batches, so it overwrites the first attempt's files.
    """
    file_system, root = filesystem.get_filesystem(uri)
    file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
    header = f"{','.join(SERIES_COLUMNS)}\n".encode()
    write_options = csv.WriteOptions(include_header=False, quoting_style="none")
    for batch in batches:
        runs = compute.run_end_encode(batch["ticker"])
        run_ends = runs.run_ends.to_pylist()
        for ticker, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            if (
                start == 0
                or end == len(batch)
                or not _SAFE_NAME_PATTERN.fullmatch(ticker or "")
            ):
                yield batch[start:end]
                continue
            buffer = pa.BufferOutputStream()
            buffer.write(header)
            csv.write_csv(
                batch[start:end].drop_columns("ticker"), buffer, write_options
            )
            path = f"{root}/ticker={ticker}/{file_name}"
            filesystem.write_file_atomically(
                file_system, path, buffer.getvalue().to_pybytes()
            )


def _get_marker_uri(spark: SparkSession, folder: str) -> str:
    return f"{filesystem.qualify_path(spark, folder)}/{_ONE_ROW_PER_LINE}"


def _format_csv_columns(bars: DataFrame) -> DataFrame:
    return bars.select(*format_fields(struct(*SERIES_COLUMNS)), "ticker")
