"""Readers for the input tables, each stored as ``<name>.parquet`` in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barmill import schemas
from barmill.sources import filesystem

_ROW_GROUP_BYTES = 128 * 2**20


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw archive of all ingested bars, before cleaning."""
    return spark.read.schema(schemas.DAILY_BARS_SCHEMA).parquet(
        f"{data_dir}/daily_bars.parquet"
    )


def quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw quote service responses, one row per attempt."""
    return _read_text_table(
        spark, f"{data_dir}/quote_responses.parquet", schemas.QUOTE_RESPONSES_SCHEMA
    )


def eod_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot of the raw folder, one row per file."""
    return _read_text_table(
        spark, f"{data_dir}/eod_files.parquet", schemas.EOD_FILES_SCHEMA
    )


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained list of tickers to fetch."""
    return spark.read.schema(schemas.TICKER_UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/ticker_universe.parquet"
    )


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the notices of splits, reverse splits and bonus issues, including corrections."""
    reader = spark.read.schema(schemas.CORPORATE_ACTIONS_SCHEMA)
    return reader.parquet(f"{data_dir}/corporate_actions.parquet")


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved ensemble, one row per member."""
    return spark.read.schema(schemas.SAVED_MODELS_SCHEMA).parquet(
        f"{data_dir}/saved_models.parquet"
    )


def _read_text_table(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read a table of raw text, repartitioning it if needed so that parsing uses all cores.

    A single file no larger than a default row group would be parsed by one task, so it is
    repartitioned by its first column, which must be unique. The shuffle costs far less than the
    parsing. Any other input keeps its existing partitioning.
    """
    df = spark.read.schema(schema).parquet(table_path)
    file_system, path = filesystem.get_filesystem(
        filesystem.qualify_path(spark, table_path)
    )
    info = file_system.get_file_info(path)
    if info.is_file and info.size <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df
