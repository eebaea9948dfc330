"""Validate and parse per-ticker CSV files whose column layouts vary.

Processing is line by line, so a file can be handled by one task or split across many. Validation
shuffles only two counts per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    octet_length,
    sequence,
    size,
    transform,
    when,
)

from barmill.functions import csv_text
from barmill.operators.rows import with_column_evaluated_once
from barmill.runtime import get_parallelism
from barmill.schemas import BAR_COLUMNS, MEASURES, SERIES_COLUMNS

MAX_WHOLE_FILE_BYTES_KEY = "spark.barmill.csv.maxWholeFileBytes"
DEFAULT_MAX_WHOLE_FILE_BYTES = 8 * 2**20

STATUS_OK = "ok"
STATUS_IGNORED = "ignored"
FILE_CHECKS_SCHEMA = "file_name string, status string, n_lines bigint, n_bad bigint, header array<string>"


def get_max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the size above which a file is split across tasks. It does not affect results."""
    return int(
        spark.conf.get(MAX_WHOLE_FILE_BYTES_KEY, str(DEFAULT_MAX_WHOLE_FILE_BYTES))
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse rows of ``file_name`` and ``content``; see :func:`parse_file_splits` for the output.

    Large files are split by line and repartitioned across tasks. Other files are not shuffled.
    """
    spark = files.sparkSession
    lines = col("lines")
    n_parts = col("n_parts")
    content = when(csv_text.is_ticker_file(col("file_name")), col("content")).otherwise(
        ""
    )
    sized_files = files.withColumn(
        "n_parts", ceil(octet_length(content) / get_max_whole_file_bytes(spark))
    )

    def split_into_lines(df: DataFrame) -> DataFrame:
        with_lines = with_column_evaluated_once(
            df, "lines", csv_text.split_lines(content)
        )
        return with_lines.select(
            "file_name", "n_parts", lines, get(lines, 0).alias("header_line")
        )

    lines_per_split = ceil(size(lines) / n_parts).cast("int")
    starts = sequence(lit(1), size(lines) + 1, greatest(lines_per_split, lit(1)))
    slices = explode(
        transform(starts, lambda start: F.slice(lines, start, lines_per_split))
    )
    splits = split_into_lines(sized_files.filter(n_parts > 1)).withColumn(
        "lines", slices
    )
    return _parse_lines(
        split_into_lines(sized_files.filter(n_parts <= 1)).union(
            splits.repartition(get_parallelism(spark))
        )
    )


def parse_file_splits(splits: DataFrame) -> DataFrame:
    """Parse file splits, given as ``file_name``, ``content`` (complete lines) and ``opening``.

    ``opening`` is the start of the file, header first. It is null if the split is a whole file.

    The output has one row per line, including the header, with ``is_bad`` and the parsed bar.
    An empty split yields one row with a null ``is_bad``, so its file still appears in the output.
    """
    with_lines = with_column_evaluated_once(
        splits, "lines", csv_text.split_lines(col("content"))
    )
    first_lines = coalesce(csv_text.split_lines(col("opening")), "lines")
    return _parse_lines(
        with_lines.select(
            "file_name", "lines", get(first_lines, 0).alias("header_line")
        )
    )


def validate_files(parsed_lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, data and bad line counts, and ``header``.

    The status is ``ignored`` (not a top-level ``.csv`` file), ``empty``, ``bad_header``,
    ``bad_line`` or ``ok``. Line counts are null unless the header is valid.
    """
    header = col("header")
    has_duplicate_columns = size(array_distinct(header)) < size(header)
    is_valid_header = array_contains(header, "date") & ~has_duplicate_columns
    status = (
        when(~csv_text.is_ticker_file(col("file_name")), STATUS_IGNORED)
        .when(header.isNull(), "empty")
        .when(~is_valid_header, "bad_header")
        .when(col("n_bad") > 0, "bad_line")
        .otherwise(STATUS_OK)
    )
    # Subtract the header: a valid one counts as a bad line, since "date" does not parse as a date.
    files = parsed_lines.groupBy("file_name", "header_line").agg(
        (count("is_bad") - 1).alias("n_lines"), (count_if("is_bad") - 1).alias("n_bad")
    )
    counts = [
        when(is_valid_header, col(name)).alias(name) for name in ("n_lines", "n_bad")
    ]
    files = with_column_evaluated_once(
        files, "header", csv_text.header_names(col("header_line"))
    )
    return files.select("file_name", status.alias("status"), *counts, "header")


def filter_unreadable_files(file_checks: DataFrame) -> DataFrame:
    """Return the check results for ticker files that failed validation."""
    return file_checks.filter(~col("status").isin(STATUS_OK, STATUS_IGNORED))


def bars(parsed_lines: DataFrame, unreadable_files: DataFrame) -> DataFrame:
    """Return one bar per data line of the readable files. One bad line excludes the whole file."""
    valid_lines = parsed_lines.filter(~col("is_bad")).join(
        unreadable_files, "file_name", "left_anti"
    )
    return valid_lines.select(*BAR_COLUMNS)


def summarize_header_layouts(file_checks: DataFrame) -> DataFrame:
    """Summarize the readable files by column order, listing missing and extra columns."""
    header = col("header")
    layouts = (
        file_checks.filter(col("status") == STATUS_OK)
        .groupBy(array_join(header, ",").alias("layout"))
        .agg(
            count("*").alias("n_files"),
            F.sum("n_lines").alias("n_rows"),
            F.min(header).alias("header"),
        )
    )
    schema_diff = {
        "missing_columns": array_join(array_except(lit(list(MEASURES)), header), ","),
        "extra_columns": array_join(
            array_except(header, lit(list(SERIES_COLUMNS))), ","
        ),
    }
    return layouts.withColumns(schema_diff).drop("header")


def summarize_load(file_checks: DataFrame) -> DataFrame:
    """Count the files, rows and tickers in a load. Each loaded file with data is one ticker."""
    loaded_lines = when(col("status") == STATUS_OK, col("n_lines"))
    return file_checks.agg(
        count_if(col("status") != STATUS_IGNORED).alias("n_files"),
        count(loaded_lines).alias("n_loaded"),
        coalesce(F.sum(loaded_lines), lit(0)).alias("n_rows"),
        count_if(loaded_lines > 0).alias("n_tickers"),
        lit(len(BAR_COLUMNS)).alias("n_columns"),
    )


def _with_file_metadata(files: DataFrame) -> DataFrame:
    """Add the header, ticker and layout columns once per file rather than once per line."""
    with_header = files.withColumn("header", csv_text.header_names(col("header_line")))
    ticker = csv_text.ticker_from_file_name(col("file_name"))
    return with_header.withColumns(
        {"ticker": ticker, "layout": csv_text.layout(col("header"))}
    )


def _parse_lines(splits: DataFrame) -> DataFrame:
    fields, layout = col("fields"), col("layout")
    lines = _with_file_metadata(splits).withColumn("line", explode_outer("lines"))
    with_fields = with_column_evaluated_once(
        lines, "fields", csv_text.split_fields(col("line"))
    )
    validated = with_column_evaluated_once(
        with_fields, "is_bad", csv_text.is_bad_line(fields, layout)
    )
    values = csv_text.parse_fields(when(~col("is_bad"), fields), layout)
    return validated.select("file_name", "header_line", "is_bad", "ticker", *values)
