"""Write plain Parquet tables that are fully overwritten on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from barmill.sources.filesystem import check_safe_to_overwrite

# Codec for large price and feature tables, which Spark's default codec compresses poorly.
DENSE = "zstd"

# zstd compression levels. Higher levels are much slower and barely compress features further.
FAST_LEVEL, DENSE_LEVEL = 1, 5

# Compression is applied per page. This many doubles fill a page of the default size, 1 MiB.
_PAGE_ROWS = 2**17


def write(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    codec: str | None = None,
    level: int = DENSE_LEVEL,
) -> None:
    """Overwrite the table at ``folder``, optionally partitioned by a column."""
    check_safe_to_overwrite(
        rows.sparkSession, folder, f"{partition_by}=" if partition_by else "part-"
    )
    # Prices and features rarely repeat, so dictionary encoding them is wasted work.
    dictionary_options = {
        f"parquet.enable.dictionary#{field.name}": "false"
        for field in rows.schema
        if isinstance(field.dataType, FractionalType)
    }
    compression_options = {
        "parquet.page.row.count.limit": _PAGE_ROWS,
        "parquet.compression.codec.zstd.level": level,
    }
    writer = rows.write.options(
        **dictionary_options, **compression_options, partitionOverwriteMode="static"
    )
    writer.parquet(
        folder, mode="overwrite", partitionBy=partition_by, compression=codec
    )


def overwrite_table(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    codec: str | None = None,
    level: int = DENSE_LEVEL,
) -> DataFrame:
    """Overwrite the table at ``folder`` and return a DataFrame that reads it back."""
    write(rows, folder, partition_by, codec, level)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
