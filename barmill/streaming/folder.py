"""Streaming job that ingests files from the raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from barmill.operators import csv_files
from barmill.operators.bars import clean_bars
from barmill.runtime import small_files_conf, materialize
from barmill.schemas import BARS_SCHEMA
from barmill.sources.commits import AppendTable, CommitLog
from barmill.sources.raw_folder import RawFolder
from barmill.streaming import feeds


class FolderIngestJob:
    """Appends the deduplicated bars of each new ticker file to one combined table.

    Each file is loaded only once, so it must be delivered atomically, by a rename. A file contains
    all bars for its ticker, so deduplicating within a micro-batch is enough and no state is needed.
    """

    def __init__(self, spark: SparkSession, raw_folder: str, folder: str) -> None:
        self.spark = spark
        self.raw = RawFolder(spark, raw_folder)
        self.folder = CommitLog(spark, folder)
        self._bars = AppendTable(self.folder, "bars", BARS_SCHEMA)
        self._files = AppendTable(self.folder, "files", csv_files.FILE_CHECKS_SCHEMA)

    def start(
        self, files_per_batch: int = 100_000, interval: str | None = None
    ) -> StreamingQuery:
        """Watch the folder. Each trigger also checks for files that Spark's file source skips."""
        reader = self.spark.readStream.options(**feeds.NO_MAX_FILE_AGE_OPTIONS)
        files = self.raw.stream(reader.option("maxFilesPerTrigger", files_per_batch))
        # Spark skips triggers with no new rows, so add a heartbeat row to force a micro-batch.
        heartbeats = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        stream_df = files.unionByName(
            heartbeats.select("value"), allowMissingColumns=True
        ).drop("value")
        return feeds.start(stream_df, self.folder, self._load, interval)

    def catch_up(self, files_per_batch: int = 100_000) -> None:
        """Load all currently available files, then return."""
        with small_files_conf(self.spark):
            self.start(files_per_batch).awaitTermination()

    def read(self) -> DataFrame:
        """Return the combined bars table."""
        return self._bars.read()

    def files(self) -> DataFrame:
        """Return the status of every file seen so far, including unreadable ones."""
        return self._files.read()

    def _load(self, batch: DataFrame, label: str) -> None:
        is_streamable = self.raw.is_streamable(col("file_name"), col("size"))
        skipped_files = self.raw.listing().filter(~is_streamable)
        unprocessed_files = skipped_files.join(self.files(), "file_name", "left_anti")
        file_splits = batch.dropna(subset="file_name").unionByName(
            self.raw.read(unprocessed_files)
        )
        parsed_df = materialize(
            csv_files.parse_file_splits(file_splits), "parsed-lines"
        )
        if parsed_df.isEmpty():
            return
        file_checks = csv_files.validate_files(parsed_df)
        bars = csv_files.bars(parsed_df, csv_files.filter_unreadable_files(file_checks))
        with self.folder.commit(label) as head:
            self._files.append(head, file_checks)
            self._bars.append(head, clean_bars(bars))
