"""Helpers for reading feeds, starting streams and replaying a table through a streaming job.

Each streaming job stores its checkpoint in ``_checkpoint`` inside its output folder, so the two
stay in sync. Restarting a job on the same folder resumes from that checkpoint.

The jobs set no watermark. Bars and corrections can arrive months late and must still be processed,
so state is retained indefinitely. It is stored on disk in RocksDB and partitioned across the
executors by a high-cardinality key.
"""

from __future__ import annotations

import contextlib
import itertools
import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barmill.runtime import scratch_scope, session_settings
from barmill.sources.commits import CommitLog

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark ignores files more than a week older than the newest file it has seen.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema).options(**NO_MAX_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    df: DataFrame,
    arrival_column: str,
    folder: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Backfill a streaming job by appending ``df`` to ``folder`` in ``arrival_column`` order.

    The job processes each slice before the next is written, so a slice is exactly one micro-batch
    regardless of its file count. ``start_job`` must start the job without a trigger interval.
    """
    arrival_time = coalesce(col(arrival_column).cast("double"), lit(math.inf))
    probabilities = [i / n_batches for i in range(1, n_batches)]
    boundaries = df.select(arrival_time.alias("moment")).approxQuantile(
        "moment", probabilities, 0.01
    )
    for lower, upper in itertools.pairwise(sorted({-math.inf, *boundaries, math.inf})):
        df.filter((arrival_time > lower) & (arrival_time <= upper)).write.mode(
            "append"
        ).parquet(folder)
        start_job(read_feed(df.sparkSession, folder, df.schema)).awaitTermination()


def start(
    stream_df: DataFrame,
    commit_log: CommitLog,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that commits each micro-batch to ``commit_log`` exactly once.

    ``write_batch(batch, label)`` performs the commit. With an ``interval`` such as ``"1 minute"``
    the stream keeps running. Without one it processes the available data and stops.
    """
    spark = stream_df.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if commit_log.has(label):
            # Already committed before a restart. The batch must still run to save its state.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(spark):
                write_batch(batch, label)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    missing_conf = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, missing_conf):
        return writer.start(checkpointLocation=f"{commit_log.uri}/_checkpoint")


@contextlib.contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch while it is written to multiple tables, then unpersist it."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
