"""Spark session setup, shared scratch storage and package distribution to executors."""

from __future__ import annotations

import atexit
import contextlib
import functools
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark import RDD, SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill.sources import filesystem, parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Sorting this many feature rows, first by series and then by month, takes about 300 MB.
SORT_TASK_ROWS = 750_000

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One job generates more classes than the default of 100, and each eviction repeats JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
}

_SHIP_PACKAGE_LOCK = threading.Lock()
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a SparkSession tuned for barmill jobs. The jobs also run on any other session."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("barmill").config(map=conf).getOrCreate()


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_files_conf(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Temporarily tune the session for many small files, such as a file or directory per ticker.

    By default Spark launches one listing task per path and packs only 32 files into a scan task.
    """
    n_cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores,
        "spark.sql.files.openCostInBytes": 2**18,
    }
    return session_settings(spark, settings)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work Spark cannot size: max of cores and shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_sort_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Estimate the partitions needed to sort ``n_rows`` in memory, or ``None`` if one is enough.

    The result is rounded up to a multiple of the core count. Spark sizes tasks by compressed input
    bytes, but a bar with its features takes about ten times that much space during a sort.
    """
    if n_rows <= SORT_TASK_ROWS:
        return None
    n_cores = spark.sparkContext.defaultParallelism
    return math.ceil(n_rows / SORT_TASK_ROWS / n_cores) * n_cores


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    On a cluster, set ``spark.checkpoint.dir`` to a path that all executors can access. Only local
    sessions may leave it unset.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = _get_run_folder(f"file:{tempfile.gettempdir()}").removeprefix(
            "file:"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class _TempFolder:
    """A uniquely named temporary directory, owned by this process and so safe to delete."""

    def __init__(self, parent: str) -> None:
        self.uri = f"{parent}/barmill-{uuid.uuid4().hex}"
        self._store, self._path = filesystem.get_filesystem(self.uri)
        self._store.create_dir(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        with contextlib.suppress(OSError):
            self._store.delete_dir(self._path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in shared storage.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at process exit.
    """
    parent = _SCRATCH_SCOPE.get() or _get_run_folder(_get_checkpoint_uri(spark))
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in a ``with`` block, so streams do not accumulate them."""
    temp_dir = _TempFolder(_get_checkpoint_uri(spark))
    token = _SCRATCH_SCOPE.set(temp_dir.uri)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        temp_dir.remove()


def _get_checkpoint_uri(spark: SparkSession) -> str:
    return filesystem.qualify_path(spark, ensure_checkpoint_folder(spark))


@functools.cache
def _get_run_folder(parent: str) -> str:
    temp_dir = _TempFolder(parent)
    atexit.register(temp_dir.remove)
    return temp_dir.uri


def delete_checkpoint(rdd: RDD) -> None:
    """Delete this run's checkpoint files for ``rdd``. Call only once nothing depends on them."""
    if checkpoint_uri := rdd.getCheckpointFile():
        fs, path = filesystem.get_filesystem(checkpoint_uri)
        with contextlib.suppress(OSError):
            fs.delete_dir(path)


def materialize(df: DataFrame, prefix: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so the result survives executor loss."""
    return parquet.overwrite_table(
        df, new_scratch_path(df.sparkSession, prefix), codec=codec
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    with _SHIP_PACKAGE_LOCK:
        _ship_once(spark.sparkContext)


@functools.cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was imported from a --py-files archive, so executors already have it.
        return
    # Spark serves the files in this directory to all executors, including those added later.
    zip_path = Path(SparkFiles.getRootDirectory(), "barmill-modules.zip")
    with zipfile.ZipFile(zip_path, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    context.addPyFile(str(zip_path))
