"""Parquet tables with atomic commits, for merges and streaming sinks.

A commit writes new subdirectories and then replaces a small manifest, the *head* file, which lists
the live ones. A job that fails mid-commit leaves the tables unchanged, and the retry overwrites the
uncommitted directories. Committed data is never modified or deleted. Concurrent writers are not
supported.
"""

from __future__ import annotations

import contextlib
import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from barmill.operators.rows import sift, ticker_bucket
from barmill.runtime import small_files_conf, create_local_df
from barmill.sources import filesystem, parquet

NUM_BUCKETS_KEY = "spark.barmill.table.tickerBuckets"
DEFAULT_BUCKETS = 4

# A restarted stream replays only its last micro-batch, so a few labels are enough to detect it.
_MAX_RETAINED_LABELS = 16


@dataclass
class Snapshot:
    """Table state after ``n_commits`` commits. ``live`` lists data paths by table and partition."""

    n_buckets: int
    n_commits: int = 0
    labels: list[str] = field(default_factory=list)
    live: dict[str, dict[str, list[str]]] = field(default_factory=dict)


class CommitLog:
    """Tracks atomic commits across a group of tables under one root directory."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self.spark = spark
        self.uri = filesystem.qualify_path(spark, root_dir)
        self._head_file = f"{self.uri}/_head.json"

    def head(self) -> Snapshot:
        """Return the latest snapshot. A new log takes its bucket count from the session config."""
        if not filesystem.exists(self._head_file):
            return Snapshot(
                int(self.spark.conf.get(NUM_BUCKETS_KEY, str(DEFAULT_BUCKETS)))
            )
        return Snapshot(**json.loads(filesystem.read_bytes(self._head_file)))

    def has(self, label: str | None) -> bool:
        """Return whether a recent commit used ``label``, the idempotency key of an input batch."""
        return label in self.head().labels

    @contextlib.contextmanager
    def commit(self, label: str | None = None) -> Iterator[Snapshot]:
        """Yield a snapshot for the tables to update, and commit it if the block succeeds."""
        snapshot = self.head()
        yield snapshot
        snapshot.n_commits += 1
        snapshot.labels = (
            [*snapshot.labels, label][-_MAX_RETAINED_LABELS:]
            if label
            else snapshot.labels
        )
        filesystem.write_bytes(self._head_file, json.dumps(asdict(snapshot)).encode())


class _Table:
    def __init__(self, commit_log: CommitLog, name: str, schema: str) -> None:
        self.folder = commit_log
        self.name = name
        self.schema = schema
        self.uri = f"{commit_log.uri}/{name}"

    def superseded_folders(self) -> list[str]:
        """List directories the latest snapshot no longer uses, for a retention policy to expire."""
        snapshot = self.folder.head()
        live_paths = {path for paths in self._live(snapshot).values() for path in paths}
        committed_paths = [
            f"{commit_dir}/{partition}".rstrip("/")
            for commit_dir in filesystem.list_folders(self.uri)
            if int(commit_dir.partition("-")[0]) < snapshot.n_commits
            for partition in filesystem.list_folders(f"{self.uri}/{commit_dir}") or [""]
        ]
        return [
            f"{self.uri}/{path}" for path in committed_paths if path not in live_paths
        ]

    def _live(self, snapshot: Snapshot) -> dict[str, list[str]]:
        return snapshot.live.setdefault(self.name, {})

    def _scan(self, paths: Iterable[str], extra_columns: str = "") -> DataFrame:
        spark = self.folder.spark
        uris = [f"{self.uri}/{path}" for path in paths]
        if not uris:
            return create_local_df(spark, [], self.schema + extra_columns)
        with small_files_conf(spark):
            reader = spark.read.schema(self.schema + extra_columns)
            return reader.parquet(*uris, recursiveFileLookup=True)


class AppendTable(_Table):
    """An append-only table with two-level compaction.

    Every ``fan_in`` commits are compacted into one directory, and every ``fan_in`` of those are
    compacted again. Each row is written at most three times, and about a thousand batches end up
    as a single directory to read.
    """

    fan_in = 32

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._scan(self._live(self.folder.head()).get("", []))

    def append(self, snapshot: Snapshot, df: DataFrame) -> None:
        """Append ``df`` as part of the open commit for ``snapshot``."""
        paths = self._live(snapshot).setdefault("", [])
        paths.append(f"{snapshot.n_commits:08d}")
        parquet.write(df, f"{self.uri}/{paths[-1]}")
        for interval in (self.fan_in, self.fan_in**2):
            if (snapshot.n_commits + 1) % interval == 0:
                df = self._scan(paths[-self.fan_in :]).hint("rebalance")
                paths[-self.fan_in :] = [f"{snapshot.n_commits:08d}-of-{interval}"]
                parquet.write(df, f"{self.uri}/{paths[-1]}")


class UpsertTable(_Table):
    """A merge-on-read table in which newer rows replace all older rows with the same key.

    It is partitioned by ``period``, which must be derivable from the key, and by ticker hash bucket
    if the key includes the ticker. An upsert writes only its input rows as a delta, and reads merge
    the deltas with the base data. A partition is compacted once it accumulates ``max_changes``
    deltas; other partitions are not rewritten.
    """

    max_changes = 8

    def __init__(
        self,
        commit_log: CommitLog,
        name: str,
        schema: str,
        key: Sequence[str],
        period: Column | None = None,
    ) -> None:
        super().__init__(commit_log, name, schema)
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self._period = period

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to the partitions that ``near`` maps to."""
        return self._current(self._choose(near))

    def versions(self, near: DataFrame | None = None) -> DataFrame:
        """Return current and replaced rows with no shuffle. ``changed_in`` is null if compacted."""
        return self._stamped(path for paths in self._choose(near) for path in paths)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df`` in its own commit, skipping it if ``label`` was recently committed."""
        if not self.folder.has(label):
            with self.folder.commit(label) as snapshot:
                self.merge(snapshot, df)

    def merge(
        self, snapshot: Snapshot, df: DataFrame, by_bucket: bool = False
    ) -> DataFrame:
        """Upsert ``df`` as part of the open commit for ``snapshot`` and return the written rows.

        Set ``by_bucket`` if ``df`` is already partitioned by ticker bucket, to skip the shuffle.
        """
        live_paths = self._live(snapshot)
        commit_id = snapshot.n_commits
        versioned_df = df.select(*self.columns, lit(commit_id).alias("changed_in"))
        written_paths = self._write(
            snapshot, versioned_df, f"{commit_id:08d}", by_bucket
        )
        for partition, path in written_paths.items():
            live_paths.setdefault(partition, []).append(path)
        if to_compact := [
            live_paths[name]
            for name in written_paths
            if len(live_paths[name]) > self.max_changes
        ]:
            compacted_paths = self._write(
                snapshot, self._current(to_compact), f"{commit_id:08d}-folded"
            )
            live_paths.update(
                {partition: [path] for partition, path in compacted_paths.items()}
            )
        return self._scan(written_paths.values())

    def _partition(self, snapshot: Snapshot) -> Column:
        partition_cols = [] if self._period is None else [self._period]
        if "ticker" in self.key:
            partition_cols.append(ticker_bucket(snapshot.n_buckets))
        return concat_ws("_", *partition_cols).alias("part")

    def _choose(self, near: DataFrame | None) -> list[list[str]]:
        live_paths = self._live(snapshot := self.folder.head())
        if near is None or not live_paths:
            return list(live_paths.values())
        target_partitions = near.select(self._partition(snapshot)).distinct().collect()
        return [
            live_paths[row.part] for row in target_partitions if row.part in live_paths
        ]

    def _write(
        self, snapshot: Snapshot, df: DataFrame, path: str, by_bucket: bool = False
    ) -> dict[str, str]:
        output_df = df.select("*", self._partition(snapshot))
        output_df = output_df if by_bucket else output_df.hint("rebalance", "part")
        parquet.write(output_df, f"{self.uri}/{path}", "part", parquet.DENSE)
        partition_dirs = filesystem.list_folders(f"{self.uri}/{path}")
        return {name.removeprefix("part="): f"{path}/{name}" for name in partition_dirs}

    def _stamped(self, paths: Iterable[str]) -> DataFrame:
        return self._scan(paths, ", changed_in int")

    def _current(self, partitions: Sequence[Sequence[str]]) -> DataFrame:
        base_only_df = self._scan(paths[0] for paths in partitions if len(paths) == 1)
        if not (
            changed_partitions := [paths for paths in partitions if len(paths) > 1]
        ):
            return base_only_df
        base_df = self._scan(paths[0] for paths in changed_partitions)
        delta_df = self._stamped(
            path for paths in changed_partitions for path in paths[1:]
        )
        # Pre-filter the base so that only rows that may have been replaced enter the anti join.
        candidates_df, unmatched_df = sift(base_df, delta_df, self.key)
        join_condition = [
            candidates_df[name].eqNullSafe(col(f"changed.{name}")) for name in self.key
        ]
        unchanged_df = candidates_df.join(
            delta_df.alias("changed"), join_condition, "left_anti"
        ).unionByName(unmatched_df)
        if max(map(len, changed_partitions)) > 2:
            latest_commit = F.max("changed_in").over(Window.partitionBy(*self.key))
            delta_df = delta_df.withColumn("_newest", latest_commit).filter(
                "changed_in = _newest"
            )
        return base_only_df.unionByName(unchanged_df).unionByName(
            delta_df.select(*self.columns)
        )
