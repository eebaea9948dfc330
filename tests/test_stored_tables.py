"""Tests for upserts, daily history and incremental features, including crashes and out-of-order data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, udf

from barmill import schemas
from barmill.operators.features import feature_table
from barmill.operators.history import archived_history, compute_daily_upserts
from barmill.operators.rows import sift
from barmill.operators.series import MAX_ROWS_SETTING
from barmill.plans import history
from barmill.plans.features import IncrementalFeatureTable
from barmill.queries import inputs
from barmill.runtime import session_settings
from barmill.sources import filesystem, parquet, tables
from barmill.sources.commits import AppendTable, CommitLog, UpsertTable
from tests import market
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = "key string, value int"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a helper that runs a job and crashes it after it writes data but before it commits."""

    def run_with_crash(job):
        def raise_crash(*_):
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(filesystem, "write_bytes", raise_crash)
            job()

    return run_with_crash


def make_key_value_table(spark, table_dir):
    """Create an upsert table with key 'a' in one partition and all other keys in another."""
    is_key_a = col("key").eqNullSafe("a")
    return UpsertTable(
        CommitLog(spark, str(table_dir)),
        "rows",
        KEY_VALUE_SCHEMA,
        ["key"],
        period=is_key_a,
    )


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = make_key_value_table(spark, tmp_path)
    expected = {}
    table.max_changes = 3
    assert table.read().collect() == []
    for batch_id, keys in enumerate(
        ["aabb", ["b", None], "cc", [None], "a", "ac", "c", "ab"]
    ):
        rows = [(key, 10 * batch_id + i) for i, key in enumerate(keys)]
        table.upsert(spark.createDataFrame(rows, KEY_VALUE_SCHEMA))
        expected |= {key: [row for row in rows if row[0] == key] for key in keys}
        assert_same_rows(
            table.read(),
            spark.createDataFrame(sum(expected.values(), []), KEY_VALUE_SCHEMA),
        )
    assert table.versions().count() == table.read().count()
    active_files = " ".join(table.read().inputFiles())
    assert len(table.superseded_folders()) == 12
    assert not any(
        f"{uri.removeprefix('file:')}/" in active_files
        for uri in table.superseded_folders()
    )
    assert [path.name for path in tmp_path.glob("rows/00000003-folded/part=*")] == [
        "part=false"
    ]


def test_upsert_is_idempotent_per_commit_label(spark, tmp_path):
    table = make_key_value_table(spark, tmp_path)
    for value, label in enumerate(["first", "second", "first"]):
        table.upsert(spark.createDataFrame([("a", value)], KEY_VALUE_SCHEMA), label)
    assert table.read().collect() == [("a", 1)]


def test_appended_batches_are_compacted(spark, tmp_path, stopped_before_commit):
    table = AppendTable(CommitLog(spark, str(tmp_path)), "rows", "id bigint")
    table.fan_in = 3

    def append_batch(batch_id):
        with table.folder.commit(f"batch-{batch_id}") as head:
            table.append(head, spark.range(batch_id, batch_id + 1, 1, 1))

    for batch_id in range(22):
        if batch_id == 8:
            stopped_before_commit(lambda: append_batch(99))
        append_batch(batch_id)
    assert sorted(row.id for row in table.read().collect()) == list(range(22))
    expected_dirs = ["00000008-of-9", "00000017-of-9", "00000020-of-3", "00000021"]
    assert table.folder.head().live == {"rows": {"": expected_dirs}}
    assert len(table.folder.head().labels) < 22


def test_history_is_independent_of_merge_order_batching_and_crashes(
    spark, dirty_dir, tmp_path, stopped_before_commit
):
    archive_df = tables.daily_bars(spark, dirty_dir)
    responses_df, universe_df = inputs.load_responses_and_universe(spark, dirty_dir)
    single_batch_dir = str(tmp_path / "at-once")
    incremental_dir = str(tmp_path / "in-parts")
    for history_dir in (single_batch_dir, incremental_dir):
        history.initialize_history(archive_df, history_dir)
    stopped_before_commit(
        lambda: history.merge_responses(responses_df, universe_df, incremental_dir)
    )
    assert_same_rows(
        *(
            history.open_history_table(spark, d).read()
            for d in (incremental_dir, single_batch_dir)
        )
    )
    for batch_filter in (
        "response_id >= 40",
        "response_id < 20",
        "response_id BETWEEN 10 AND 50",
    ):
        history.initialize_history(archive_df, incremental_dir)
        merged_df = history.merge_responses(
            responses_df.filter(batch_filter), universe_df, incremental_dir
        )
    assert_same_rows(
        merged_df, history.merge_responses(responses_df, universe_df, single_batch_dir)
    )


def test_fetched_bar_replaces_archived_bar_unless_archive_is_newer(spark, tmp_path):
    same_time = market.FETCH_TIME
    later_time = market.FETCH_TIME.replace(hour=23)
    rows = [
        (*bar, landed_at)
        for bar, landed_at in zip(
            market.make_series("A", [1, 2]), [same_time, later_time]
        )
    ]
    history.initialize_history(
        spark.createDataFrame(rows, schemas.DAILY_BARS_SCHEMA), str(tmp_path)
    )
    response = market.make_response(
        5, "A", market.body(*[market.element(n, None) for n in range(3)])
    )
    responses_df = spark.createDataFrame([response], schemas.QUOTE_RESPONSES_SCHEMA)
    merged_df = history.merge_responses(
        responses_df, responses_df, str(tmp_path)
    ).orderBy("trade_date")
    assert merged_df.select("close", "response_id").collect() == [
        (None, 5),
        (2.0, None),
        (None, 5),
    ]


def test_union_of_valid_and_quarantined_bars_matches_archive(
    spark, dirty_dir, tmp_path
):
    archive_df = tables.daily_bars(spark, dirty_dir)
    clean_dir = str(tmp_path / "clean")
    quarantined_df = history.quarantine_bars(
        archive_df, clean_dir, str(tmp_path / "quarantine")
    )
    combined_df = spark.read.parquet(clean_dir).unionByName(
        quarantined_df.drop("reason")
    )
    assert_same_rows(
        combined_df.drop(*schemas.MEASURES), archive_df.drop(*schemas.MEASURES)
    )


def test_incremental_features_match_full_rebuild_after_each_update(spark, tmp_path):
    bars = market.random_walk("A", 600, dirt=0.01) + market.random_walk(
        "B", 90, dirt=0.2
    )
    gap_bars = market.make_series(
        "GAP", [1, 2] * 40 + [None] * 20 + [9] + [None] * 300 + [3, 4] * 40
    )
    rng = random.Random(3)
    rng.shuffle(bars)
    batches = [
        bars[:-30] + gap_bars[:100] + gap_bars[101:],
        [gap_bars[100], bars[-1]],
        bars[-30:-20],
        bars[-25:],
    ]
    table = IncrementalFeatureTable(spark, str(tmp_path))
    received_bars = []
    table.table.max_changes = 2
    for batch in batches:
        received_bars += batch
        table.update(spark.createDataFrame(batch, schemas.BARS_SCHEMA))
        rebuilt_df = feature_table(
            spark.createDataFrame(received_bars, schemas.BARS_SCHEMA)
        )
        assert_same_rows(table.read().drop("added_in"), rebuilt_df)


@pytest.mark.parametrize("max_rows", [400, 100_000])
def test_late_arriving_bars_match_full_rebuild_across_frequencies_and_gaps(
    spark, tmp_path, max_rows
):
    rng = random.Random(4)
    on_time_bars = []
    late_bars = []
    for ticker_id in range(150):
        days_per_bar = rng.choice([0.2, 1, 8, 31])
        closes = []
        while len(closes) < 400:
            closes += [rng.randrange(1, 99) for _ in range(rng.choice([1, 30, 120]))]
            closes += [None] * rng.choice([0, 1, 70])
        for i, bar in enumerate(market.make_series(f"T{ticker_id}", closes)):
            target_batch = late_bars if rng.random() < 0.008 else on_time_bars
            target_batch.append((bar[0], market.day(i * days_per_bar), *bar[2:]))
    table = IncrementalFeatureTable(spark, str(tmp_path))
    with session_settings(spark, {MAX_ROWS_SETTING: max_rows}):
        for batch in (on_time_bars, late_bars):
            table.update(spark.createDataFrame(batch, schemas.BARS_SCHEMA))
    rebuilt_df = feature_table(
        spark.createDataFrame(on_time_bars + late_bars, schemas.BARS_SCHEMA)
    )
    assert_same_rows(table.read().drop("added_in"), rebuilt_df)


def test_update_prunes_partitions_and_rewrites_only_affected_rows(
    spark, tmp_path, stopped_before_commit
):
    bars = market.random_walk("A", 600) + [
        b for t in "BCDEF" for b in market.random_walk(t, 400)
    ]
    late_df = spark.createDataFrame([bars.pop(300), bars[299]], schemas.BARS_SCHEMA)
    table = IncrementalFeatureTable(spark, str(tmp_path))
    table.update(spark.createDataFrame(bars, schemas.BARS_SCHEMA))
    stopped_before_commit(lambda: table.update(late_df))
    assert table.read().count() == len(bars)

    # Temporarily corrupt files for other tickers and distant months, so the update fails if it reads them.
    nearby_df = table.read().filter(
        "ticker = 'A' AND date BETWEEN '2018-11-01' AND '2019-03-31'"
    )
    nearby_files = {
        uri.removeprefix("file://")
        for uri in table.table.read(near=nearby_df).inputFiles()
    }
    all_files = tmp_path.glob("features/00000000/*/*.parquet")
    unrelated_files = {
        path: path.read_bytes() for path in all_files if str(path) not in nearby_files
    }
    assert (len(nearby_files), len(unrelated_files)) == (5, 29)
    for path in unrelated_files:
        path.write_bytes(b"spoiled for the test")
    table.update(late_df)
    table.update(late_df)
    for path, content in unrelated_files.items():
        path.write_bytes(content)

    row_counts_by_commit = dict(
        table.table.versions().groupBy("changed_in").count().collect()
    )
    assert row_counts_by_commit == {0: len(bars), 1: 5 + 1 + 49}
    assert dict(table.read().groupBy("added_in").count().collect()) == {
        0: len(bars),
        1: 1,
    }


def test_sift_separates_candidate_matches_from_unmatched_rows(spark):
    keys = [(None, 1.0), ("a", None), ("a", 0.0), ("b", 2.0)]
    unmatched_keys = [("a", float(i)) for i in range(1, 500)]
    df = spark.createDataFrame(keys * 2 + unmatched_keys, "name string, value double")
    lookup_df = spark.createDataFrame(
        [*keys[:2], ("a", -0.0), *keys[3:] * 2], df.schema
    )
    candidates_df, unmatched_df = sift(df, lookup_df, df.columns)
    assert_same_rows(candidates_df, spark.createDataFrame(keys * 2, df.schema))
    assert_same_rows(unmatched_df, spark.createDataFrame(unmatched_keys, df.schema))


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of every Parquet write, keyed by output path."""
    plans, original_write = {}, parquet.write

    def capture_plan_and_write(df, path, *args, **options):
        df.explain()
        plans[path] = capsys.readouterr().out
        original_write(df, path, *args, **options)

    monkeypatch.setattr(parquet, "write", capture_plan_and_write)
    return plans


def test_feature_write_uses_one_shuffle_and_one_file_per_partition(
    spark, tmp_path, written_plans
):
    bars = [bar for ticker in "ABCDEFGHIJKL" for bar in market.random_walk(ticker, 20)]
    IncrementalFeatureTable(spark, str(tmp_path)).update(
        spark.createDataFrame(bars, schemas.BARS_SCHEMA)
    )
    assert written_plans[f"file:{tmp_path}/features/00000000"].count("Exchange ") == 1
    partitions = tmp_path.glob("features/00000000/part=*")
    assert {len(list(partition.glob("*.parquet"))) for partition in partitions} == {1}


@pytest.mark.parametrize("max_rows", [8, 100_000])
def test_update_deduplicates_without_materializing_affected_bars(
    spark, tmp_path, written_plans, max_rows
):
    bars = market.make_series("A", [1, None, 3] * 4)
    table = IncrementalFeatureTable(spark, str(tmp_path))
    table.update(spark.createDataFrame(bars[:9], schemas.BARS_SCHEMA))
    with session_settings(spark, {MAX_ROWS_SETTING: max_rows}):
        table.update(spark.createDataFrame(bars[4:] * 2, schemas.BARS_SCHEMA))
    assert [row.added_in for row in table.read().orderBy("date").collect()] == [
        0
    ] * 9 + [1] * 3
    assert not any("affected-bars" in path for path in written_plans)


@pytest.mark.parametrize(("max_rows", "n_shuffles"), [(100_000, 1), (8, 2)])
def test_history_initialization_uses_expected_number_of_shuffles(
    spark, tmp_path, written_plans, max_rows, n_shuffles
):
    bars = market.make_series("A", range(6)) + market.make_series("A", range(3, 9))
    bars += market.make_series("B", [1, None]) + market.make_series(None, [5])
    archive_df = spark.createDataFrame(
        [(*bar, market.FETCH_TIME) for bar in bars], schemas.DAILY_BARS_SCHEMA
    )
    with session_settings(spark, {MAX_ROWS_SETTING: max_rows}):
        history.initialize_history(archive_df, str(tmp_path))
    assert (
        written_plans[f"file:{tmp_path}/bars/00000000"].count("Exchange ") == n_shuffles
    )
    assert_same_rows(
        history.open_history_table(spark, str(tmp_path)).read(),
        archived_history(archive_df),
    )


def test_upsert_size_estimation_does_not_scan_existing_rows(spark, monkeypatch):
    def make_landed_bars(ticker, closes, at):
        bars_df = spark.createDataFrame(
            market.make_series(ticker, closes), schemas.BARS_SCHEMA
        )
        return bars_df.withColumn("landed_at", timestamp_seconds(lit(at)))

    n_lookups = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_lookup(_):
        n_lookups.add(1)
        return True

    def counting_sift(df, lookup_df, key):
        return sift(
            df.filter(count_lookup.asNondeterministic()("date")), lookup_df, key
        )

    monkeypatch.setattr("barmill.operators.history.sift", counting_sift)
    existing_df = make_landed_bars("A", [1, 2, 3], at=1).withColumn(
        "n_received", lit(2).cast("bigint")
    )
    upserts_df = compute_daily_upserts(
        existing_df,
        make_landed_bars("A", [7], at=2).union(make_landed_bars("B", [8], at=2)),
        n_buckets=2,
    )
    assert n_lookups.value == 0
    actual = upserts_df.select("ticker", "close", "n_received").collect()
    assert sorted(actual) == [("A", 7, 3), ("B", 8, 1)] and n_lookups.value == 3
