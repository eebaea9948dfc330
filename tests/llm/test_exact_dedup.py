"""Test the radix trie against a dict, and exact deduplication against its reference SQL."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from barmill.llm import queries, queries_sql, radix_trie
from barmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from barmill.llm.radix_trie import KeyStats, merge_with_spill, merge_in_memory
from barmill.runtime import session_settings
from tests.compare import assert_same_rows
from tests.llm import corpus


@pytest.mark.parametrize("max_bytes", [1, 8_000, 10**9])
@pytest.mark.parametrize(
    "shared", [b"", b"one hash for all " * 300], ids=["plain", "colliding"]
)
def test_trie_merges_only_equal_keys_at_any_memory_limit(
    tmp_path, monkeypatch, max_bytes, shared
):
    rng = random.Random(max_bytes)
    expected = defaultdict(list)
    trie_sizes = [0]
    keys = [
        shared + bytes(rng.choices(b"\x00a\xff", k=rng.randrange(6)))
        for _ in range(400)
    ]
    for doc_id, key in enumerate(keys):
        expected[key].append(doc_id)
    original_insert = radix_trie.RadixTrie.insert

    def insert_and_record_size(trie, key, terminal):
        original_insert(trie, key, terminal)
        trie_sizes.append(trie.n_keys)

    monkeypatch.setattr(radix_trie.RadixTrie, "insert", insert_and_record_size)
    entries = ((key, KeyStats(doc_id, 1, [doc_id])) for doc_id, key in enumerate(keys))
    merged = merge_with_spill(
        merge_in_memory(entries, max_bytes), max_bytes, tmp_path.as_uri()
    )
    actual = sorted(
        (key, stats.smallest, stats.copies, sorted(stats.members))
        for key, stats in merged
    )
    assert actual == sorted(
        (key, ids[0], len(ids), ids) for key, ids in expected.items()
    )
    assert max(trie_sizes) <= max_bytes / 500 + 2 and not list(tmp_path.iterdir())


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    expected = corpus.run_sql(queries_sql.EXACT_DUPLICATE_OWNERS, data_dir)
    assert_same_rows(queries.exact_duplicate_owners(spark, data_dir), expected)
    assert not all(expected["kept"].to_pylist())


def test_find_duplicates_handles_skew_and_spilling(spark):
    text = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 1_000).cast("string"))
    docs = spark.range(9_000, numPartitions=6).select("id", text).toDF("doc_id", "text")
    groups = docs.groupBy("text").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("n")
    )
    expected = docs.join(groups, "text").selectExpr(
        "doc_id", "keep_id", "n AS group_size"
    )
    assert_same_rows(
        find_exact_duplicates(docs, max_trie_bytes=50_000).select(*expected.columns),
        expected,
    )


@pytest.mark.parametrize(
    ("keep", "ignore_case"), [("smallest", False), ("largest", True)]
)
def test_find_duplicates_assigns_keep_id_to_edge_case_rows(odd_docs, keep, ignore_case):
    groups = defaultdict(list)
    select_id = min if keep == "smallest" else max
    for doc_id, text, _ in corpus.make_edge_case_rows():
        text_bytes = (text or "").encode()
        groups[text_bytes.lower() if ignore_case else text_bytes].append(doc_id)
    expected = Counter()
    for text_bytes, ids in groups.items():
        keep_id = select_id(set(ids) - {None}, default=None)
        digest = hashlib.sha256(text_bytes).digest()
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )
    assert (
        Counter(find_exact_duplicates(odd_docs, keep, ignore_case).collect())
        == expected
    )


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs, "largest", ignore_case=True)
    assert deduplicated_df.columns == odd_docs.columns
    expected_ids = [2, 3, 4, 6, 7, 8, 9, 10, 10, None, 2**63 - 1, 11, 12]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )


def test_drop_duplicates_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "B"),
        (3, "c"),
        (3, "C"),
        (None, "a"),
        (None, "d"),
        (None, "D"),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_df = drop_exact_duplicates(
            corpus.documents(spark, rows), "largest", ignore_case=True
        )
        # Expect two shuffles: one for the texts and one for the ranks of the retained rows.
        assert (
            deduplicated_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 2
        )
        actual = Counter(
            (row.doc_id, row.text.lower()) for row in deduplicated_df.collect()
        )
    assert actual == Counter([(1, "a"), (2, "b"), (3, "c"), (None, "d")])


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
