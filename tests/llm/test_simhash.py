"""Test SimHash and its connected components against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barmill.llm import bit_slices, queries, simhash
from barmill.llm.components import connected_components
from tests.llm import corpus


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(ids, fingerprints, radius):
    """Label components by propagating the minimum ID over the adjacency matrix until convergence."""
    hashes = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= radius
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def make_clustered_fingerprints(rng, n_clusters, size):
    """Generate clusters by random bit flips, so they include chains, near misses and duplicates."""
    fingerprints = []
    for _ in range(n_clusters):
        cluster = [rng.getrandbits(64)]
        while len(cluster) < size:
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            cluster.append(rng.choice(cluster[:3] + cluster[-2:]) ^ flip_mask)
        fingerprints += cluster
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 6, 9])
def test_bit_sliced_components_match_popcount_reference(radius):
    rng = random.Random(radius)
    sizes = [1, 2, 63, 64, 65, 1, 300, 7]
    buckets = [make_clustered_fingerprints(rng, 1, size) for size in sizes]
    buckets[5] = buckets[4][-1:]
    bucket_ends = np.cumsum(sizes)
    fingerprints = np.array(sum(buckets, []), np.uint64)
    roots = bit_slices.find_component_roots(
        fingerprints, bucket_ends.repeat(sizes), radius
    )
    expected_by_bucket = [
        reference_connected_components(range(end - len(b), end), b, radius)
        for b, end in zip(buckets, bucket_ends)
    ]
    assert roots.tolist() == sum(expected_by_bucket, [])


@pytest.mark.parametrize(("radius", "bucket_size"), [(3, 4096), (3, 40), (1, 100)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, bucket_size):
    rng = random.Random(bucket_size)
    fingerprints = make_clustered_fingerprints(
        rng, 1, 700
    ) + make_clustered_fingerprints(rng, 100, 8)
    ids = rng.sample(range(10**6), len(fingerprints))
    rows = zip(ids, np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = spark.createDataFrame(list(rows), "doc_id long, fingerprint long")
    components_df = simhash.cluster_fingerprints(
        fingerprints_df, radius, bucket_size
    ).select("doc_id", "component_id")
    assert sorted(components_df.collect()) == sorted(
        zip(ids, reference_connected_components(ids, fingerprints, radius))
    )
    buckets_df = simhash._build_candidate_buckets(
        fingerprints_df.select("fingerprint").distinct(), radius, bucket_size
    )
    assert buckets_df.agg(F.max(F.size("members"))).first()[0] <= bucket_size


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain_edges = spark.range(400).selectExpr("id AS left", "id + 1 AS right")
    star_edges = spark.range(1_000, 6_000).selectExpr("id AS left", "-1L AS right")
    component_sizes = (
        connected_components(chain_edges.union(star_edges)).groupBy("component").count()
    )
    assert sorted(row["count"] for row in component_sizes.collect()) == [401, 5_001]


def test_sample_corpus_matches_reference_implementation(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").toPandas()
    fingerprints = [reference_simhash(text) for text in docs.text]
    components = reference_connected_components(docs.doc_id, fingerprints, 3)
    expected = zip(
        docs.doc_id, (f"{fingerprint:016x}" for fingerprint in fingerprints), components
    )
    assert sorted(
        queries.near_duplicate_components(spark, data_dir).collect()
    ) == sorted(expected)
    assert len(set(components)) < len(docs)


def test_assigns_fingerprint_and_component_to_every_edge_case_row(odd_docs):
    component_ids = {1: 1, 2: 1, 3: 1, 6: 5, 2**63 - 1: -(2**63)}
    expected = [
        (
            doc_id,
            reference_simhash(text),
            (
                9
                if text == corpus.generate_text(9, 40)
                else component_ids.get(doc_id, doc_id)
            ),
        )
        for doc_id, text, _ in corpus.make_edge_case_rows()
    ]
    actual = simhash.find_near_duplicates(odd_docs).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == Counter(expected)


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    rows = [(1, "a b"), (2, "A  b"), (2, "c d"), (3, "e f"), (3, "e\nf"), (None, "a B")]
    rows += [(None, "g h"), (None, "G H"), (None, "i j")]
    deduplicated_rows = simhash.drop_near_duplicates(
        corpus.documents(spark, rows)
    ).collect()
    expected = [(1, "a"), (2, "c"), (3, "e"), (None, "g"), (None, "i")]
    assert Counter(
        (row.doc_id, row.text[0].lower()) for row in deduplicated_rows
    ) == Counter(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicates(no_docs).collect() == []
