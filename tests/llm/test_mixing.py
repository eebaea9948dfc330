"""Test that source mixing meets its targets exactly, fills blocks and respects the epoch limit."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, rand

from barmill.llm import mix_plan, mixing, queries
from barmill.llm.mixing import MixConfig, Mixture
from tests.llm import corpus

RULE = MixConfig(budget=1.5, max_epochs=2, block_words=16, n_shards=5)
WEIGHTS = {"hot": 2.0, "small": 3.0, None: 1.0}


@pytest.fixture(scope="module")
def numbered(spark):
    """Return documents of unique words, each encoding its source, document ID and position."""
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        source = rng.choices(["hot", "small", None, "unweighted"], [20, 1, 12, 2])[0]
        words = (
            f"{source}/{doc_id}/{pos}" for pos in range(rng.choice([0, 1, 16, 45]))
        )
        rows.append((doc_id, "\t" + " \n".join(words), source))
    return corpus.documents(spark, rows)


def test_excess_quota_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = np.array([10, 100, 0, 440, 450])
    weights = np.array([3.0, 1, 2, 3, 1])
    assert list(mix_plan.allocate_source_quotas(sizes, weights, 1.5, 2)) == [
        20,
        200,
        0,
        880,
        400,
    ]
    assert list(mix_plan.allocate_source_quotas(sizes, weights, 9, 2)) == list(
        2 * sizes
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 5_000])
def test_permute_returns_every_index_once(size):
    permuted = mix_plan.permute(np.arange(size + 1), size, 42, 7)
    assert sorted(permuted) == list(range(size + 1)) and permuted[-1] == size
    if size > 1_000:
        other_permuted = mix_plan.permute(np.arange(size), size, 42, 8)
        assert (
            abs(
                np.corrcoef([np.arange(size), permuted[:-1], other_permuted])
                - np.eye(3)
            ).max()
            < 0.05
        )


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([300_000, 100_000, 3, 0])
    counts = np.array(list(mix_plan.sample_shard_counts(quotas, 400, seed=1)))
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert counts[:, 1].var() == pytest.approx(1_000 * 0.25 * 0.75, rel=0.25)


def test_spans_blocks_documents_and_usage_are_consistent(numbered):
    mixture = Mixture(numbered, WEIGHTS, RULE)
    blocks = defaultdict(list)
    for span in mixture.spans().orderBy("block_offset").collect():
        assert span.block_offset == len(blocks[span.shard, span.slot])
        positions = range(span.start, span.start + span.length)
        blocks[span.shard, span.slot] += [
            f"{span.source}/{span.doc_id}/{pos}" for pos in positions
        ]
    word_counts = Counter(word for block in blocks.values() for word in block)
    assert max(word_counts.values()) == 2
    assert sum(len(block) != 16 for block in blocks.values()) <= 2 * len(WEIGHTS)
    blocks_per_shard = Counter(shard for shard, _ in blocks)
    assert set(blocks) == {
        (shard, slot) for shard in range(5) for slot in range(blocks_per_shard[shard])
    }
    assert len({blocks[0, slot][0].split("/")[0] for slot in range(20)}) > 1

    assert {row[:2]: row.text.split() for row in mixture.blocks().collect()} == blocks
    assert (
        Counter(w for row in mixture.documents().collect() for w in row.text.split())
        == word_counts
    )
    usage = mixture.usage().toPandas().fillna({"source": "None"}).set_index("doc_id")
    words_per_doc = Counter(int(word.split("/")[1]) for word in word_counts.elements())
    assert usage.taken.to_dict() == {
        doc_id: words_per_doc[doc_id] for doc_id in range(600)
    }
    sources = usage.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert (sources.taken == sources.target.round()).all()
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    assert sources.target["hot"] == pytest.approx(2 * sources.target["None"])
    assert list(sources.taken[["small", "unweighted"]]) == [
        2 * sources["size"]["small"],
        0,
    ]


def test_mix_is_independent_of_partitioning(numbered):
    input_dfs = numbered, numbered.repartition(7, rand(3))
    original, repartitioned = (
        Counter(Mixture(docs, WEIGHTS, RULE).spans().collect()) for docs in input_dfs
    )
    assert original == repartitioned


def test_full_mix_counts_edge_case_rows_and_returns_them_unchanged(odd_docs):
    sources = mixing.list_sources(odd_docs)
    assert sources == ["books", "web", "Émile", None]
    mixture = Mixture(
        odd_docs, dict.fromkeys(sources, 1.0), MixConfig(budget=2, max_epochs=2)
    )
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in corpus.make_edge_case_rows()
    ]
    usage = mixture.usage().select("doc_id", "size", "taken").collect()
    assert Counter(usage) == Counter((doc_id, size, 2 * size) for doc_id, size in sizes)
    non_blank_rows = odd_docs.where(col("text").rlike(r"\S")).collect()
    assert Counter(mixture.documents().collect()) == Counter(non_blank_rows * 2)


def test_empty_input_returns_no_rows(no_docs):
    mixture = Mixture(no_docs, {}, RULE)
    assert mixture.usage().isEmpty() and mixture.documents().isEmpty()


def test_sample_corpus_meets_source_targets(spark, data_dir):
    usage = queries.source_mix_usage(spark, data_dir).toPandas()
    sources = usage.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert usage.doc_id.is_unique and (usage.taken <= 2 * usage["size"]).all()
    assert (sources.taken - sources.target).abs().max() <= 0.5
    assert sources.target.sum() == pytest.approx(1.5 * usage["size"].sum())
    target_per_weight = sources.target / np.resize([3, 1, 2], len(sources))
    is_capped = sources.target == 2 * sources["size"]
    assert (
        np.ptp(target_per_weight[~is_capped]) < 1e-6
        and target_per_weight[is_capped].max() < target_per_weight.max()
    )
