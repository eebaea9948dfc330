"""Test each pipeline stage on injected cases and edge-case rows. All texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from barmill.llm.simhash import simhash
from tests.llm import corpus

CLEAN_DOCS = [
    (doc_id, corpus.generate_text(doc_id, 1_500), f"source{doc_id % 3}")
    for doc_id in range(60)
]
TOXIC_DOCS = [
    (doc_id, f"{corpus.generate_text(doc_id, 90)} grobnik snarflux", "source0")
    for doc_id in range(100, 112)
]
MISSPELLED_DOC = (120, "you grobnick, you snarfluxx", "source1")
EXACT_DUPLICATE = (200, CLEAN_DOCS[0][1].upper(), "source1")
NEAR_DUPLICATE = (201, CLEAN_DOCS[1][1] + " postscript", "source2")


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("planted")
    rows = [*CLEAN_DOCS, *TOXIC_DOCS, MISSPELLED_DOC, EXACT_DUPLICATE, NEAR_DUPLICATE]
    corpus.documents(spark, rows).write.parquet(str(input_dir / "documents.parquet"))
    labels = [
        (row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS[:40] + TOXIC_DOCS[:9]
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(str(input_dir / "labels.parquet"))
    return str(input_dir)


def run_stages(spark, docs, data_dir, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        input_df = docs
        docs = spark.read.parquet(str(output_dir / name))
        assert name == "packing" or docs.dtypes == input_df.dtypes
        results[name] = docs.collect()
    return results


def ids(rows):
    return Counter(row[0] for row in rows)


def test_stages_drop_injected_cases_and_keep_clean_documents(
    spark, planted_dir, tmp_path
):
    fingerprints = (simhash(row[1].encode()) for row in (CLEAN_DOCS[1], NEAR_DUPLICATE))
    assert (int.__xor__(*fingerprints) % 2**64).bit_count() <= 3
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    results = run_stages(spark, docs, planted_dir, tmp_path)
    assert ids(results["toxicity"]) == ids(
        [*CLEAN_DOCS, EXACT_DUPLICATE, NEAR_DUPLICATE]
    )
    assert ids(results["exact_dedup"]) == ids(
        [*CLEAN_DOCS[1:], EXACT_DUPLICATE, NEAR_DUPLICATE]
    )
    assert ids(results["simhash_near_dedup"]) == ids([*CLEAN_DOCS[1:], EXACT_DUPLICATE])

    words_per_source = Counter()
    for row in results["mixing"]:
        words_per_source[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text)
    assert words_per_source == {
        "source0": 2 * 19 * 1_500,
        "source1": 26_000,
        "source2": 52_000,
    }
    assert ids(row for row in results["packing"] if row.start == 0) == ids(
        results["mixing"]
    )
    end_to_end_rows = corpus_pipeline.run(spark, planted_dir).collect()
    assert Counter(row.ids for row in end_to_end_rows) == Counter(
        row.ids for row in results["packing"]
    )


def test_every_stage_handles_edge_case_rows(spark, odd_docs, planted_dir, tmp_path):
    results = run_stages(spark, odd_docs, planted_dir, tmp_path)
    assert ids(results["toxicity"]) == ids(corpus.make_edge_case_rows())
    expected_ids = [2, 4, 6, 7, 8, 9, 10, 10, None, 2**63 - 1, 11, 12]
    assert ids(results["simhash_near_dedup"]) == Counter(expected_ids)
    assert (
        set(ids(results["packing"]))
        == set(ids(results["mixing"]))
        == set(expected_ids) - {2}
    )


def test_empty_input_returns_no_rows(spark, no_docs, planted_dir, tmp_path):
    assert not any(run_stages(spark, no_docs, planted_dir, tmp_path).values())
