"""Test positive-unlabelled (PU) learning: class prior, risk and accuracy on held-out labels.

The low-quality texts here are deliberately corrupted.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from barmill.llm import pu_learning, queries, settings
from barmill.llm.quality import (
    fit_quality_model,
    measure,
    compute_quality_features,
    score_quality,
)
from tests.llm import corpus

TEXT_CORRUPTIONS = [
    lambda text: " | ".join(text.split()),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word for word in text.split() for _ in range(6)),
]


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_class_prior_and_latent_classes(prior):
    rng = np.random.default_rng(0)
    pos_probs = np.array([0.5, 0.3, 0.19, 0.01, 0, 0])
    neg_probs = np.array([0, 0, 0.01, 0.29, 0.3, 0.4])
    positives = rng.multinomial(20_000, pos_probs, size=2)
    unlabelled = rng.multinomial(
        50_000, prior * pos_probs + (1 - prior) * neg_probs, size=2
    )
    design_matrix = np.tri(6)
    estimated_prior = pu_learning.estimate_prior(design_matrix, positives, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.015)

    counts = positives.sum(axis=0), unlabelled.sum(axis=0)
    scores = pu_learning.sigmoid(
        design_matrix
        @ pu_learning.minimise_risk(design_matrix, *counts, estimated_prior)
    )
    assert list(scores > 0.5) == list(prior * pos_probs > (1 - prior) * neg_probs)
    true_risk = prior * pos_probs @ (1 - scores) + (1 - prior) * neg_probs @ scores
    risk = pu_learning.non_negative_risk(scores, *counts, prior)
    assert risk == pytest.approx(true_risk, abs=0.005)


def test_risk_stays_non_negative_when_overfitting_positives():
    scores = np.array([1.0, 0.0])
    positives = np.array([5, 0])
    unlabelled = np.array([5, 95])
    assert pu_learning.non_negative_risk(scores, positives, unlabelled, prior=0.8) == 0


def test_features_count_characters_and_words():
    features = measure("Été été été | 42!\nAB".encode())
    assert (
        features["n_words"],
        features["words_per_line"],
        features["letters_per_word"],
    ) == (6, 3, 11 / 6)
    assert features["symbols_per_word"] == features["stutter_share"] == 1 / 6


def test_detects_low_quality_text_without_negative_labels(spark):
    texts = [corpus.generate_text(doc_id, 20 + doc_id % 200) for doc_id in range(1_200)]
    texts[:300] = [
        TEXT_CORRUPTIONS[doc_id % 3](text) for doc_id, text in enumerate(texts[:300])
    ]
    features_df = compute_quality_features(corpus.documents(spark, enumerate(texts)))
    model = fit_quality_model(features_df, spark.range(300, 1_200, 3).toDF("doc_id"))
    assert model.prior == pytest.approx(0.75, abs=0.03)
    rejected_df = features_df.filter(model.score(col("measures")) < 0.3)
    assert sorted(row.doc_id for row in rejected_df.collect()) == list(range(300))


@pytest.mark.parametrize("trusted_ids", [[], [9], [1, 9, 9, 10, 11, None, 777]])
def test_scores_every_edge_case_row(spark, odd_docs, trusted_ids):
    trusted_df = spark.createDataFrame(
        [(doc_id,) for doc_id in trusted_ids], "doc_id long"
    )
    scored_rows = score_quality(odd_docs, trusted_df).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in corpus.make_edge_case_rows()
    )
    non_blank_scores = {row.score for row in scored_rows if row.doc_id not in (1, 2, 3)}
    assert {row.score for row in scored_rows} - non_blank_scores == {0}
    assert all(0 < score <= 1 for score in non_blank_scores) and (
        trusted_ids or non_blank_scores == {0.5}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert score_quality(no_docs, no_docs).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scores = queries.quality_scores(spark, data_dir)
    rates = corpus.held_out_positive_rates(scores, data_dir, "quality")
    assert rates[1] >= 0.95 and rates[0] <= 0.1
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = col("quality").bitwiseXOR(settings.is_quality_holdout().cast("int"))
    labels = settings.table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.quality_scores(spark, str(tmp_path)).exceptAll(scores).isEmpty()
