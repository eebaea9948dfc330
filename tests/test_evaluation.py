"""Tests for comparing the scores of two ensemble versions."""

from __future__ import annotations

import pytest

from barmill.boosting.model import Ensemble, BoostedModel, Node
from barmill.operators import evaluation


def make_stump(fold, magnitude):
    tree = [
        Node("a", 1.0, 1, 2),
        Node(leaf_value=-magnitude),
        Node(leaf_value=magnitude),
    ]
    return BoostedModel("x", fold, 0.0, [tree])


def test_compare_ensembles_scores_shared_members_once(spark, monkeypatch):
    df = spark.createDataFrame(
        [(0.0, -2.0), (1.0, -1.0), (2.0, 3.0)], "a double, target double"
    )
    before = Ensemble(
        ["a"], [make_stump(0, 1.0), make_stump(1, 5.0), make_stump(2, 0.5)]
    )
    after = Ensemble(
        ["a"], [make_stump(1, 2.0), make_stump(0, 1.0), make_stump(3, 3.0)]
    )
    old_scores, new_scores = (
        {
            row.model_name: row.r2
            for row in evaluation.evaluate_members(df, version).collect()
        }
        for version in (before, after)
    )
    member_counts = []
    original_predict = evaluation.with_member_predictions

    def predict_spy(features_df, ensemble):
        member_counts.append(len(ensemble.members))
        return original_predict(features_df, ensemble)

    monkeypatch.setattr(evaluation, "with_member_predictions", predict_spy)
    changes = sorted(evaluation.compare_ensembles(df, before, after).collect())
    assert member_counts == [5]
    assert [row[:4] for row in changes] == [
        ("ensemble", False, None, 3),
        ("x_fold0", False, 1, 3),
        ("x_fold1", True, 1, 3),
        ("x_fold3", True, 1, 3),
    ]
    for name, *_, r2_before, r2_after in changes:
        assert [r2_before, r2_after] == pytest.approx(
            [old_scores.get(name), new_scores[name]], abs=1e-12
        )
