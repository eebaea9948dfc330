"""Tests for loading, truncating and saving ensembles, and for writing their forecasts."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when
from barmill.boosting.profiles import TrainingProfile, list_member_names
from barmill.errors import MissingMemberError
from barmill.operators.features import FEATURE_NAMES, feature_table_with_label_dates
from barmill.operators.splits import SplitConfig, TrainingData
from barmill.plans import forecast
from barmill.plans.forecast import score_stored_features, truncate_ensemble
from barmill.runtime import materialize
from barmill.sources import tables
from barmill.sources.models import ModelFolder, ensemble_from_table
from tests import market

QUICK_PROFILE = TrainingProfile(
    "quick", learning_rate=0.2, max_trees=3, max_depth=2, min_leaf_weight=10
)
PROFILES = [QUICK_PROFILE, replace(QUICK_PROFILE, name="longer", max_trees=6)]
SPLIT_CONFIG = SplitConfig(skip_days=10, valid_days=30, n_folds=2)
MEMBER_NAMES = list_member_names(PROFILES, SPLIT_CONFIG.n_folds)


@pytest.fixture(scope="module")
def table(spark, dirty_dir):
    return materialize(
        feature_table_with_label_dates(tables.daily_bars(spark, dirty_dir)), "table"
    )


def perturb_rows(df, condition):
    """Multiply the features and target by -7 in rows that match the condition."""
    factor = when(condition, -7.0).otherwise(1.0)
    return df.withColumns(
        {name: col(name) * factor for name in (*FEATURE_NAMES, "target")}
    )


def test_loading_ensemble_with_missing_member_raises(spark, dirty_dir):
    models_df = tables.saved_models(spark, dirty_dir).filter(
        "model_name <> 'slow_fold3'"
    )
    with pytest.raises(MissingMemberError, match="members: slow_fold3$"):
        ensemble_from_table(models_df, FEATURE_NAMES, list_member_names())


def test_truncate_ensemble_saves_each_member_at_best_round(spark, table, tmp_path):
    ensemble = market.random_ensemble(n_trees=8)
    validation_df = TrainingData(table, SPLIT_CONFIG).rows("valid")
    results_by_member = {
        row[0]: row
        for row in truncate_ensemble(
            validation_df, ensemble, str(tmp_path), 2
        ).collect()
    }
    for original, truncated in zip(
        ensemble.members, ModelFolder(spark, str(tmp_path)).load().members
    ):
        assert (
            truncated.trees
            == original.trees[: results_by_member[original.name].best_round]
        )


def test_forecasts_are_written_with_zstd_compression(spark, table, tmp_path):
    features_dir, models_dir, output_dir = (
        str(tmp_path / name) for name in ("features", "models", "scored")
    )
    table.write.parquet(features_dir)
    ModelFolder(spark, models_dir).save(market.random_ensemble(), version="first")
    output_files = forecast.score_stored_features(
        spark, features_dir, models_dir, output_dir
    ).inputFiles()
    assert output_files and all(path.endswith(".zstd.parquet") for path in output_files)
