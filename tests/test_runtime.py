"""Tests for scratch tables in the checkpoint directory and temporary session config overrides."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from barmill import runtime
from barmill.sources import filesystem


def make_session_without_checkpoint_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = runtime.ensure_checkpoint_folder(spark).removeprefix("file:")
    materialized_df = runtime.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3 and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )
    assert runtime.new_scratch_path(spark, "same") != runtime.new_scratch_path(
        spark, "same"
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = runtime.materialize(spark.range(3), "outside")
    with runtime.scratch_scope(spark):
        scoped_files = runtime.materialize(outer_df, "inside").inputFiles()
        assert all(map(filesystem.exists, scoped_files))
    assert not any(map(filesystem.exists, scoped_files))
    assert runtime.materialize(outer_df, "afterwards").count() == 3


def test_checkpoint_dir_is_required_except_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_checkpoint_folder(make_session_without_checkpoint_folder("yarn"))
    local_session = make_session_without_checkpoint_folder("local[2]")
    checkpoint_dir = runtime.ensure_checkpoint_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_session_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": 99, "spark.barmill.unset": "x"}
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(KeyError), runtime.session_settings(spark, overrides):
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf
