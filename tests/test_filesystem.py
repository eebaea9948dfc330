"""Tests for consistent path resolution in Spark and Arrow, and for file and table overwrites."""

from __future__ import annotations

from pathlib import Path

import pytest

from barmill.errors import OutputConflictError
from barmill.sources import filesystem, parquet


def test_qualifies_relative_path_like_spark(spark):
    fs, path = filesystem.get_filesystem(
        filesystem.qualify_path(spark, "some folder/100%20")
    )
    assert (fs.type_name, Path(path)) == ("local", Path.cwd() / "some folder/100%20")


def test_gcs_path_includes_bucket():
    # The bucket name is a placeholder; no requests are sent to it.
    fs, path = filesystem.get_filesystem("gs://made-up/raw/A+B %20.csv")
    assert (fs.type_name, path) == ("gcs", "made-up/raw/A+B %20.csv")


def test_overwriting_file_leaves_no_temp_files(spark, tmp_path):
    uri = filesystem.qualify_path(spark, str(tmp_path / "new" / "notes.gz"))
    for content in (b"a longer first version", b"second"):
        filesystem.write_bytes(uri, content)
    assert [path.read_bytes() for path in (tmp_path / "new").iterdir()] == [b"second"]


def test_overwrites_existing_table_but_rejects_non_table_directory(spark, tmp_path):
    for n_rows in (5, 2):
        assert (
            parquet.overwrite_table(
                spark.range(n_rows), str(tmp_path / "table")
            ).count()
            == n_rows
        )
    with pytest.raises(OutputConflictError, match="it holds table"):
        parquet.write(spark.range(1), str(tmp_path))
