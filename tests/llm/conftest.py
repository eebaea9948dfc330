"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with extra columns whose names can cause conflicts."""
    return corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    """Return an empty documents table."""
    return corpus.documents(spark, [])


@pytest.fixture(scope="session")
def data_dir(sample_dirs) -> str:
    """Return the path to a sample corpus of 1,000 documents with labels and pages."""
    return str(sample_dirs / "sf0.01")
