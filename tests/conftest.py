"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from barmill.runtime import build_session
from tests import market


@pytest.fixture(scope="session")
def spark():
    """Create a local session in neither UTC nor the exchange's zone, to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    """Return the folder containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    """Write a small synthetic market dataset with every data quality issue the jobs must handle."""
    folder = tmp_path_factory.mktemp("dirty")
    market.write_dirty_market_data(folder)
    return str(folder)
