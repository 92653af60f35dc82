"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from stayrisk import limits
from stayrisk.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a dataset large enough to test held-out accuracy and sampling randomness."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tight_limits(monkeypatch):
    """Lower the size thresholds so that small tables use the query plans meant for very large ones."""
    overrides = {
        "SMALL_TABLE_ROWS": 12,
        "BROADCAST_KEYS": 5,
        "INLINE_LEVELS": 20,
        "JOIN_SALTS": 4,
        "ROWS_PER_SLICE": 25,
        "BROADCAST_NODES": 60,
        "CELL_POINTS": 20,
        "CELLS_PER_CUT": 3,
        "BLOCK_POINTS": 30,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(limits, name, value)
