"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB
comparison helper."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from tessera.session import build_session  # imported after the path is set

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="tessera-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return DATA_DIR


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(DATA_DIR, "odd")
