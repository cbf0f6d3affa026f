"""Shared fixtures: one local Spark session and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    from tradeflow.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="tradeflow-tests-")
    session = build_session(
        "local[*]",
        app_name="tradeflow-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
