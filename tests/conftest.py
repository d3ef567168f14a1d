"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from deckframe.config import build_session
    extra = {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
             "spark.driver.memory": "8g"}
    session = build_session("local[*]", "deckframe-tests", extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.deckframe.output.dir", tempfile.mkdtemp(prefix="deckframe-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
