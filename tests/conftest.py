"""Shared fixtures: one local Spark session and the stored test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from reelstats.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="reelstats-tests-")
    session = build_session("local[8]", "reelstats-tests", shuffle_partitions=8, checkpoint_dir=checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
