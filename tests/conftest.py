"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and the small ``odd`` copy with nulls and repeats, when present).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from reelrank.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("reelrank-tests", master="local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    candidate = os.path.join(data_root, "odd")
    if os.path.isdir(candidate):
        return candidate
    if os.path.isdir(path):
        return path
    pytest.skip("no odd data folder next to the scale folders")
