"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 (and the small ``odd`` copy with
nulls, repeated rows and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from retailrecon.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dirs() -> list[str]:
    root = data_root()
    return [p for p in (os.path.join(root, "sf0.01"), os.path.join(root, "odd")) if os.path.isdir(p)]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retailrecon-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(params=data_dirs(), ids=lambda p: os.path.basename(p))
def data_dir(request):
    return request.param


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="retailrecon-test-")
