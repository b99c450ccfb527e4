"""Shared fixtures: one local session and the folder of sample tables."""

from __future__ import annotations

import os

import pytest

from khohang.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest sample tables; the parent folder comes from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, "sf0.001")
