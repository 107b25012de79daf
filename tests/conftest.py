"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample tables live under the folder named by ``TEST_DATA_DIR``, which
holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from rapport.session import build_session


def data_dir() -> str:
    try:
        return os.environ["TEST_DATA_DIR"]
    except KeyError:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sample tables") from None


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app="rapport-tests")
    yield session


@pytest.fixture(scope="session")
def tables_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rapport-test-")
