"""Shared fixtures: one local session for the whole run and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from vireo.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="vireo-tests", shuffle_partitions=8)
    # A private checkpoint folder, as the session has none configured.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vireo-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="vireo-run-")
