"""Shared fixtures: one local Spark session and the folder of sample tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledger_recon.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", 8)
    if not session.conf.get("spark.checkpoint.dir", None):
        # Unset in a bare test session: give it a folder of its own.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledger-recon-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return os.path.join(data_root, "odd")
