"""Shared fixtures: one local Spark session, a fresh table store per test, DuckDB."""

from __future__ import annotations

import os
import tempfile

import pytest

from starforge.session import build_session
from starforge.sources.tables import TableStore

@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, extra_conf={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="starforge-tests-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "warehouse"))
