"""Shared fixtures: one local Spark session and DuckDB views over the raw tables.

The raw-table folders come from ``TEST_DATA_DIR`` (the folder holding
``sf0.001``, ``sf0.01`` and ``sf0.1``).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from latelens.session import build_session
from latelens.sources.raw import RAW_SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("latelens-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="latelens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def big_dir() -> str:
    return data_dir("sf0.1")


def duck(raw_dir: str):
    import duckdb

    con = duckdb.connect()
    for table in RAW_SCHEMAS:
        path = os.path.join(raw_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="latelens-out-")
