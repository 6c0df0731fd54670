"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is taken from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from seasoncast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="seasoncast-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    """The smallest table set."""
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def duck(small):
    """DuckDB connection with every table of the smallest set registered as a view."""
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    for name in os.listdir(small):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{small}/{name}')")
    yield con
    con.close()
