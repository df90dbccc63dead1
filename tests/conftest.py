"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from streetcanopy.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app="streetcanopy-tests")
    session.conf.set("streetcanopy.output.dir", tempfile.mkdtemp(prefix="streetcanopy-test-out-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small):
    import duckdb

    con = duckdb.connect()
    for name in ("road_segments", "gvi_points", "tree_cover", "spatial_refs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small}/{name}.parquet')")
    yield con
    con.close()
