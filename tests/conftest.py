"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale-factor folders comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from castlake.session import build_session

TABLES = ["play_log_lines", "comment_audit", "live_channels", "gift_events", "pay_orders",
          "live_view_hours", "live_users", "live_rooms", "page_edges", "page_stats",
          "user_profiles", "videos", "collections", "classes", "video_plays"]


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]", app_name="castlake-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="castlake-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duckdb_views(sf_dir)
