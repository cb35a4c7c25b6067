"""Stored runs: a backfill equals its daily runs, a re-run changes nothing, dimensions merge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from castlake.plans import dimensions
from castlake.plans.warehouse import WarehouseRun, refresh_name_dimensions
from castlake.sinks.files import read_latest_version
from castlake.sources.tables import RawTables
from tests.conftest import data_dir

TABLES = ["facts/plays", "facts/comments", "facts/gifts", "facts/payments", "facts/live_views",
          "engagement", "campaign_engagement", "new_users", "campaign_new_users",
          "new_user_profiles", "rejects/facts", "audit/load"]
DAYS = [dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)]


@pytest.fixture(scope="module")
def small_dir():
    return data_dir("sf0.001")


def _rows(spark, root, name):
    df = spark.read.parquet(os.path.join(root, name))
    cols = sorted(df.columns)
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_backfill_equals_daily_runs_and_reruns_change_nothing(spark, small_dir):
    a = tempfile.mkdtemp(prefix="castlake-test-")
    b = tempfile.mkdtemp(prefix="castlake-test-")
    WarehouseRun(spark, small_dir, a).run(DAYS[0], DAYS[-1])
    daily = WarehouseRun(spark, small_dir, b)
    for day in DAYS:
        daily.run(day)
    for name in TABLES:
        assert _rows(spark, a, name) == _rows(spark, b, name), name
    before = {name: _rows(spark, b, name) for name in TABLES}
    daily.run(DAYS[1])
    for name in TABLES:
        assert _rows(spark, b, name) == before[name], name


def test_name_dimension_merge_is_idempotent(spark, small_dir):
    root = tempfile.mkdtemp(prefix="castlake-test-")
    refresh_name_dimensions(spark, small_dir, root)
    refresh_name_dimensions(spark, small_dir, root)
    raw = RawTables(spark, small_dir)
    want = sorted(tuple(r) for r in dimensions.host_names(raw.live_view_hours, raw.live_users).collect())
    got = sorted(tuple(r) for r in read_latest_version(spark, os.path.join(root, "host_names"))
                 .select("id", "name").collect())
    assert got == want
    rooms = read_latest_version(spark, os.path.join(root, "room_names"))
    assert rooms.count() == rooms.distinct().count()


def test_one_fact_backfill_keeps_other_facts_audits(spark, small_dir):
    from castlake.plans import facts
    from castlake.plans.warehouse import source_checks
    from castlake.sinks.files import write_days

    root = tempfile.mkdtemp(prefix="castlake-test-")
    wh = WarehouseRun(spark, small_dir, root)
    wh.load_facts(DAYS[0], DAYS[0])
    before = spark.read.parquet(os.path.join(root, "audit/load")).select("fact").distinct().count()
    checks = source_checks(wh.raw, DAYS[0], DAYS[0])["live_views"]
    write_days(facts.load_audit("live_views", checks), os.path.join(root, "audit/load"),
               ["fact", "date"])
    after = spark.read.parquet(os.path.join(root, "audit/load")).select("fact").distinct().count()
    assert before == after == 5
