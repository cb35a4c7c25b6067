"""Physical plans: filters reach the scan, partitions are pruned, no Python runs per row."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from castlake.plans import runs, warehouse
from castlake.sinks.files import write_days
from castlake.sources.tables import RawTables, read_days


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filters_reach_the_scan(spark, sf_dir):
    checks = warehouse.source_checks(RawTables(spark, sf_dir), dt.date(2024, 5, 7),
                                     dt.date(2024, 5, 7))
    assert "GreaterThanOrEqual(create_time," in _plan(checks["comments"])
    assert "LessThan(create_time," in _plan(checks["payments"])
    assert "GreaterThanOrEqual(day,2024-05-07)" in _plan(checks["gifts"])
    assert "EqualTo(day,7)" in _plan(checks["live_views"])


def test_focus_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(runs.inbound_flow(spark, sf_dir))
    assert "In(url," in plan and "GreaterThanOrEqual(date,2024-05-01)" in plan


def test_stored_days_are_pruned(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="castlake-test-"), "t")
    rows = [(dt.date(2024, 5, d), d) for d in range(1, 6)]
    write_days(spark.createDataFrame(rows, "date date, v int"), path)
    df = read_days(spark, path, dt.date(2024, 5, 2), dt.date(2024, 5, 3))
    assert df.count() == 2
    assert "PartitionFilters: [isnotnull(date" in _plan(df)


@pytest.mark.parametrize("name", ["daily_engagement", "campaign_engagement", "new_users",
                                  "new_user_profiles", "inbound_flow", "all_pages_flow",
                                  "live_stream_daily_audience", "host_names", "page_reach",
                                  "profile_request_batches", "play_facts"])
def test_no_python_in_batch_plans(spark, sf_dir, name):
    plan = _plan(getattr(runs, name)(spark, sf_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan


def test_hot_groups_are_cut_before_the_shuffle(spark, sf_dir):
    assert "WindowGroupLimit" in _plan(runs.all_pages_flow(spark, sf_dir))
    assert "WindowGroupLimit" in _plan(runs.top_gift_recipients(spark, sf_dir))


def test_engagement_is_one_aggregation_not_outer_joins(spark, sf_dir):
    plan = _plan(runs.daily_engagement(spark, sf_dir))
    assert "FullOuter" not in plan and "SortMergeJoin" not in plan


def test_broadcast_only_under_the_size_threshold(spark, sf_dir):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    broadcast = runs.comment_facts(spark, sf_dir)
    assert "BroadcastHashJoin" in _plan(broadcast)
    want = sorted(tuple(map(str, r)) for r in broadcast.collect())
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        merged = runs.comment_facts(spark, sf_dir)
        plan = _plan(merged)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert sorted(tuple(map(str, r)) for r in merged.collect()) == want
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
