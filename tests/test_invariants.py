"""Invariants over the sf0.01 tables: totals kept, keys unique, every line accounted for."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from castlake.plans import facts, pageflow, runs
from castlake.sources.tables import RawTables


@pytest.mark.parametrize("n", [3, 100])
def test_bucketing_keeps_total_views(spark, sf_dir, n):
    edges = RawTables(spark, sf_dir).page_edges
    flow = pageflow.all_pages_flow(edges, n)
    inbound = (edges.where(F.col("url").isNotNull())
               .groupBy(F.col("url").alias("page"), "date", "bid").agg(F.sum("pv").alias("want"))
               .withColumn("direction", F.lit("in")))
    outbound = (edges.where(F.col("ref").isNotNull())
                .groupBy(F.col("ref").alias("page"), "date", "bid").agg(F.sum("pv").alias("want"))
                .withColumn("direction", F.lit("out")))
    got = flow.groupBy("page", "direction", "date", "bid").agg(F.sum("pv").alias("got"))
    keys = ["page", "direction", "date", "bid"]
    joined = got.join(inbound.unionByName(outbound), keys, "full")
    assert joined.where(~F.col("got").eqNullSafe(F.col("want"))).count() == 0
    if n == 3:
        assert flow.where(F.col("neighbour") == "其他页").count() > 0


def test_keys_are_unique(spark, sf_dir):
    eng = runs.daily_engagement(spark, sf_dir)
    assert eng.count() == eng.select("date", "uuid").distinct().count()
    first = runs.new_users(spark, sf_dir)
    assert first.count() == first.select("uuid").distinct().count()
    assert runs.new_user_profiles(spark, sf_dir).groupBy("uuid").count().where("count > 1").count() == 0


def test_every_log_line_is_loaded_rejected_or_not_a_play(spark, sf_dir):
    lines = RawTables(spark, sf_dir).play_log_lines
    checks = facts.play_checks(lines)
    loaded = checks.where(F.col("reason").isNull()).count()
    rejected = checks.where(F.col("reason").isNotNull()).count()
    assert loaded + rejected <= lines.count()
    assert loaded == runs.play_facts(spark, sf_dir).count()
    assert rejected == runs.play_line_rejects(spark, sf_dir).count()


def test_audit_adds_up(spark, sf_dir):
    audit = runs.fact_load_audit(spark, sf_dir)
    assert audit.where(F.col("loaded") > F.col("candidates")).count() == 0
    plays = audit.where(F.col("fact") == "plays").agg(F.sum("loaded")).first()[0]
    assert plays == runs.play_facts(spark, sf_dir).count()
