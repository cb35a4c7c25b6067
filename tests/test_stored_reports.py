"""Runs that store their results: page-flow tables and facts from log folders."""

from __future__ import annotations

import datetime as dt

import pytest

from castlake.plans import defaults as D
from castlake.plans import facts, pageflow, runs, warehouse
from castlake.sources.logs import scan_logs
from castlake.sources.tables import RawTables

DAY = dt.date(2024, 5, 1)
# A line made up for this test.
LINE = "\t".join(["20240501101500", "9.9.9.9", "-", "-", "-", "-", "-",
                  "[{'aver': 'a-aphone-2', 'uuid': 'u1', 'lid': '5'}, {'act': 'aplay', 'idx': 2}]"])


def test_every_page_flow_table_equals_its_query(spark, sf_dir, tmp_path):
    raw = RawTables(spark, sf_dir)
    paths = pageflow.write_page_flow_report(
        raw.page_edges, raw.page_stats, str(tmp_path), D.FOCUS_PAGES, D.REPORT_START,
        D.REPORT_END, D.REPORT_BIDS, D.TOP_NEIGHBOURS)
    for name, path in paths.items():
        expected = getattr(runs, name)(spark, sf_dir)
        stored = spark.read.schema(expected.schema).parquet(path).select(*expected.columns)
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty(), name


@pytest.fixture
def log_root(tmp_path):
    for name in ("2024/05/01/host1/a.log", "2024/05/03/a.log"):
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True)
        path.write_text(f"{LINE}\n")
    return str(tmp_path / "logs")


def test_stored_run_loads_plays_from_log_folders(spark, sf_dir, tmp_path, log_root):
    run = warehouse.WarehouseRun(spark, sf_dir, str(tmp_path / "warehouse"), log_root=log_root)
    run.load_facts(DAY, DAY + dt.timedelta(days=1))          # the second day has no folder
    plays = run.read("facts/plays").collect()
    assert [(r.date, r.uuid, r.sourceId) for r in plays] == [(DAY, "u1", "5")]


def test_one_day_reads_one_log_folder(spark, log_root):
    files = facts.play_checks(scan_logs(spark, log_root, DAY, DAY)).inputFiles()
    assert len(files) == 1 and "2024/05/01/host1" in files[0]
    assert scan_logs(spark, log_root, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=1)).isEmpty()
