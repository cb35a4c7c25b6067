"""Sinks and sources: idempotent day writes, versions, reports, exports, logs, service calls."""

from __future__ import annotations

import datetime as dt
import json
import os
import sqlite3
import tempfile

from castlake.plans import enrichment, pageflow
from castlake.sinks.export import export_batches
from castlake.sinks.files import read_latest_version, write_days, write_reports, write_version
from castlake.sources.logs import scan_logs

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="castlake-test-")


def test_write_days_replaces_only_its_days(spark):
    path = os.path.join(_scratch(), "t")
    write_days(spark.createDataFrame([(D1, "a"), (D2, "b")], "date date, v string"), path)
    again = spark.createDataFrame([(D1, "c"), (D1, "d")], "date date, v string")
    write_days(again, path)
    write_days(again, path)
    got = sorted((r["date"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(D1, "c"), (D1, "d"), (D2, "b")]
    write_days(spark.createDataFrame([], "date date, v string"), path)
    assert spark.read.parquet(path).count() == 3


def test_dimension_versions(spark):
    path = os.path.join(_scratch(), "dim")
    write_version(spark.createDataFrame([(1, "a")], "id long, name string"), path)
    write_version(spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string"), path)
    assert sorted(r["id"] for r in read_latest_version(spark, path).collect()) == [1, 2]


def test_reports_are_kept_per_focus_page(spark):
    root = _scratch()
    df = spark.createDataFrame([("p1", 1), ("p2", 2)], "focus string, pv long")
    paths = write_reports({"t": df}, root, "20240501_20240507", ["p1", "p2"])
    assert sorted(n for n in os.listdir(paths["t"]) if n.startswith("focus=")) == ["focus=p1", "focus=p2"]


def test_export_batches_logs_failed_batch(spark):
    db = os.path.join(_scratch(), "target.db")
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE engagement (date TEXT, uuid TEXT PRIMARY KEY, vv_num INTEGER)")
    con.execute("INSERT INTO engagement VALUES ('2024-05-01', 'u007', 1)")
    con.commit()
    con.close()
    rows = [(D1, f"u{i:03d}", i) for i in range(25)]
    df = spark.createDataFrame(rows, "date date, uuid string, vv_num long")
    log = export_batches(df, lambda: sqlite3.connect(db, timeout=30), "engagement",
                         batch_size=10).collect()
    assert sorted((r["batch"], r["rows"], r["status"]) for r in log) == [
        (0, 10, "failed"), (1, 10, "ok"), (2, 5, "ok")]
    failed = [r for r in log if r["status"] == "failed"][0]
    assert "u007" in failed["payload"] and "UNIQUE" in failed["error"]
    con = sqlite3.connect(db)
    assert con.execute("SELECT count(*) FROM engagement").fetchone()[0] == 16


def test_fetch_profiles_through_a_service(spark):
    from castlake.plans import users

    def fake_profile_service(query: str) -> str:
        """A made-up profile service for the test: echoes the ids it was asked for."""
        from urllib.parse import parse_qs

        data = json.loads(parse_qs(query)["data"][0])
        ids = data["uuid"].split("|")
        msg = {i: {"uuid": i, "birthday": "1970-01-01", "sex": "1"} for i in ids if i != "gone"}
        return json.dumps({"msg": msg})

    batches = spark.createDataFrame([(D1, 0, "a|b|gone", 3), (D2, 0, "c", 1)],
                                    "date date, batch long, ids string, size int")
    requests = users.signed_profile_requests(batches, "secret")
    replies = enrichment.fetch_profiles(requests, fake_profile_service, concurrency=2)
    got = sorted((r["date"], r["uuid"], r["birthday"], r["sex"], r["city"])
                 for r in enrichment.profile_fields(replies).collect())
    assert got == [(D1, "a", None, "1", ""), (D1, "b", None, "1", ""), (D2, "c", None, "1", "")]


def test_scan_logs_reads_dated_folders(spark):
    root = _scratch()
    for day, names in (("2024/05/01", ["a.log", "b.log"]), ("2024/05/02", ["a.log"]),
                       ("2024/05/03", ["a.log"])):
        os.makedirs(os.path.join(root, day))
        for name in names:
            with open(os.path.join(root, day, name), "w") as f:
                f.write("\n".join(f"{day} {name} line {i}" for i in range(1, 4)) + "\n")
    rows = scan_logs(spark, root, D1, D2).collect()
    assert len(rows) == 9
    for r in rows:
        assert r["value"].endswith(f"line {r['line_no']}")
        assert r["value"].split()[1] == os.path.basename(r["log_path"])


def test_page_flow_report_tables(spark, sf_dir):
    from castlake.plans import defaults as D
    from castlake.sources.tables import RawTables

    raw = RawTables(spark, sf_dir)
    paths = pageflow.write_page_flow_report(raw.page_edges, raw.page_stats, _scratch(),
                                            D.FOCUS_PAGES, D.REPORT_START, D.REPORT_END,
                                            D.REPORT_BIDS)
    assert set(paths) == {"focus_page_stats", "inbound_flow", "outbound_flow", "flow_totals",
                          "exit_rate", "flow_by_page_type", "flow_by_page_class",
                          "neighbour_page_stats"}
    inbound = spark.read.parquet(paths["inbound_flow"])
    assert inbound.select("focus").distinct().count() == len(D.FOCUS_PAGES)


def test_play_facts_from_log_folders(spark):
    from castlake.plans import facts

    root = _scratch()
    good = "\t".join(["20240501101500", "9.9.9.9", "-", "-", "-", "-", "-",
                      "[{'aver': 'a-aphone-2', 'uuid': 'u1', 'lid': '5'}, {'act': 'aplay', 'idx': 2}]"])
    late = good.replace("20240501", "20240430")
    for day, lines in (("2024/05/01", [good, late, "short\tline"]), ("2024/05/02", [good])):
        os.makedirs(os.path.join(root, day))
        with open(os.path.join(root, day, "edge.log"), "w") as f:
            f.write("\n".join(lines) + "\n")
    checks = facts.play_checks(scan_logs(spark, root, D1, D1)).collect()
    reasons = sorted((r["line_no"], r["reason"]) for r in checks)
    assert reasons == [(1, None), (2, "late"), (3, "fields")]
    loaded = [r for r in checks if r["reason"] is None][0]
    assert (loaded["uuid"], loaded["bid"], loaded["sourceId"], loaded["idx"]) == ("u1", "9", "5", 2)
