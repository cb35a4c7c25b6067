"""Input that looks almost right: payloads with more behind them, odd line ends, days without a date."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from castlake.plans import facts, warehouse
from castlake.sinks.files import write_reports
from castlake.sources.logs import scan_logs

DAY = dt.date(2024, 5, 1)
# Payloads made up for these tests.
PLAY = '{"act":"aplay","aver":"a-iphone-1","uuid":"u"%s}'


def _line(payload, time="202405011000"):
    return "\t".join([time, "1.1.1.1", *"-----", payload])


@pytest.mark.parametrize("payload, reason", [
    (PLAY % "", None), (" " + PLAY % "" + " ", None), (f"[{PLAY % ''}]", None), (f"[{PLAY % ''},{PLAY % ''}]", None),
    (PLAY % "" + ',"x":5', "payload"), (PLAY % "" + ',"done":1} junk', "payload"),
    (f'[{PLAY % ""}] ,"k":[1]', "payload"), (f"{PLAY % ''},{PLAY % ''}", "payload"), (f"{PLAY % ''}]", "payload"),
    (f"[{PLAY % ''}],[{PLAY % ''}]", "payload"), ((PLAY % "")[:-1], "payload"), ("[]", "no row"), ("", "payload"),
    ((PLAY % "").replace('"', "'"), None), (PLAY % ',"x":True', "payload"), (PLAY % ',"n":{"a":[1]}', None),
    ("5", "payload"), ("null", "payload")])
def test_a_payload_is_one_object_or_one_list(spark, payload, reason):
    lines = spark.createDataFrame([("logs/2024/05/01/a.log", 1, _line(payload))], "log_path string, line_no long, value string")
    found = [r.reason for r in facts.play_checks(lines).collect()]
    assert found == ([] if reason == "no row" else [reason])


def test_lines_end_at_line_feeds_and_days_are_read_below_the_root(spark, tmp_path):
    root = tmp_path / "2023" / "01" / "01" / "it's a log"
    (root / "2024/05/01").mkdir(parents=True)
    lines = [_line(PLAY % ',"note":"a\rb"'), "\r", "x y\x85z"]
    (root / "2024/05/01/a.log").write_bytes("\n".join(lines).encode())
    rows = scan_logs(spark, str(root), DAY, DAY).orderBy("line_no").collect()
    assert [r.value for r in rows] == lines and {r.log_path for r in rows} == {"2024/05/01/a.log"}
    assert [r.date for r in facts.play_facts(scan_logs(spark, str(root))).collect()] == []       # \r is no JSON
    (root / "2024/05/01/a.log").write_bytes((_line(PLAY % "") + "\n").encode())
    assert [r.date for r in facts.play_facts(scan_logs(spark, str(root))).collect()] == [DAY]


def test_reports_forget_pages_that_have_become_empty(spark, tmp_path):
    def write(rows, pages):
        paths = write_reports({"t": spark.createDataFrame(rows, "focus string, pv long")}, str(tmp_path), "days", pages)
        stored = spark.read.schema("pv long, focus string").parquet(paths["t"]).collect()
        return {(r.focus, r.pv) for r in stored}

    write([("a||频道", 1), ("b||频道", 2), ("c", 3)], ["a||频道", "b||频道", "c"])
    assert write([("a||频道", 4)], ["a||频道", "b||频道"]) == {("a||频道", 4), ("c", 3)}


def test_rejects_hold_the_whole_source_row(spark):
    comment = (1714521600, "phone", "7", None, "hello", "1.2.3.4")
    comments = spark.createDataFrame([comment], "create_time long, device string, video_id string, uuid string, "
                                                "barrage_content string, ip string")
    channels = spark.createDataFrame([], "activityId string, channelId string")
    row = json.loads(warehouse.reject_rows(facts.comment_checks(comments, channels)).first().row)
    assert (row["create_time"], row["device"]) == comment[:2]
    events = spark.sql("select 77L as id, date'2024-05-02' as day, timestamp_ntz'2024-05-01 10:00:09' as ctime, 'x' as "
                       "invokerSource, 't' as type, 'a' as from_uid, 'b' as to_uid, 3 as gid, 'ip' as ip, "
                       "-5L as popularity_inc, 9L as total_price")
    row = json.loads(warehouse.reject_rows(facts.gift_checks(events)).first().row)
    assert (row["id"], row["invokerSource"], row["popularity_inc"]) == (77, "x", -5) and row["ctime"].endswith("10:00:09.000")


def test_recovering_late_data_twice_changes_nothing(spark, tmp_path):
    from tests.conftest import data_dir

    wh = warehouse.WarehouseRun(spark, data_dir("sf0.001"), str(tmp_path))
    wh.load_facts()
    wh.build_engagement()
    wh.build_new_users(wh.config.since)
    assert wh.recover_late().count() > 0

    def stored():
        return {name: sorted(map(str, wh.read(name).collect())) for name in ("facts/plays", "facts/gifts", "engagement",
                                                                            "new_users")}
    before = stored()
    assert wh.recover_late().count() == 0 and stored() == before
