"""Rules of the fact loaders on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from castlake.plans import facts

D1 = "applog/2024/05/01/a.log"
TS = "20240501103000"
TAB = "\t"


def _line(payload: str, time: str = TS, fields: int = 8) -> str:
    parts = [time, "1.2.3.4", "-", "GET", "/v1/log", "200", "ua", payload]
    if fields == 7:
        parts = parts[:6] + [payload]
    if fields == 9:
        parts = parts + ["extra"]
    return TAB.join(parts)


def _lines(spark, rows):
    return spark.createDataFrame([(p, i + 1, v) for i, (p, v) in enumerate(rows)],
                                 "log_path string, line_no long, value string")


def _checks(spark, rows):
    return {r["line_no"]: r for r in facts.play_checks(_lines(spark, rows)).collect()}


def test_play_line_shapes(spark):
    ident = "'aver': 'app-iphone-5.1', 'did': 'D1', 'uuid': 'u1'"
    rows = [
        (D1, _line("{" + ident + ", 'act': 'aplay', 'idx': 3}", fields=7)),
        (D1, _line("{" + ident + ", 'act': 'aplay', 'idx': 3}", fields=9)),
        (D1, _line("{" + ident + ", 'act': 'pv', 'idx': 3}")),
        (D1, _line("[{'act': 'start', 'aver': 'app-iphone'}, {'act': 'aplay'}]")),
        (D1, _line("[{'act': 'start'}, {'act': 'aplay'}]")),
        (D1, _line("[{" + ident + ", 'lid': '', 'sourceid': '77', 'act': 'start'},"
                   " {'act': 'aplay', 'idx': 5}, {'act': 'aplay', 'idx': 6}]")),
        (D1, _line("{'aver': 'app-tvos-1', 'act': 'aplay', 'auto': True}")),
        (D1, _line("{'aver': 'app-tvos-1', 'act': 'aplay', 'auto': true}")),
        (D1, _line("[{'aver': 'app-ipad-1', 'act': 'aplay'")),
        (D1, _line("{" + ident + ", 'act': 'aplay'}", time="20240430235900")),
        (D1, _line("{" + ident + ", 'act': 'aplay'}", time="2024053")),
        (D1, _line("{'aver': 'app-aphone-1', 'did': '" + "x" * 51 + "', 'act': 'aplay'}")),
        (D1, _line("[]")),
    ]
    got = _checks(spark, rows)
    assert got[1]["reason"] == "fields" and got[2]["reason"] == "fields"
    assert 3 not in got                      # parsed, but no play start: not a reject
    assert got[4]["reason"] == "aver"        # two-segment version
    assert got[5]["reason"] == "aver"        # missing version
    six = got[6]
    assert six["reason"] is None and six["idx"] == 5 and six["sourceId"] == ""
    assert (six["uuid"], six["did"], six["bid"], six["act"]) == ("u1", "D1", "12", "aplay")
    assert got[7]["reason"] == "payload"     # Python literal
    assert got[8]["reason"] is None and got[8]["bid"] is None   # JSON literal, unknown platform
    assert got[9]["reason"] == "payload"     # cut off
    assert got[10]["reason"] == "late"
    assert got[11]["reason"] == "time"
    assert got[12]["reason"] == "length"
    assert 13 not in got                     # empty list: nothing to play


def test_play_defaults_and_date(spark):
    rows = [(D1, _line("{'aver': 'a-aphone-1', 'act': 'aplay', 'sourceid': '9'}"))]
    row = facts.play_facts(_lines(spark, rows)).collect()[0]
    assert (row["date"], row["hour"], row["minute"]) == (dt.date(2024, 5, 1), 10, 30)
    assert (row["uuid"], row["did"], row["sourceId"], row["idx"]) == ("", "", "9", None)
    assert row["activityId"] == "" and row["bid"] == "9"


def test_only_lines_that_may_name_a_play_are_parsed_for_facts(spark):
    lines = _lines(spark, [(D1, _line("{'aver': 'a-aphone-1', 'act': 'hb'}")),
                           (D1, _line("{'aver': 'a-aphone-1', 'uuid': 'u', 'act': 'aplay'}")),
                           (D1, _line('{"aver": "a-aphone-1", "uuid": "escaped", "act": "\\u0061play"}')),
                           (D1, None)])
    assert [r["line_no"] for r in facts.possible_plays(lines).collect()] == [2, 3]
    assert sorted(r["uuid"] for r in facts.play_facts(lines).collect()) == ["escaped", "u"]


def _comments(spark, rows):
    return spark.createDataFrame(rows, "create_time long, device string, video_id string, "
                                       "uuid string, barrage_content string, ip string")


def test_comment_tagging_and_rejects(spark):
    t = 1714559400  # 2024-05-01 10:30:00 UTC
    comments = _comments(spark, [
        (t, "phone", "c2", "u1", "hi", "1.1.1.1"),
        (t, "Phone", "c0", "u1", "", None),
        (t, "pcweb", None, None, "x", "1.1.1.1"),
        (t, "pcweb", "c1", "u2", None, "1.1.1.1"),
        (t, "pcweb", "c1", "u2", "y" * 256, "1.1.1.1"),
        (t, "live-app", "c3", "u3", "z", "1.1.1.1"),
    ])
    channels = spark.createDataFrame(
        [("1001", "c2"), ("1002", "c2"), ("1001", "c2"), ("1001", "c1"), (None, "c3")],
        "activityId string, channelId string")
    checks = facts.comment_checks(comments, channels).collect()
    loaded = sorted((r["uuid"], r["activityId"], r["bid"], r["channelId"], r["ip"])
                    for r in checks if r["reason"] is None)
    assert loaded == [("u1", "-1", "", "c0", "-1"), ("u1", "1001", "13", "c2", "1.1.1.1"),
                      ("u1", "1002", "13", "c2", "1.1.1.1"), ("u3", "-1", "14", "c3", "1.1.1.1")]
    reasons = sorted(r["reason"] for r in checks if r["reason"] is not None)
    assert reasons == ["length", "null_text", "null_user"]
    assert {r["hour"] for r in checks} == {10}


def test_gift_rollup_clamps_after_summing(spark):
    ts = dt.datetime(2024, 5, 1, 10, 30, 5)
    rows = [
        (1, dt.date(2024, 5, 1), ts, "phone", "1", "a", "h", 7, "ip", 10, 5),
        (2, dt.date(2024, 5, 1), ts + dt.timedelta(seconds=20), "phone", "1", "a", "h", 7, "ip", None, -8),
        (3, dt.date(2024, 5, 1), ts, "odd1", "1", "a", "h", -1, "ip", 1, 1),
        (4, dt.date(2024, 5, 1), ts, "odd2", "1", "a", "h", None, "ip", 1, 1),
        (5, dt.date(2024, 5, 2), ts, "phone", "1", "a", "h", 7, "ip", 1, 1),
        (6, dt.date(2024, 5, 1), ts, "phone", None, None, "h", 7, None, 1, 1),
    ]
    events = spark.createDataFrame(rows, "id long, day date, ctime timestamp_ntz, "
                                         "invokerSource string, type string, from_uid string, "
                                         "to_uid string, gid int, ip string, popularity_inc long, "
                                         "total_price long")
    checks = facts.gift_checks(events).collect()
    loaded = sorted((r["bid"], r["gid"], r["from_uuid"], r["mode"], r["popularity_inc"],
                     r["total_price"]) for r in checks if r["reason"] is None)
    assert loaded == [("", "", "a", "1", 1, 1), ("", "", "a", "1", 1, 1),
                      ("13", "7", "", "", 1, 1), ("13", "7", "a", "1", 10, 0)]
    late = [r for r in checks if r["reason"] == "late"]
    assert len(late) == 1 and late[0]["audit_date"] == dt.date(2024, 5, 2)


def test_payment_amounts_round_half_away_from_zero(spark):
    t = 1714559400
    rows = [(i, t, "1030", "p", "t", "u", amount, "3")
            for i, amount in enumerate([0, 49, 150, -200, -250, None, 250])]
    rows += [(10, t, "9999", "p", "t", "u", 100, "3"), (11, t, "110", "p", "t", "u", 100, "2"),
             (12, t, "103", None, "t" * 101, None, 100, "3")]
    orders = spark.createDataFrame(rows, "order_id long, create_time long, platform_id string, "
                                         "product_id string, title string, pay_account string, "
                                         "paid_amount long, status string")
    checks = facts.payment_checks(orders).collect()
    money = sorted(r["money"] for r in checks if r["reason"] is None)
    assert money == [-3, -2, 0, 2, 3]
    assert [r["reason"] for r in checks if r["reason"]] == ["length"]
    assert {r["bid"] for r in checks} == {"15", "1"}


def test_live_views_keep_repeats_and_blank_nulls(spark):
    rows = [(2024, 5, 1, 3, "1", None, "10", None, None, None)] * 2
    rows += [(2024, 2, 30, 3, "1", "u", "123456789012", "l", "d", 1)]
    hours = spark.createDataFrame(rows, "year int, month int, day int, hour int, bid string, "
                                        "uid string, vid string, liveid string, did string, type int")
    checks = facts.live_view_checks(hours).collect()
    ok = [r for r in checks if r["reason"] is None]
    assert len(ok) == 2 and ok[0]["uuid"] == "" and ok[0]["type"] is None
    assert ok[0]["bid"] == "14" and ok[0]["date"] == dt.date(2024, 5, 1)
    bad = [r for r in checks if r["reason"]]
    assert bad[0]["reason"] == "length" and bad[0]["date"] is None


def test_load_audit_counts_only_candidates(spark):
    checks = spark.createDataFrame(
        [(dt.date(2024, 5, 1), None), (dt.date(2024, 5, 1), None),
         (dt.date(2024, 5, 1), "length"), (dt.date(2024, 5, 1), "late")],
        "date date, reason string")
    row = facts.load_audit("plays", checks).collect()[0]
    assert (row["candidates"], row["loaded"], row["pct"]) == (3, 2, 66.66667)
