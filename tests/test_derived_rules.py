"""Rules of engagement, first-seen users, name dimensions and page flow, on built rows."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import deque

from pyspark.sql import functions as F

from castlake.functions.columns import page_class, split_page
from castlake.operators.batching import number_within
from castlake.operators.ranking import top_n_with_tail
from castlake.plans import dimensions, engagement, pageflow, users

D1, D2, D3 = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)


def _plays(spark, rows):
    return spark.createDataFrame(rows, "date date, uuid string, sourceId string")


def _comments(spark, rows):
    return spark.createDataFrame(rows, "date date, uuid string, activityId string")


def _gifts(spark, rows):
    return spark.createDataFrame(rows, "date date, from_uuid string, to_uuid string, total_price long")


def _payments(spark, rows):
    return spark.createDataFrame(rows, "date date, uuid string, money long")


def test_engagement_keeps_gift_only_and_drops_pay_only(spark):
    plays = _plays(spark, [(D1, "a", "c1"), (D1, "a", "c1"), (D1, "", "c1")])
    comments = _comments(spark, [(D1, "", "-1"), (D1, "b", "1001")])
    gifts = _gifts(spark, [(D1, "g", "h1", 30), (D1, "g", "h2", 0)])
    payments = _payments(spark, [(D1, "p", 5), (D1, "a", 7), (D1, "a", -2)])
    rows = {r["uuid"]: r.asDict() for r in
            engagement.daily_engagement(plays, comments, gifts, payments).collect()}
    assert set(rows) == {"a", "", "b", "g"}
    assert rows["a"]["vv_num"] == 2 and rows["a"]["money"] == 5
    assert rows[""]["vv_num"] == 0 and rows[""]["barrage_num"] == 1
    assert (rows["g"]["gift_num"], rows["g"]["gift_price"], rows["g"]["money"]) == (2, 30, 0)


def test_campaign_engagement_limits_all_but_payments(spark):
    plays = _plays(spark, [(D1, "a", "c1"), (D1, "b", "c9")])
    comments = _comments(spark, [(D1, "c", "1001"), (D1, "d", "1002")])
    gifts = _gifts(spark, [(D1, "e", "cast1", 10), (D1, "f", "other", 10)])
    payments = _payments(spark, [(D1, "a", 9), (D1, "x", 4)])
    channels = spark.createDataFrame([("1001", "c1"), ("1002", "c9")],
                                     "activityId string, channelId string")
    cast = spark.createDataFrame([("cast1",)], "cast_uid string")
    rows = {r["uuid"]: r for r in engagement.campaign_engagement(
        plays, comments, gifts, payments, channels, cast, "1001").collect()}
    assert set(rows) == {"a", "c", "e"}
    assert rows["a"]["money"] == 9


def test_new_users_first_day_only(spark):
    eng = spark.createDataFrame([(D1, "a"), (D3, "a"), (D2, "b"), (D1, ""),
                                 (dt.date(2024, 4, 30), "c"), (D2, "c")], "date date, uuid string")
    got = sorted((r["date"], r["uuid"]) for r in users.new_users(eng, D1).collect())
    assert got == [(D1, ""), (D1, "a"), (D2, "b"), (D2, "c")]


def test_profile_fields_and_rejects(spark):
    new = spark.createDataFrame([(D1, "u1"), (D1, "u2"), (D1, "u3"), (D1, "u4")],
                                "date date, uuid string")
    # made-up replies for the test
    replies = spark.createDataFrame([
        ("u1", '{"uuid": "u1", "birthday": "1970-01-01", "sex": null, "isVip": "1"}'),
        ("u1", '{"uuid": "u1", "birthday": "1970-01-01", "sex": null, "isVip": "1"}'),
        ("u2", '{"uuid": "u2", "mobile": "' + "9" * 21 + '"}'),
        ("u3", "not json"),
    ], "uuid string, profile_json string")
    checks = {r["uuid"]: r for r in users.profile_checks(new, replies).collect()}
    assert set(checks) == {"u1", "u2"}
    u1 = checks["u1"]
    assert u1["birthday"] is None and u1["sex"] is None and u1["city"] == "" and u1["isVip"] == "1"
    assert u1["reason"] is None and checks["u2"]["reason"] == "length"


def test_request_batches_are_full_but_last(spark):
    ids = [(D1, f"{i:032x}") for i in range(123)] + [(D2, f"{i:032x}") for i in range(51)]
    ids += [(D2, "")]
    batches = users.profile_request_batches(spark.createDataFrame(ids, "date date, uuid string"))
    rows = batches.collect()
    sizes = {d: sorted((r["size"] for r in rows if r["date"] == d), reverse=True) for d in (D1, D2)}
    assert sizes == {D1: [50, 50, 23], D2: [50, 1]}
    for r in rows:
        parts = r["ids"].split("|")
        assert parts == sorted(parts) and len(parts) == r["size"]
    seen = [(r["date"], u) for r in rows for u in r["ids"].split("|")]
    assert len(seen) == len(set(seen)) == 174


def test_signature_signs_the_sent_text(spark):
    batches = spark.createDataFrame([(D1, 0, "a|b", 2)], "date date, batch long, ids string, size int")
    row = users.signed_profile_requests(batches, "k3y", client_ip="10.0.0.1", source="9").collect()[0]
    text = f"data={row['data']}&invoker=pc&secret_key=k3y".lower()
    assert row["sign"] == hashlib.sha1(text.encode()).hexdigest()
    assert row["data"] == '{"uip":"10.0.0.1","uuid":"a|b","from":"9"}'
    assert row["query"].startswith("invoker=pc&data=%7B%22uip%22")


def test_number_within_is_dense(spark):
    rows = [("g1", f"k{i}") for i in range(300)] + [("g2", "x"), ("g2", "y")]
    df = number_within(spark.createDataFrame(rows, "g string, k string"), ["g"], "k", "n", slices=7)
    got = {}
    for r in df.collect():
        got.setdefault(r["g"], []).append(r["n"])
    assert sorted(got["g1"]) == list(range(300)) and sorted(got["g2"]) == [0, 1]


def _hours(spark, rows):
    return spark.createDataFrame(rows, "type int, vid string, liveid string")


def test_host_names_purge_and_misses(spark):
    hours = _hours(spark, [(1, "10", None), (1, "11", None), (1, "12", None), (1, " 10", None),
                           (1, "abc", None), (2, "10", "uid10"), (2, "11", "other"),
                           (2, None, "uid10")])
    hosts = spark.createDataFrame([(10, "uid10", "A"), (10, "uid10", "A"), (11, "uid11", "B"),
                                   (11, "uid11", "B2"), (12, "uid12", None)],
                                  "id long, uid string, nickName string")
    names = {r["id"]: r["name"] for r in dimensions.host_names(hours, hosts).collect()}
    assert names == {10: "A", 12: None}
    by_rows = {r["id"] for r in dimensions.host_names(hours, hosts, count_rows=True).collect()}
    assert by_rows == {12}
    amb = {r["id"]: r["names"] for r in dimensions.ambiguous_host_ids(hours, hosts).collect()}
    assert amb == {11: 2}
    misses = sorted((r["vid"] or "", r["liveid"]) for r in
                    dimensions.host_stream_name_misses(hours, hosts).collect())
    assert misses == [("", "uid10"), ("11", "other")]
    pairs = [(r["id"], r["uid"], r["name"]) for r in dimensions.host_stream_names(hours, hosts).collect()]
    assert pairs == [(10, "uid10", "A")]


def test_top_n_with_tail_keeps_ties_and_totals(spark):
    rows = [("f", "r1", 9, 1), ("f", "r2", 7, 1), ("f", "r3", 7, 1), ("f", "r4", 3, None),
            ("f", "r5", 1, 2), ("g", "r1", None, 1), ("g", "r2", 5, 1)]
    df = spark.createDataFrame(rows, "grp string, item string, pv long, uv long")
    got = {(r["grp"], r["item"]): (r["pv"], r["uv"]) for r in
           top_n_with_tail(df, ["grp"], "item", 2, "tail").collect()}
    assert got == {("f", "r1"): (9, 1), ("f", "r2"): (7, 1), ("f", "r3"): (7, 1),
                   ("f", "tail"): (4, 2), ("g", "r1"): (None, 1), ("g", "r2"): (5, 1)}


def test_top_n_plan_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("grp"), F.col("id").cast("string").alias("item"),
                                  F.col("id").alias("pv"), F.lit(1).cast("long").alias("uv"))
    plan = top_n_with_tail(df, ["grp"], "item", 5, "tail")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_page_split_and_class(spark):
    df = spark.createDataFrame([("",), ("点播||标题||三",), ("其他页",), ("首页频道页",), (None,)], "p string")
    t, title = split_page("p")
    rows = df.select("p", t.alias("t"), title.alias("title"), page_class(t).alias("c")).collect()
    got = {r["p"]: (r["t"], r["title"], r["c"]) for r in rows}
    assert got[""] == ("启动app", "", "功能页")
    assert got["点播||标题||三"] == ("点播", "标题", "播放页")
    assert got["其他页"] == ("其他页", "", "top100以外页面合集")
    assert got["首页频道页"] == ("首页频道页", "", "频道运营页")
    assert got[None] == (None, None, "top100以外页面合集")


def test_exit_rate_rounding_and_zero_views(spark):
    stats = spark.createDataFrame([("f", D1, 3, 1), ("f", D2, 0, 0), ("f", D3, None, 2)],
                                  "focus string, date date, pv long, exitpagecount long")
    got = {r["date"]: r["exitpage_rate"] for r in pageflow.exit_rate(stats).collect()}
    assert got == {D1: 0.3333, D2: None, D3: None}


def test_page_reach_matches_breadth_first_search(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("a", "c"), ("x", "a"), ("b", "a"),
             ("", "z"), ("c", None)]
    rows = [(D1, "9", r, u, 1, 1) for r, u in edges] + [(D1, "9", "a", "q", 0, 1)]
    df = spark.createDataFrame(rows, "date date, bid string, ref string, url string, pv long, uv long")
    got = {(r["focus"], r["page"]): r["hops"] for r in pageflow.page_reach(df, ["a", "x"]).collect()}
    graph = {}
    for r, u in edges:
        if r and u:
            graph.setdefault(r, set()).add(u)
    want = {}
    for focus in ["a", "x"]:
        seen, queue = {focus: 0}, deque([focus])
        while queue:
            node = queue.popleft()
            for nxt in graph.get(node, ()):
                if nxt not in seen and seen[node] < 3:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        want.update({(focus, p): h for p, h in seen.items() if p != focus})
    assert got == want
