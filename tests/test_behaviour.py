"""Jobs on users and pages that plain SQL does not state, against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from castlake.plans import communities, importance, returns, runs, visits
from tests.conftest import data_dir

DAY = dt.date(2024, 5, 1)


def test_accounts_are_grouped_through_shared_devices(spark, sf_dir):
    wh = runs.Warehouse(spark, sf_dir)
    pairs = {tuple(r) for df in (wh.plays(), wh.live_views()) for r in df.select("uuid", "did").collect()}
    group, devices = {}, defaultdict(set)
    near = defaultdict(set)
    for uuid, did in pairs:
        if uuid and did:
            near["a" + uuid].add("d" + did)
            near["d" + did].add("a" + uuid)
    for node in sorted(near):
        if node not in group:
            group[node], todo = node, [node]
            while todo:
                for other in near[todo.pop()]:
                    if other not in group:
                        group[other] = node
                        todo.append(other)
    for node, name in group.items():
        devices[name].add(node)
    want = {(n[1:], g[1:], sum(m[0] == "a" for m in devices[g]), sum(m[0] == "d" for m in devices[g]))
            for n, g in group.items() if n[0] == "a"}
    found = [tuple(r) for r in runs.linked_accounts(spark, sf_dir).collect()]
    assert len(found) == len(want) and set(found) == want


def test_a_device_of_many_accounts_links_them_all(spark):
    plays = spark.createDataFrame([(f"u{i:04}", "shared") for i in range(700)] + [("x", ""), ("", "lone"), ("b", "B")],
                                  "uuid string, did string")
    views = spark.createDataFrame([("u0003", "other"), ("u0003", "other"), ("z", "other")], "uuid string, did string")
    rows = {r.uuid: tuple(r)[1:] for r in communities.linked_accounts(plays, views).collect()}
    assert rows == {**{f"u{i:04}": ("u0000", 701, 2) for i in range(700)}, "z": ("u0000", 701, 2), "b": ("b", 1, 1)}


@pytest.mark.parametrize("edges", [
    [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "dead end", 5), ("a", "a", 2), ("a", "b", 1)],
    [("a", "b", 1), ("", "a", 4), (None, "a", 4), ("b", None, 1), ("a", "c", 0), ("c", "a", None)],
])
def test_page_importance_equals_a_dense_matrix(spark, edges):
    links = [(a, b, w) for a, b, w in edges if a and b is not None and w]
    pages = sorted({x for a, b, _ in links for x in (a, b)})
    moves = np.zeros((len(pages), len(pages)))
    for a, b, w in links:
        moves[pages.index(a), pages.index(b)] += w
    total = moves.sum(axis=1, keepdims=True)
    moves = np.where(total > 0, 0.85 * moves / np.where(total > 0, total, 1) + 0.15 / len(pages), 1 / len(pages))
    share = np.linalg.matrix_power(moves, 500)[0]
    found = importance.page_importance(spark.createDataFrame(edges, "ref string, url string, pv long")).collect()
    assert len(found) == len(pages)
    assert {r.page: round(r.importance, 7) for r in found} == {p: round(s, 7) for p, s in zip(pages, share, strict=True)}


def test_page_importance_without_links(spark):
    assert importance.page_importance(spark.createDataFrame([("", "a", 1)], "ref string, url string, pv long")).count() == 0


def test_return_scores_know_only_the_first_week_and_rank_well(spark, tmp_path):
    activity = runs.Warehouse(spark, data_dir("sf0.01")).engagement().persist()
    start, split, end = DAY, dt.date(2024, 5, 4), dt.date(2024, 5, 7)
    scores = []
    for name, rows in (("all", activity), ("week", activity.where(f"date <= '{end}'"))):
        returns.fit_returns(rows, start, split, end, str(tmp_path / name))
        found = returns.return_scores(rows, start, end, str(tmp_path / name)).collect()
        scores.append({r.uuid: r.score for r in found})
    assert scores[0].keys() == scores[1].keys() and all(abs(s - scores[1][u]) < 1e-6 for u, s in scores[0].items())
    back = {r.uuid for r in activity.where("date between '2024-05-08' and '2024-05-14'").select("uuid").collect()}
    yes, no = ([s for u, s in scores[0].items() if (u in back) == side] for side in (True, False))
    order = np.subtract.outer(yes, no)
    assert len(yes) + len(no) >= 1000 and ((order > 0).mean() + (order == 0).mean() / 2) >= 0.7


def test_return_scores_of_nobody(spark, tmp_path):
    nobody = spark.createDataFrame([], "date date, uuid string, vv_num long, barrage_num long, gift_num long, "
                                       "gift_price long, money long")
    returns.fit_returns(nobody, DAY, DAY, DAY, str(tmp_path / "model"))
    assert not (tmp_path / "model").exists() and returns.return_scores(nobody, DAY, DAY, None).count() == 0


def test_open_visits_over_several_days(spark):
    def at(day, minute):
        return (19844 + day) * 1440 + minute

    def time(day, minute):
        return dt.datetime(2024, 5, 1) + dt.timedelta(days=day, minutes=minute)

    found = [(at(0, 1439), at(3, 5)), (at(0, 10), at(0, 10)), (at(3, 5), at(3, 9)), (at(5, 0), at(5, 0))]
    rows = visits.peak_concurrent_visits(spark.createDataFrame(found, "first long, last long")).collect()
    assert {(r.date, r.open_visits, r.peak_time) for r in rows} == {
        (time(d, 0).date(), n, time(d, m)) for d, n, m in ((0, 1, 10), (1, 1, 0), (2, 1, 0), (3, 2, 5), (5, 1, 0))}
