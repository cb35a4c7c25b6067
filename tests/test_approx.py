"""Sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

from castlake.plans import runs

EXACT_VIEWERS = """
SELECT make_date(year, month, day) AS date,
       count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS n
FROM live_view_hours GROUP BY 1"""

EXACT_STREAM_VIEWERS = """
SELECT make_date(year, month, day) AS date, vid,
       count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS n
FROM live_view_hours WHERE vid IS NOT NULL GROUP BY 1, 2"""


def _within(estimate: float, exact: int, rel: float = 0.05) -> bool:
    return (exact == 0 and estimate == 0) or abs(estimate - exact) <= rel * exact


def test_daily_viewers(spark, sf_dir, duck):
    exact = dict(duck.execute(EXACT_VIEWERS).fetchall())
    got = {r["date"]: r["viewers"] for r in runs.approx_daily_viewers(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


def test_stream_viewers(spark, sf_dir, duck):
    exact = {(d, v): n for d, v, n in duck.execute(EXACT_STREAM_VIEWERS).fetchall()}
    got = {(r["date"], r["vid"]): r["viewers"]
           for r in runs.approx_stream_viewers(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_active_users(spark, sf_dir, duck):
    from castlake.plans import reference_sql as R

    exact = dict(duck.execute(R.APPROX_ACTIVE_USERS_SQL).fetchall())
    got = {r["date"]: r["users"] for r in runs.approx_active_users(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


def test_gift_price_quantiles(spark, sf_dir):
    gifts = runs.gift_facts(spark, sf_dir).select("date", "total_price").collect()
    by_day = {}
    for r in gifts:
        by_day.setdefault(r["date"], []).append(r["total_price"])
    for r in runs.approx_gift_price_quantiles(spark, sf_dir).collect():
        values = sorted(by_day[r["date"]])
        n = len(values)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert est in values
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
