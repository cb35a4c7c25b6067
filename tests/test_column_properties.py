"""Column expressions against plain Python on random values."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from castlake.functions.columns import epoch_day_parts, major_units, split_page

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(-2_000_000_000, 4_000_000_000), min_size=1, max_size=50))
def test_epoch_day_parts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t long")
    day, hour, minute = epoch_day_parts("t")
    got = [(r[0], r[1], r[2], r[3]) for r in
           df.select("t", day, hour, minute).collect()]
    for t, d, h, m in got:
        want = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)
        assert (d, h, m) == (want.date(), want.hour, want.minute)


@SETTINGS
@given(st.lists(st.integers(-10**12, 10**12), min_size=1, max_size=50))
def test_major_units_round_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a long")
    for a, got in df.select("a", major_units("a")).collect():
        want = int((Decimal(a) / 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        assert got == want


page_text = st.text(alphabet=st.sampled_from(["a", "点", "|", " ", "b"]), max_size=12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), page_text), min_size=1, max_size=40))
def test_split_page_matches_python(spark, pages):
    df = spark.createDataFrame([(p,) for p in pages], "p string")
    page_type, title = split_page("p")
    for p, t, v in df.select("p", page_type, title).collect():
        if p is None:
            assert (t, v) == (None, None)
        elif p == "":
            assert (t, v) == ("启动app", "")
        else:
            parts = p.split("||")
            assert (t, v) == (parts[0], parts[1] if len(parts) > 1 else "")
