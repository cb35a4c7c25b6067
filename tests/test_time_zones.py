"""Day boundaries and time parts in a zone other than UTC."""

from __future__ import annotations

import datetime as dt

from castlake.functions.columns import epoch_day_bounds, epoch_day_parts


def test_epoch_parts_in_a_local_zone(spark):
    t = int(dt.datetime(2024, 5, 1, 16, 30, tzinfo=dt.timezone.utc).timestamp())
    df = spark.createDataFrame([(t,), (t - 86400 * 365 * 60,)], "t long")
    for tz, want in (("UTC", (dt.date(2024, 5, 1), 16, 30)),
                     ("Asia/Shanghai", (dt.date(2024, 5, 2), 0, 30)),
                     ("America/New_York", (dt.date(2024, 5, 1), 12, 30))):
        day, hour, minute = epoch_day_parts("t", tz)
        row = df.select(day.alias("d"), hour.alias("h"), minute.alias("m")).first()
        assert (row["d"], row["h"], row["m"]) == want, tz
    old = df.select(*epoch_day_parts("t", "UTC")).collect()[1]
    want = dt.datetime.fromtimestamp(t - 86400 * 365 * 60, dt.timezone.utc)
    assert (old[0], old[1], old[2]) == (want.date(), want.hour, want.minute)


def test_day_bounds_follow_the_zone():
    lo, hi = epoch_day_bounds(dt.date(2024, 5, 1), "Asia/Shanghai")
    assert hi - lo == 86400
    assert lo == int(dt.datetime(2024, 4, 30, 16, tzinfo=dt.timezone.utc).timestamp())
    lo, hi = epoch_day_bounds(dt.date(2024, 3, 10), "America/New_York")
    assert hi - lo == 23 * 3600
