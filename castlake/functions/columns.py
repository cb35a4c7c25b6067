"""Column expressions shared by the jobs.

Each function returns a native Spark ``Column`` so whole projections stay in
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from castlake.functions import codes

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_lookup(value: Column | str, table: Mapping[str, str], default: str | None = None) -> Column:
    """Map a text column through a literal code table; unknown or NULL gives ``default``."""
    literal_map = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
    mapped = literal_map[_col(value)]
    return mapped if default is None else F.coalesce(mapped, F.lit(default))


def epoch_day_parts(seconds: Column | str, tz: str = "UTC") -> tuple[Column, Column, Column]:
    """Date, hour and minute of epoch seconds in the zone ``tz``.

    In UTC this is integer arithmetic, independent of the session zone.
    Other zones go through ``convert_timezone`` on a zone-less timestamp.
    """
    s = _col(seconds).cast("long")
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        day = F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))
        in_day = F.pmod(s, F.lit(SECONDS_PER_DAY))
        hour = (in_day / 3600).cast("int")
        minute = (F.pmod(s, F.lit(3600)) / 60).cast("int")
        return day, hour, minute
    utc_wall = F.timestamp_seconds(s).cast("timestamp_ntz")
    session_zone = F.current_timezone()
    local = F.convert_timezone(session_zone, F.lit(tz), utc_wall)
    return F.to_date(local), F.hour(local), F.minute(local)


def epoch_day_bounds(day: dt.date, tz: str = "UTC") -> tuple[int, int]:
    """Half-open epoch-second range ``[start, end)`` of a calendar day in ``tz``.

    Filtering the raw column with this range (rather than wrapping the column
    in a date function) lets the filter reach the Parquet scan.
    """
    from zoneinfo import ZoneInfo

    zone = ZoneInfo(tz)
    start = dt.datetime.combine(day, dt.time(), tzinfo=zone)
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=zone)
    return int(start.timestamp()), int(end.timestamp())


def date_spine(start: dt.date | str, end: dt.date | str) -> Column:
    """Inclusive sequence of dates, to be exploded into one row per day."""
    return F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day"))


def compact_time_parts(text: Column | str) -> tuple[Column, Column, Column, Column]:
    """Parse the ``YYYYMMDDHHMM`` prefix of a compact time stamp.

    Returns (valid, date, hour, minute); ``valid`` is false for a prefix that
    is not twelve digits forming a real date and time of day.
    """
    t = _col(text)
    day = F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd")
    hour = F.substring(t, 9, 2).try_cast("int")
    minute = F.substring(t, 11, 2).try_cast("int")
    valid = (F.coalesce(t.rlike(r"^[0-9]{12}"), F.lit(False))
             & day.isNotNull() & (hour < 24) & (minute < 60))
    return valid, day, hour, minute


def folder_day(path: Column | str) -> Column:
    """The ``YYYY/MM/DD`` folder day of a file path such as ``logs/2024/05/01/host/a.log``."""
    return F.try_to_date(
        F.regexp_extract(_col(path), r"([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1), "yyyy/MM/dd")


def major_units(hundredths: Column | str) -> Column:
    """Hundredths to whole units, halves rounded away from zero, exactly."""
    return F.round(_col(hundredths).cast("decimal(20,0)") / F.lit(100), 0).cast("long")


def blank_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def nonnegative_or(c: Column | str, default) -> Column:
    """Keep a value that is zero or more; NULL or negative gives ``default``."""
    v = _col(c)
    return F.when(v >= 0, v).otherwise(F.lit(default))


def too_long(limits: Mapping[str, int]) -> Column:
    """True when any listed text column is longer than its limit (in characters)."""
    checks = [F.coalesce(F.char_length(F.col(name)) > limit, F.lit(False))
              for name, limit in limits.items()]
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def split_page(page: Column | str) -> tuple[Column, Column]:
    """Page name to (page type, title).

    The type is the text before the first ``||`` (all of it without one) and
    the title the text between the first and second ``||`` (``''`` without
    one). An empty page is the app launch. NULL stays NULL.
    """
    p = _col(page)
    parts = F.split(p, r"\|\|", -1)
    page_type = F.when(p == "", F.lit(codes.APP_LAUNCH_PAGE)).otherwise(F.get(parts, 0))
    title = (F.when(p == "", F.lit(""))
             .when(p.isNotNull(), F.coalesce(F.get(parts, 1), F.lit(""))))
    return page_type, title


def page_class(page_type: Column | str, classes: Mapping[str, list[str]] = codes.PAGE_CLASSES,
               default: str = codes.DEFAULT_PAGE_CLASS) -> Column:
    """Class of a page type; unlisted types (and NULL) get ``default``."""
    return code_lookup(page_type, codes.page_type_classes(dict(classes)), default)
