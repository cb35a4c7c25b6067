"""Fact loaders: raw inputs to daily fact rows plus their rejects.

Each ``*_checks`` function returns every candidate row once, with the fact
columns, ``reason`` (NULL for a loaded row) and ``audit_date`` (the day a
reject is filed under). ``loaded`` and ``rejected`` split that one plan, so a
job that writes both reads its source once.

None of the loaders shuffles except the gift rollup (a partial/final
aggregate) and the comment tagging join (a broadcast of the small channel
table when its size allows, otherwise a sort-merge join that AQE can split
for the hot channel).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions import codes
from castlake.functions.columns import (blank_if_null, code_lookup, compact_time_parts,
                                        epoch_day_parts, folder_day, major_units,
                                        nonnegative_or, too_long)

PLAY_COLUMNS = ["date", "bid", "hour", "minute", "activityId", "sourceId", "did", "uuid",
                "act", "ip", "aver", "idx"]
COMMENT_COLUMNS = ["date", "bid", "hour", "minute", "activityId", "channelId", "uuid",
                   "barrage", "ip"]
GIFT_COLUMNS = ["date", "bid", "hour", "minute", "mode", "from_uuid", "to_uuid", "gid", "ip",
                "popularity_inc", "total_price"]
PAYMENT_COLUMNS = ["date", "bid", "hour", "minute", "product_id", "title", "uuid", "money"]
LIVE_VIEW_COLUMNS = ["date", "hour", "bid", "uuid", "vid", "liveid", "did", "type"]

# Shape of a log payload element; values of any JSON type arrive as text.
PAYLOAD_OBJECT = "map<string,string>"
# Payload text may use single quotes; NaN and Infinity are not numbers here.
PAYLOAD_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}
LOG_FIELDS = 8
_SKIP = "no_play"


def payload_items(payload: Column) -> Column:
    """The elements of a payload that is one JSON object or a list of them, else NULL.

    The parser ignores text after a value. So the payload is put into a list, followed by an
    element that names its length: only if nothing else is in that list was it one value.
    """
    size = F.length(payload).cast("string")
    one = F.from_json(F.concat(F.lit("["), payload, F.lit(',{"end":"'), size, F.lit('"}]')),
                      f"array<{PAYLOAD_OBJECT}>", PAYLOAD_OPTIONS)
    many = F.from_json(F.concat(F.lit("["), payload, F.lit(',[{"end":"'), size, F.lit('"}]]')),
                       f"array<array<{PAYLOAD_OBJECT}>>", PAYLOAD_OPTIONS)
    # Each use of a parsed value would parse the text again; a lambda's argument is parsed once.
    one = F.transform(F.array(one), lambda x: F.when(
        (F.size(x) == 2) & (F.get(x, 1)["end"] == size), F.slice(x, 1, 1)))
    many = F.transform(F.array(many), lambda x: F.when(
        (F.size(x) == 2) & (F.get(F.get(x, 1), 0)["end"] == size), F.get(x, 0)))
    return F.get(F.when(F.ltrim(payload).startswith("{"), one).otherwise(many), 0)


def loaded(checks: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of a checked fact that pass every rule."""
    return checks.where(F.col("reason").isNull()).select(*columns)


def rejected(checks: DataFrame) -> DataFrame:
    """Rows of a checked fact that are set aside, with their reason."""
    return checks.where(F.col("reason").isNotNull())


def _with_length_reason(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    return df.withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(too_long(limits), F.lit("length"))))


def _with_source_row(df: DataFrame) -> DataFrame:
    """Turn the struct ``source`` of rejected rows into the JSON text ``row``."""
    return df.withColumn("row", F.when(F.col("reason").isNotNull(), F.to_json("source"))).drop("source")


# ---------------------------------------------------------------- plays

def play_checks(lines: DataFrame, platform_codes: dict[str, str] = codes.APP_PLATFORM_CODES,
                limits: dict[str, int] = codes.PLAY_LIMITS,
                act: str = codes.PLAY_START_ACT) -> DataFrame:
    """Parse app log lines ``(log_path, line_no, value)`` into play-start rows.

    A line needs 8 tab-separated fields: 0 time ``YYYYMMDDHHMM...``, 1 ip,
    7 payload (one object or a list of objects, single quotes allowed). The
    matched element is the first one whose ``act`` is ``aplay``; identity
    fields come from the first element. Lines without a play start are not
    facts and not rejects. Reasons, first that applies: ``fields``, ``time``,
    ``payload``, ``aver``, ``late`` (dated off the folder day), ``length``.
    """
    lines = lines.select("log_path", "line_no", "value", F.split("value", "\t", -1).alias("fields"))
    fields = F.col("fields")
    time_ok, day, hour, minute = compact_time_parts(F.get(fields, 0))
    payload = F.get(fields, 7)
    # The line is split and its payload parsed once, inside a one-row lateral
    # view: filters written later cannot be pushed beneath a generator, so
    # they never re-run the parse.
    parsed = lines.select("log_path", "line_no", "value", F.inline(F.array(F.struct(
        F.coalesce(F.size(fields), F.lit(-1)).alias("n_fields"),
        time_ok.alias("time_ok"), day.alias("date"), hour.alias("hour"),
        minute.alias("minute"), F.get(fields, 1).alias("ip"),
        payload_items(payload).alias("items"),
        folder_day("log_path").alias("audit_date")))))
    first = F.get(F.col("items"), 0)
    match_at = F.coalesce(F.array_position(F.transform("items", lambda x: x["act"]), act).cast("int"), F.lit(0))
    matched = F.get(F.col("items"), match_at - 1)

    def has(key: str):
        return F.coalesce(F.map_contains_key(first, key), F.lit(False))

    aver_parts = F.split(first["aver"], "-", -1)
    aver_ok = F.coalesce(F.size(aver_parts) >= 3, F.lit(False))
    reason = (F.when(F.col("n_fields") != LOG_FIELDS, F.lit("fields"))
              .when(~F.col("time_ok"), F.lit("time"))
              .when(F.col("items").isNull(), F.lit("payload"))
              .when(match_at == 0, F.lit(_SKIP))
              .when(~aver_ok, F.lit("aver"))
              .when(~F.coalesce(F.col("date") == F.col("audit_date"), F.lit(False)),
                    F.lit("late")))
    rows = parsed.select(
        "log_path", "line_no", "audit_date",
        F.col("date"),
        code_lookup(F.get(aver_parts, 1), platform_codes).alias("bid"),
        F.col("hour"), F.col("minute"),
        F.lit("").alias("activityId"),
        F.when(has("lid"), first["lid"]).when(has("sourceid"), first["sourceid"])
        .otherwise(F.lit("")).alias("sourceId"),
        F.when(has("did"), first["did"]).otherwise(F.lit("")).alias("did"),
        F.when(has("uuid"), first["uuid"]).otherwise(F.lit("")).alias("uuid"),
        matched["act"].alias("act"),
        F.col("ip"),
        first["aver"].alias("aver"),
        matched["idx"].try_cast("int").alias("idx"),
        reason.alias("reason"), F.col("value").alias("line"),
    ).where(F.col("reason").isNull() | (F.col("reason") != _SKIP))
    # Only a rejected row keeps its line, so that loaded ones stay small where they are stored.
    return _with_length_reason(rows, limits).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line")))


def possible_plays(lines: DataFrame) -> DataFrame:
    """Lines whose text may name a play start: only these are worth parsing if rejects aren't asked for.

    JSON can spell the word differently only with a backslash.
    """
    value = F.col("value")
    return lines.where(value.contains(codes.PLAY_START_ACT) | value.contains("\\"))


def play_facts(lines: DataFrame) -> DataFrame:
    return loaded(play_checks(possible_plays(lines)), PLAY_COLUMNS)


def play_line_rejects(lines: DataFrame) -> DataFrame:
    return rejected(play_checks(lines)).select("log_path", "line_no", "reason")


# ------------------------------------------------------------- comments

def comment_checks(comments: DataFrame, channels: DataFrame,
                   device_codes: dict[str, str] = codes.COMMENT_DEVICE_CODES,
                   limits: dict[str, int] = codes.COMMENT_LIMITS, tz: str = "UTC") -> DataFrame:
    """Tag audited comments with the campaigns of their channel.

    Comments without a user or text are rejected (``null_user`` first, then
    ``null_text``). The rest join the distinct (campaign, channel) pairs:
    a channel in two campaigns doubles its comments and no match (or a NULL
    campaign) gives ``-1``. Over-long rows are rejected with ``length``.
    """
    day, hour, minute = epoch_day_parts("create_time", tz)
    base = comments.select(
        day.alias("date"), hour.alias("hour"), minute.alias("minute"),
        code_lookup("device", device_codes, "").alias("bid"),
        "video_id", "uuid", "barrage_content", "ip", F.struct(*comments.columns).alias("source"))
    pairs = channels.select("activityId", "channelId").distinct()
    good = base.where(F.col("uuid").isNotNull() & F.col("barrage_content").isNotNull())
    tagged = good.join(pairs, good["video_id"] == pairs["channelId"], "left").select(
        "date", "bid", "hour", "minute",
        F.coalesce(pairs["activityId"], F.lit("-1")).alias("activityId"),
        F.coalesce(good["video_id"], F.lit("-1")).alias("channelId"),
        "uuid", F.col("barrage_content").alias("barrage"),
        F.coalesce(F.col("ip"), F.lit("-1")).alias("ip"), "source",
        F.lit(None).cast("string").alias("reason"))
    tagged = _with_length_reason(tagged, limits)
    bad = base.where(F.col("uuid").isNull() | F.col("barrage_content").isNull()).select(
        "date", "bid", "hour", "minute",
        F.lit(None).cast("string").alias("activityId"),
        F.coalesce(F.col("video_id"), F.lit("-1")).alias("channelId"),
        "uuid", F.col("barrage_content").alias("barrage"),
        F.coalesce(F.col("ip"), F.lit("-1")).alias("ip"), "source",
        F.when(F.col("uuid").isNull(), F.lit("null_user"))
         .otherwise(F.lit("null_text")).alias("reason"))
    return _with_source_row(tagged.unionByName(bad)).withColumn("audit_date", F.col("date"))


def comment_facts(comments: DataFrame, channels: DataFrame) -> DataFrame:
    return loaded(comment_checks(comments, channels), COMMENT_COLUMNS)


# ---------------------------------------------------------------- gifts

def _gift_columns(source_codes: dict[str, str]) -> list:
    return [
        code_lookup("invokerSource", source_codes, "").alias("bid"),
        blank_if_null("type").alias("mode"),
        blank_if_null("from_uid").alias("from_uuid"),
        blank_if_null("to_uid").alias("to_uuid"),
        F.when(F.col("gid") >= 0, F.col("gid").cast("string")).otherwise(F.lit("")).alias("gid"),
        blank_if_null("ip").alias("ip"),
        nonnegative_or("popularity_inc", 0).cast("long").alias("popularity_inc"),
        nonnegative_or("total_price", 0).cast("long").alias("total_price"),
    ]


GIFT_ROLLUP_KEYS = ["date", "hour", "minute", "invokerSource", "type", "from_uid", "to_uid",
                    "gid", "ip"]


def gift_event_parts(events: DataFrame) -> DataFrame:
    """Gift events with the date, hour and minute of ``ctime`` and an on-time flag."""
    return events.select(
        F.to_date("ctime").alias("date"), F.hour("ctime").alias("hour"),
        F.minute("ctime").alias("minute"), "day", "invokerSource", "type", "from_uid",
        "to_uid", "gid", "ip", "popularity_inc", "total_price", F.struct(*events.columns).alias("source"),
        F.coalesce(F.to_date("ctime") == F.col("day"), F.lit(False)).alias("on_time"))


def gift_rollup(on_time: DataFrame) -> DataFrame:
    """Sum popularity and price per minute and the other rollup keys (NULLs group together)."""
    return (on_time.groupBy(*GIFT_ROLLUP_KEYS)
            .agg(F.sum("popularity_inc").alias("popularity_inc"),
                 F.sum("total_price").alias("total_price")))


def gift_checks_from_rollup(rolled: DataFrame,
                            source_codes: dict[str, str] = codes.GIFT_SOURCE_CODES,
                            limits: dict[str, int] = codes.GIFT_LIMITS) -> DataFrame:
    """Map rollup rows to gift fact columns, clamp the sums and flag over-long rows."""
    mapped = rolled.select("date", "hour", "minute", *_gift_columns(source_codes),
                           F.lit(None).cast("string").alias("reason"),
                           F.col("date").alias("audit_date"), F.struct(*rolled.columns).alias("source"))
    return _with_source_row(_with_length_reason(mapped, limits))


def gift_checks(events: DataFrame, source_codes: dict[str, str] = codes.GIFT_SOURCE_CODES,
                limits: dict[str, int] = codes.GIFT_LIMITS) -> DataFrame:
    """Roll gift events up per minute, client, mode, sender, recipient, gift and ip.

    Events filed on a day other than the date of their ``ctime`` are
    rejected as ``late`` (dated by the filing day). The rollup runs first and
    the code mapping and clamping after it, so two unknown clients stay two
    rows and a negative sum becomes 0. Over-long groups are rejected.
    """
    ev = gift_event_parts(events)
    rolled = gift_checks_from_rollup(gift_rollup(ev.where(F.col("on_time"))), source_codes,
                                     limits)
    late = ev.where(~F.col("on_time")).select(
        "date", "hour", "minute", *_gift_columns(source_codes),
        F.lit("late").alias("reason"), F.col("day").alias("audit_date"), "source")
    return rolled.unionByName(_with_source_row(late))


def gift_facts(events: DataFrame) -> DataFrame:
    return loaded(gift_checks(events), GIFT_COLUMNS)


# ------------------------------------------------------------- payments

def payment_checks(orders: DataFrame, platform_codes: dict[str, str] = codes.PAYMENT_PLATFORM_CODES,
                   settled: str = codes.SETTLED_STATUS,
                   limits: dict[str, int] = codes.PAYMENT_LIMITS, tz: str = "UTC") -> DataFrame:
    """Settled, non-zero orders of the listed platforms in whole currency units.

    Negative amounts (refunds) stay; NULL amounts and other platforms or
    statuses are skipped, not rejected. ``money`` rounds each order's
    hundredths half away from zero.
    """
    day, hour, minute = epoch_day_parts("create_time", tz)
    kept = orders.where(
        F.col("platform_id").isin(list(platform_codes)) & (F.col("status") == settled)
        & F.col("paid_amount").isNotNull() & (F.col("paid_amount") != 0))
    rows = kept.select(
        day.alias("date"), code_lookup("platform_id", platform_codes).alias("bid"),
        hour.alias("hour"), minute.alias("minute"),
        blank_if_null("product_id").alias("product_id"), blank_if_null("title").alias("title"),
        blank_if_null("pay_account").alias("uuid"), major_units("paid_amount").alias("money"),
        F.lit(None).cast("string").alias("reason"))
    return _with_length_reason(rows, limits).withColumn("audit_date", F.col("date"))


def payment_facts(orders: DataFrame) -> DataFrame:
    return loaded(payment_checks(orders), PAYMENT_COLUMNS)


# ----------------------------------------------------------- live views

def calendar_date(year, month, day):
    """Date of integer year, month and day columns; NULL for impossible dates."""
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    first = F.when(m.between(1, 12) & y.between(1, 9999), F.make_date(y, m, F.lit(1)))
    return F.when(d.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, d - 1))


def live_view_checks(hours: DataFrame, platform_code: str = codes.LIVE_APP_CODE,
                     limits: dict[str, int] = codes.LIVE_VIEW_LIMITS) -> DataFrame:
    """Every hourly live-app row as a live-view fact; repeats are kept."""
    rows = hours.select(
        calendar_date("year", "month", "day").alias("date"), "hour",
        F.lit(platform_code).alias("bid"), blank_if_null("uid").alias("uuid"),
        blank_if_null("vid").alias("vid"), blank_if_null("liveid").alias("liveid"),
        blank_if_null("did").alias("did"), F.col("type").cast("int").alias("type"),
        F.lit(None).cast("string").alias("reason"))
    return _with_length_reason(rows, limits).withColumn("audit_date", F.col("date"))


def live_view_facts(hours: DataFrame) -> DataFrame:
    return loaded(live_view_checks(hours), LIVE_VIEW_COLUMNS)


# ------------------------------------------------------------ quality

def load_audit(fact: str, checks: DataFrame) -> DataFrame:
    """Per day: candidate rows (loaded or too long), loaded rows, loaded percentage.

    Rows rejected for other reasons never reached the loader and are not
    candidates.
    """
    is_loaded = F.col("reason").isNull()
    is_candidate = is_loaded | (F.col("reason") == "length")
    return (checks.where(is_candidate)
            .groupBy(F.col("date"))
            .agg(F.count(F.lit(1)).alias("candidates"), F.count_if(is_loaded).alias("loaded"))
            .select(F.lit(fact).alias("fact"), "date", "candidates", "loaded",
                    F.round(F.col("loaded") * 100.0 / F.col("candidates"), 5).alias("pct")))


def reject_counts(fact: str, checks: DataFrame) -> DataFrame:
    """Per filing day and reason, the number of rows set aside."""
    return (rejected(checks).groupBy(F.col("audit_date").alias("date"), "reason")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(fact).alias("fact"), "date", "reason", "rows"))


class FactChecks:
    """The checked rows of all five fact loaders over one set of raw tables."""

    def __init__(self, raw, tz: str = "UTC"):
        self.raw = raw
        self.tz = tz

    def plays(self) -> DataFrame:
        return play_checks(self.raw.play_log_lines)

    def comments(self) -> DataFrame:
        return comment_checks(self.raw.comment_audit, self.raw.live_channels, tz=self.tz)

    def gifts(self) -> DataFrame:
        return gift_checks(self.raw.gift_events)

    def payments(self) -> DataFrame:
        return payment_checks(self.raw.pay_orders, tz=self.tz)

    def live_views(self) -> DataFrame:
        return live_view_checks(self.raw.live_view_hours)

    def all(self) -> dict[str, DataFrame]:
        return {"plays": self.plays(), "comments": self.comments(), "gifts": self.gifts(),
                "payments": self.payments(), "live_views": self.live_views()}


def fact_load_audit(checks_by_fact: dict[str, DataFrame]) -> DataFrame:
    parts = [load_audit(name, df) for name, df in checks_by_fact.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fact_reject_counts(checks_by_fact: dict[str, DataFrame]) -> DataFrame:
    parts = [reject_counts(name, df) for name, df in checks_by_fact.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
