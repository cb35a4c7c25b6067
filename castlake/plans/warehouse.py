"""Warehouse runs: load a range of days and rebuild what depends on them.

A run takes a date range, not a single day: the daily job is the range
``day..day`` and a backfill is any longer range, computed in one plan per
table. Every table is written with dynamic partition overwrite, so a
re-run replaces exactly its own days and leaves every other day visible.

Layout under the warehouse root::

    facts/<fact>/date=...          plays, comments, gifts, payments, live_views
    rejects/facts/fact=.../date=...  set-aside rows: reason and the row as JSON
    names/<dimension>/version=...  names of hosts, host streams and rooms
    audit/load/fact=.../date=...     candidates, loaded rows, loaded percentage
    engagement/date=...            per-user engagement
    campaign_engagement/date=...
    corrections/<id>               engagement rows that a recovery of late data changed
    page_flow/<days>/<table>       page-flow report, one folder per focus page
    new_users/date=...             first-seen users (one row per user)
    campaign_new_users/date=...
    new_user_profiles/date=...     and rejects/new_user_profiles/
    campaign_new_user_profiles/date=...
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.functions.columns import epoch_day_bounds, folder_day
from castlake.plans import defaults as D
from castlake.plans import corrections, dimensions, engagement, facts, pageflow, users
from castlake.session import new_run_folder
from castlake.sinks.files import (path_exists, read_latest_version, replace_days, write_days,
                                  write_reports, write_version)
from castlake.sources.logs import scan_logs
from castlake.sources.tables import RawTables, WithoutUsers, read_days

FACT_COLUMNS = {
    "plays": facts.PLAY_COLUMNS,
    "comments": facts.COMMENT_COLUMNS,
    "gifts": facts.GIFT_COLUMNS,
    "payments": facts.PAYMENT_COLUMNS,
    "live_views": facts.LIVE_VIEW_COLUMNS,
}

# Columns of the stored tables. Declared, so that a table without any rows yet can be read.
_ENGAGEMENT = ("uuid string, vv_num long, barrage_num long, gift_num long, gift_price long, "
               "money long, date date")
_PROFILE = "uuid string, " + ", ".join(f"{c} string" for c in users.PROFILE_COLUMNS
                                       if c not in ("date", "uuid")) + ", date date"
STORED_SCHEMAS = {
    "facts/plays": "bid string, hour int, minute int, activityId string, sourceId string, "
                   "did string, uuid string, act string, ip string, aver string, idx int, date date",
    "facts/comments": "bid string, hour int, minute int, activityId string, channelId string, "
                      "uuid string, barrage string, ip string, date date",
    "facts/gifts": "bid string, hour int, minute int, mode string, from_uuid string, to_uuid string, "
                   "gid string, ip string, popularity_inc long, total_price long, date date",
    "facts/payments": "bid string, hour int, minute int, product_id string, title string, "
                      "uuid string, money long, date date",
    "facts/live_views": "hour int, bid string, uuid string, vid string, liveid string, did string, "
                        "type int, date date",
    "engagement": _ENGAGEMENT,
    "campaign_engagement": _ENGAGEMENT,
    "new_users": "uuid string, date date",
    "campaign_new_users": "uuid string, date date",
    "new_user_profiles": _PROFILE,
    "campaign_new_user_profiles": _PROFILE,
}

# Facts whose stored days stay when a new load of the day is empty.
KEPT_WHEN_EMPTY = {"live_views"}

# Facts whose checked rows are read again for each output: that takes less than to keep them.
READ_AGAIN = {"live_views", "payments"}

# Output name of each stored table, as reported by a run.
RUN_OUTPUTS = {
    "play_facts": "facts/plays",
    "comment_facts": "facts/comments",
    "gift_facts": "facts/gifts",
    "payment_facts": "facts/payments",
    "live_view_facts": "facts/live_views",
    "daily_engagement": "engagement",
    "campaign_engagement": "campaign_engagement",
    "new_users": "new_users",
    "campaign_new_users": "campaign_new_users",
    "new_user_profiles": "new_user_profiles",
}


@dataclass
class RunConfig:
    """Parameters of a warehouse: history start, featured campaign and cast, time zone."""

    since: dt.date = D.HISTORY_START
    activity_id: str = D.FEATURED_CAMPAIGN
    cast_ids: tuple[int, ...] = tuple(D.FEATURED_CAST_IDS)
    tz: str = "UTC"


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def source_checks(raw: RawTables, start: dt.date | None, end: dt.date | None, tz: str = "UTC",
                  lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """Checked rows of the five fact loaders for the source days ``start..end``.

    Each source is cut to its own notion of "that day's input" with a filter
    the Parquet scan can use: epoch ranges for comments and payments, the
    filing day for gifts, year/month/day for the hourly fact, and the
    folder day for log lines. ``lines`` are the log lines of these days, if
    they don't come from the raw table. Without days, all rows are checked, also those that
    have no valid date.
    """
    if start is None:
        checks = facts.FactChecks(raw, tz).all()
        return checks if lines is None else checks | {"plays": facts.play_checks(lines)}
    lo, _ = epoch_day_bounds(start, tz)
    _, hi = epoch_day_bounds(end, tz)
    in_epoch = (F.col("create_time") >= lo) & (F.col("create_time") < hi)
    day_list = _days(start, end)
    hour_days = F.lit(False)
    for d in day_list:
        hour_days = hour_days | ((F.col("year") == d.year) & (F.col("month") == d.month)
                                 & (F.col("day") == d.day))
    if lines is None:
        lines = raw.play_log_lines.where(folder_day("log_path").between(start, end))
    return {
        "plays": facts.play_checks(lines),
        "comments": facts.comment_checks(raw.comment_audit.where(in_epoch), raw.live_channels,
                                         tz=tz),
        "gifts": facts.gift_checks(raw.gift_events.where(F.col("day").between(start, end))),
        "payments": facts.payment_checks(raw.pay_orders.where(in_epoch), tz=tz),
        "live_views": facts.live_view_checks(raw.live_view_hours.where(hour_days)),
    }


def reject_rows(checks: DataFrame) -> DataFrame:
    """Rejected rows of one fact as ``(date, reason, row)``, the whole source row as JSON text.

    ``date`` is the day the reject is filed under (the log folder day for
    log lines, the filing day for late gifts, the row's own day otherwise).
    """
    rows = facts.rejected(checks)
    payload = [c for c in rows.columns if c not in ("reason", "audit_date")]
    row = F.col("row") if "row" in payload else F.to_json(F.struct(*payload))
    return rows.select(F.col("audit_date").alias("date"), "reason", row.alias("row"))


class WarehouseRun:
    """Runs of the warehouse stored under ``root``, fed by the raw tables of ``raw_root``.

    With ``log_root``, plays are loaded from its dated log folders instead of the raw table of
    log lines, and a run reads only the folders of its own days. ``forgotten`` tells for a
    column of user ids which of them no run may store; see ``forget``.
    """

    def __init__(self, spark: SparkSession, raw_root: str, root: str,
                 config: RunConfig | None = None, log_root: str | None = None,
                 forgotten: Callable[[Column], Column] | None = None):
        self.spark = spark
        self.raw_root = raw_root
        self.raw = WithoutUsers(spark, raw_root, forgotten) if forgotten else RawTables(spark, raw_root)
        self.forgotten = forgotten
        self.root = root.rstrip("/")
        self.config = config or RunConfig()
        self.log_root = log_root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, start=None, end=None) -> DataFrame:
        """A stored table, pruned to the days ``start..end`` when given."""
        return read_days(self.spark, self.path(name), start, end, schema=STORED_SCHEMAS.get(name))

    # -- facts ---------------------------------------------------------
    def load_facts(self, start: dt.date | None = None, end: dt.date | None = None) -> None:
        """Write facts, rejects and the load audit for the source days ``start..end``, or all.

        Each fact's checked rows feed three outputs: the fact table, the rejects (each row kept
        as JSON beside its day and reason) and the load audit. They are computed once (persisted,
        one fact at a time), except for ``READ_AGAIN``. All days are replaced, also those that
        are now empty.
        """
        lines = scan_logs(self.spark, self.log_root, start, end) if self.log_root else None
        checked = source_checks(self.raw, start, end, self.config.tz, lines)
        start = start or dt.date.min
        if self.forgotten:                   # only a parsed line tells whose it is
            theirs = F.coalesce(self.forgotten(F.col("uuid")), F.lit(False))
            checked["plays"] = checked["plays"].where(~theirs)
        for name, checks in checked.items():
            if name not in READ_AGAIN:
                checks = checks.persist(StorageLevel.MEMORY_AND_DISK)
            rows = facts.loaded(checks, FACT_COLUMNS[name])
            if name in KEPT_WHEN_EMPTY and not self.forgotten:
                write_days(rows, self.path(f"facts/{name}"))
            else:
                replace_days(rows, self.path(f"facts/{name}"), start, end)
            replace_days(reject_rows(checks), self.path("rejects/facts"), start, end, f"fact={name}")
            audit = facts.load_audit(name, checks).drop("fact")
            if name in KEPT_WHEN_EMPTY and not self.forgotten:
                write_days(audit, self.path(f"audit/load/fact={name}"))
            else:
                replace_days(audit, self.path("audit/load"), start, end, f"fact={name}")
            if name not in READ_AGAIN:
                checks.unpersist()

    # -- engagement ----------------------------------------------------
    def _facts(self, start, end) -> dict[str, DataFrame]:
        return {name: self.read(f"facts/{name}", start, end) for name in FACT_COLUMNS}

    def build_engagement(self, start: dt.date | None = None, end: dt.date | None = None) -> None:
        """Rebuild overall and campaign engagement for ``start..end``, or all, from stored facts."""
        f = self._facts(start, end)
        daily = engagement.daily_engagement(f["plays"], f["comments"], f["gifts"], f["payments"])
        self._write_engagement(daily, "engagement", start, end)
        cast = engagement.cast_uids(self.raw.live_users, list(self.config.cast_ids))
        campaign = engagement.campaign_engagement(
            f["plays"], f["comments"], f["gifts"], f["payments"], self.raw.live_channels, cast,
            self.config.activity_id)
        self._write_engagement(campaign, "campaign_engagement", start, end)

    def _write_engagement(self, rows: DataFrame, name: str, start: dt.date | None, end: dt.date | None) -> None:
        if self.forgotten:
            replace_days(rows, self.path(name), start or dt.date.min, end)
        else:
            write_days(rows, self.path(name))         # a day without any rows keeps its old ones

    # -- users ---------------------------------------------------------
    def build_new_users(self, start: dt.date) -> None:
        """Rebuild first-seen users from ``start`` on.

        Users seen before ``start`` are the stored first-seen rows dated
        before ``start`` (one row per user, far smaller than the engagement
        history); a warehouse without them falls back to the engagement
        history since ``since``. Every day from ``start`` to the last stored
        engagement day is recomputed, since a change to an earlier day can
        move a user's first day.
        """
        since = self.config.since
        for source, target in (("engagement", "new_users"),
                               ("campaign_engagement", "campaign_new_users")):
            if path_exists(self.spark, self.path(target)):
                seen = self.read(target, since, start - dt.timedelta(days=1)).select("uuid")
            else:
                seen = (self.read(source, since, start - dt.timedelta(days=1))
                        .select("uuid").distinct())
            recent = users.new_users(self.read(source, max(start, since)), since)
            first = recent.join(seen, "uuid", "left_anti").select("date", "uuid")
            first = first.persist(StorageLevel.MEMORY_AND_DISK)
            replace_days(first, self.path(target), start)
            first.unpersist()
        replies = self.raw.user_profiles
        for source, target in (("new_users", "new_user_profiles"),
                               ("campaign_new_users", "campaign_new_user_profiles")):
            checks = users.profile_checks(self.read(source, start), replies)
            checks = checks.persist(StorageLevel.MEMORY_AND_DISK)
            replace_days(checks.where(F.col("reason").isNull()).select(*users.PROFILE_COLUMNS),
                         self.path(target), start)
            replace_days(checks.where(F.col("reason").isNotNull()), self.path(f"rejects/{target}"),
                         start)
            checks.unpersist()

    # -- late data -----------------------------------------------------
    def late_sources(self) -> tuple[DataFrame, DataFrame]:
        """Log lines and gift events that loads have set aside as late, as they came."""
        schema = "date date, reason string, row string"
        late = [self.spark.read.schema(schema).parquet(self.path(f"rejects/facts/fact={fact}"))
                .where(F.col("reason") == "late") for fact in ("plays", "gifts")]
        lines = late[0].select(F.from_json("row", "log_path string, line_no long, line string").alias("r")) \
            .select("r.log_path", "r.line_no", F.col("r.line").alias("value"))
        return lines, late[1].select(F.from_json("row", self.raw.gift_events.schema).alias("r")).select("r.*")

    def recover_late(self) -> DataFrame:
        """Bring late plays and gifts back to their own day; return the engagement that changed.

        The facts of those days are loaded again from their sources with the late rows among
        them, so repeating a recovery changes nothing. Engagement and first-seen users follow.
        The changed rows are kept under ``corrections``, one folder for each recovery.
        """
        lines, moved = self.late_sources()
        late_plays = corrections.recovered_plays(facts.play_checks(lines)).persist()
        own_day = F.to_date("ctime").alias("date")
        days = [r["date"] for r in late_plays.select("date").union(moved.select(own_day)).distinct().collect()]
        if days:
            first, last = min(days), max(days)
            scanned = scan_logs(self.spark, self.log_root, first, last) if self.log_root else None
            on_time = facts.loaded(source_checks(self.raw, first, last, self.config.tz, scanned)["plays"],
                                   facts.PLAY_COLUMNS)
            events = self.raw.gift_events.where((F.col("ctime") >= F.lit(first).cast("timestamp_ntz"))
                                                & (F.col("ctime") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")))
            wanted = F.col("date").isin(days)
            write_days(on_time.union(late_plays).where(wanted), self.path("facts/plays"))
            write_days(facts.gift_facts(corrections.on_own_day(events)).where(wanted), self.path("facts/gifts"))
        else:
            first = last = self.config.since
        f = self._facts(first, last)
        after = engagement.daily_engagement(f["plays"], f["comments"], f["gifts"], f["payments"])
        changes = corrections.changed_rows(after, self.read("engagement", first, last))
        folder = self.path(f"corrections/{uuid4().hex}")
        changes.write.parquet(folder)                   # before the stored engagement follows
        if days:
            self.build_engagement(first, last)
            self.build_new_users(max(first, self.config.since))
        late_plays.unpersist()
        return self.spark.read.schema(changes.schema).parquet(folder)

    # -- whole runs ----------------------------------------------------
    def rebuild(self) -> DataFrame:
        """Build every table for all days there are, and count the stored rows of each."""
        self.load_facts()
        self.build_engagement()
        self.build_new_users(self.config.since)
        refresh_name_dimensions(self.spark, self.raw_root, self.path("names"))
        names = ["host_names", "host_stream_names", "room_names"]
        return self.stored_rows(names, self.build_page_flow())

    def forget(self) -> DataFrame:
        """Bring every stored table to what it would be without the forgotten users' rows.

        All that was computed from their rows changes with it, rejected rows and audits too;
        days that held only theirs are emptied. Returns the rows of each output and date
        before and after. Doing it again changes nothing.
        """
        if self.forgotten is None:
            raise ValueError("say which users to forget when opening the warehouse")
        folder, names = self.path(f"forgotten/{uuid4().hex}"), ["host_names", "host_stream_names"]
        self.stored_rows(names).write.parquet(f"{folder}/before")
        self.load_facts()
        self.build_engagement()
        self.build_new_users(self.config.since)
        refresh_name_dimensions(self.spark, self.raw_root, self.path("names"), self.raw, merge=False)
        self.stored_rows(names).write.parquet(f"{folder}/after")
        before, after = (self.spark.read.schema("output string, date date, rows long").parquet(f"{folder}/{x}")
                         for x in ("before", "after"))
        none = F.lit(0).cast("long")
        return before.select("output", "date", F.col("rows").alias("b"), none.alias("a")) \
            .union(after.select("output", "date", none, "rows")).groupBy("output", "date") \
            .agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"))

    def stored_rows(self, names: list[str], more: dict[str, DataFrame] | None = None) -> DataFrame:
        """Stored rows of every output by date, and in all of those that have none."""
        stored = {output: self.read(name) for output, name in
                  (RUN_OUTPUTS | {"campaign_new_user_profiles": "campaign_new_user_profiles"}).items()}
        stored |= {name: read_latest_version(self.spark, self.path(f"names/{name}")) for name in names}
        stored |= more or {}
        counts = None
        for output, df in stored.items():
            if "date" in df.columns:
                part = df.groupBy("date").agg(F.count("*").alias("rows"))
            else:
                part = df.agg(F.count("*").alias("rows")).withColumn("date", F.lit(None).cast("date"))
            part = part.select(F.lit(output).alias("output"), "date", "rows")
            counts = part if counts is None else counts.union(part)
        return counts

    def build_page_flow(self) -> dict[str, DataFrame]:
        """Write the page-flow tables of the standard report and return them as stored."""
        raw, pages = self.raw, D.FOCUS_PAGES
        paths = pageflow.write_page_flow_report(raw.page_edges, raw.page_stats, self.path("page_flow"), pages,
                                                D.REPORT_START, D.REPORT_END, D.REPORT_BIDS, D.TOP_NEIGHBOURS)
        flow = pageflow.read_page_flow(self.spark, paths)
        plays = pageflow.neighbour_video_plays(
            flow, pageflow.video_catalog(raw.videos, raw.collections, raw.classes), raw.video_plays,
            D.REPORT_START, D.REPORT_END, D.REPORT_PLATFORMS)
        paths |= write_reports({"neighbour_video_plays": plays}, self.path("page_flow"),
                               pageflow.report_label(D.REPORT_START, D.REPORT_END), pages)
        schemas = pageflow.REPORT_SCHEMAS
        return {name: self.spark.read.schema(schemas[name]).parquet(path) for name, path in paths.items()}

    def run(self, start: dt.date, end: dt.date | None = None) -> None:
        """Load ``start..end`` (one day by default) and rebuild everything that depends on it."""
        end = end or start
        self.load_facts(start, end)
        self.build_engagement(start, end)
        self.build_new_users(start)
        refresh_name_dimensions(self.spark, self.raw_root, self.path("names"))

    def output_rows(self, day: dt.date) -> DataFrame:
        """Rows stored for ``day`` in each output table, one row per output."""
        counts = None
        for output, name in RUN_OUTPUTS.items():
            part = (self.read(name, day, day).agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(output).alias("output"), "rows"))
            counts = part if counts is None else counts.unionByName(part)
        return counts


# ------------------------------------------------------- standard runs

def forget_users(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole warehouse, then forget the users of the standard request."""
    folder = new_run_folder(spark, "forget-users")
    wh = WarehouseRun(spark, root, folder)
    wh.load_facts()
    wh.build_engagement()
    wh.build_new_users(wh.config.since)
    refresh_name_dimensions(spark, root, wh.path("names"))
    return WarehouseRun(spark, root, folder, forgotten=lambda uuid: uuid.startswith(D.FORGOTTEN_PREFIX)).forget()


def late_data_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole history, then bring late rows back; report the engagement that changed."""
    wh = WarehouseRun(spark, root, new_run_folder(spark, "late-data"))
    wh.load_facts()
    wh.build_engagement()
    wh.build_new_users(wh.config.since)
    return wh.recover_late()


def _bootstrapped(spark: SparkSession, raw_root: str, label: str, first_day: dt.date):
    """A fresh warehouse holding history from ``since`` up to the day before ``first_day``."""
    wh = WarehouseRun(spark, raw_root, new_run_folder(spark, label))
    if first_day > wh.config.since:
        wh.run(wh.config.since, first_day - dt.timedelta(days=1))
    return wh


def daily_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the standard day on a warehouse holding the earlier history; report rows per output."""
    day = D.DAILY_RUN_DAY
    wh = _bootstrapped(spark, root, "daily-run", day)
    wh.run(day)
    return wh.output_rows(day)


def engagement_backfill(spark: SparkSession, root: str) -> DataFrame:
    start, end = D.ENGAGEMENT_BACKFILL
    wh = WarehouseRun(spark, root, new_run_folder(spark, "engagement-backfill"))
    wh.load_facts(start, end)
    wh.build_engagement(start, end)
    return wh.read("engagement", start, end).select(*engagement.ENGAGEMENT_COLUMNS)


def campaign_engagement_backfill(spark: SparkSession, root: str) -> DataFrame:
    start, end = D.ENGAGEMENT_BACKFILL
    wh = WarehouseRun(spark, root, new_run_folder(spark, "campaign-backfill"))
    wh.load_facts(start, end)
    wh.build_engagement(start, end)
    return wh.read("campaign_engagement", start, end).select(*engagement.ENGAGEMENT_COLUMNS)


def new_users_backfill(spark: SparkSession, root: str) -> DataFrame:
    start, end = D.NEW_USER_BACKFILL
    wh = _bootstrapped(spark, root, "new-user-backfill", start)
    wh.run(start, end)
    return wh.read("new_users", start, end).select("date", "uuid")


def campaign_new_users_backfill(spark: SparkSession, root: str) -> DataFrame:
    start, end = D.NEW_USER_BACKFILL
    wh = _bootstrapped(spark, root, "campaign-new-user-backfill", start)
    wh.run(start, end)
    return wh.read("campaign_new_users", start, end).select("date", "uuid")


def live_view_backfill(spark: SparkSession, root: str) -> DataFrame:
    start, end = D.LIVE_VIEW_BACKFILL
    wh = WarehouseRun(spark, root, new_run_folder(spark, "live-view-backfill"))
    checks = source_checks(wh.raw, start, end, wh.config.tz)["live_views"]
    write_days(facts.loaded(checks, facts.LIVE_VIEW_COLUMNS), wh.path("facts/live_views"))
    write_days(facts.load_audit("live_views", checks), wh.path("audit/load"), ["fact", "date"])
    return wh.read("facts/live_views", start, end).select(*facts.LIVE_VIEW_COLUMNS)


# ------------------------------------------------------- name dimensions

def refresh_name_dimensions(spark: SparkSession, raw_root: str, root: str, raw: RawTables | None = None,
                            merge: bool = True) -> dict[str, str]:
    """Merge the streamed ids' names into the stored name dimensions, as new versions.

    Type 1 (host names) is merged and then purged of ambiguous ids, so an id that gets a
    second name disappears; type 3 (room names) is merged without duplicating rows; type 2
    (host stream names) is rebuilt, with the unmatched pairs written beside it. Without
    ``merge`` all names come from the sources alone.
    """
    raw = raw or RawTables(spark, raw_root)
    hours, users_t, rooms = raw.live_view_hours, raw.live_users, raw.live_rooms
    base, schema = root.rstrip("/"), "id long, name string"
    nothing = spark.createDataFrame([], schema)
    old = {name: read_latest_version(spark, f"{base}/{name}", schema) if merge else nothing
           for name in ("host_names", "room_names")}
    tables = {
        "host_names": dimensions.merge_host_names(
            old["host_names"],
            dimensions.host_name_pairs(hours, users_t)),
        "room_names": dimensions.merge_room_names(
            old["room_names"],
            dimensions.room_names(hours, rooms)),
        "host_stream_names": dimensions.host_stream_names(hours, users_t),
        "host_stream_name_misses": dimensions.host_stream_name_misses(hours, users_t),
    }
    return {name: write_version(table, f"{base}/{name}") for name, table in tables.items()}
