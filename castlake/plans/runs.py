"""Standard runs: each function reads the raw tables under ``root`` and
returns one report or fact DataFrame, using the parameters in ``defaults``.

These are the entry points a scheduler calls; the functions they compose
take DataFrames and parameters and can be reused with other inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castlake.plans import defaults as D
from castlake.plans import (audience, communities, dimensions, engagement, facts,
                            importance, pageflow, reports, returns, users, visits)
from castlake.session import new_run_folder
from castlake.sinks.files import path_exists
from castlake.sources.tables import RawTables


class Warehouse:
    """The derived tables of one set of raw inputs, built lazily as DataFrames."""

    def __init__(self, spark: SparkSession, root: str, tz: str = "UTC"):
        self.raw = RawTables(spark, root)
        self.checks = facts.FactChecks(self.raw, tz)

    # facts
    def plays(self) -> DataFrame:
        return facts.loaded(self.checks.plays(), facts.PLAY_COLUMNS)

    def comments(self) -> DataFrame:
        return facts.loaded(self.checks.comments(), facts.COMMENT_COLUMNS)

    def gifts(self) -> DataFrame:
        return facts.loaded(self.checks.gifts(), facts.GIFT_COLUMNS)

    def payments(self) -> DataFrame:
        return facts.loaded(self.checks.payments(), facts.PAYMENT_COLUMNS)

    def live_views(self) -> DataFrame:
        return facts.loaded(self.checks.live_views(), facts.LIVE_VIEW_COLUMNS)

    # engagement
    def engagement(self) -> DataFrame:
        return engagement.daily_engagement(self.plays(), self.comments(), self.gifts(),
                                           self.payments())

    def cast(self, cast_ids=None) -> DataFrame:
        return engagement.cast_uids(self.raw.live_users, cast_ids or D.FEATURED_CAST_IDS)

    def campaign_engagement(self, activity_id: str = D.FEATURED_CAMPAIGN,
                            cast_ids=None) -> DataFrame:
        return engagement.campaign_engagement(
            self.plays(), self.comments(), self.gifts(), self.payments(),
            self.raw.live_channels, self.cast(cast_ids), activity_id)

    def new_users(self, since=D.HISTORY_START) -> DataFrame:
        return users.new_users(self.engagement(), since)

    def campaign_new_users(self, since=D.HISTORY_START) -> DataFrame:
        return users.new_users(self.campaign_engagement(), since)

    def new_user_profiles(self, since=D.HISTORY_START) -> DataFrame:
        return users.new_user_profiles(self.new_users(since), self.raw.user_profiles)

    def campaign_new_user_profiles(self, since=D.HISTORY_START) -> DataFrame:
        return users.new_user_profiles(self.campaign_new_users(since), self.raw.user_profiles)

    # names
    def host_names(self) -> DataFrame:
        return dimensions.host_names(self.raw.live_view_hours, self.raw.live_users)

    def host_stream_names(self) -> DataFrame:
        return dimensions.host_stream_names(self.raw.live_view_hours, self.raw.live_users)

    def room_names(self) -> DataFrame:
        return dimensions.room_names(self.raw.live_view_hours, self.raw.live_rooms)

    def audience(self) -> DataFrame:
        return dimensions.live_stream_daily_audience(self.live_views())

    # page flow
    def flow(self) -> DataFrame:
        return pageflow.page_flow(self.raw.page_edges, D.FOCUS_PAGES, D.REPORT_START,
                                  D.REPORT_END, D.REPORT_BIDS, D.TOP_NEIGHBOURS)

    def focus_stats(self) -> DataFrame:
        return pageflow.focus_page_stats(self.raw.page_stats, D.FOCUS_PAGES, D.REPORT_START,
                                         D.REPORT_END, D.REPORT_BIDS)

    def video_catalog(self) -> DataFrame:
        return pageflow.video_catalog(self.raw.videos, self.raw.collections, self.raw.classes)


def _in_range(df: DataFrame, start, end) -> DataFrame:
    from pyspark.sql import functions as F

    return df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


# ------------------------------------------------------------------ facts

def play_facts(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).plays()


def play_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    return facts.play_line_rejects(RawTables(spark, root).play_log_lines)


def comment_facts(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).comments()


def gift_facts(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).gifts()


def payment_facts(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).payments()


def live_view_facts(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).live_views()


def fact_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_load_audit(Warehouse(spark, root).checks.all())


def fact_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_reject_counts(Warehouse(spark, root).checks.all())


# ------------------------------------------------------------- engagement

def daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).engagement()


def campaign_engagement(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).campaign_engagement()


def new_users(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).new_users()


def campaign_new_users(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).campaign_new_users()


def new_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).new_user_profiles()


def campaign_new_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).campaign_new_user_profiles()


def campaign_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return engagement.campaign_daily_totals(Warehouse(spark, root).campaign_engagement())


def engagement_calendar(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    start, end = D.CALENDAR_RANGE
    return reports.engagement_calendar(wh.engagement(), D.HISTORY_START, start, end)


def new_user_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return users.new_user_daily_counts(wh.new_users(), wh.new_user_profiles())


def profile_request_batches(spark: SparkSession, root: str) -> DataFrame:
    batches = users.profile_request_batches(Warehouse(spark, root).new_users(),
                                            D.PROFILE_BATCH_SIZE)
    return batches.select("date", "ids", "size")


def signed_profile_requests(spark: SparkSession, root: str) -> DataFrame:
    secret = spark.conf.get("spark.castlake.profileService.secretKey", "")
    batches = users.profile_request_batches(Warehouse(spark, root).new_users(),
                                            D.PROFILE_BATCH_SIZE)
    return users.signed_profile_requests(batches, secret)


# ------------------------------------------------------------------ names

def host_names(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).host_names()


def ambiguous_host_ids(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return dimensions.ambiguous_host_ids(raw.live_view_hours, raw.live_users)


def host_stream_names(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).host_stream_names()


def host_stream_name_misses(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return dimensions.host_stream_name_misses(raw.live_view_hours, raw.live_users)


def room_names(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).room_names()


def unnamed_streams(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return dimensions.unnamed_streams(raw.live_view_hours, raw.live_users, raw.live_rooms)


def stream_names(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return dimensions.stream_names(wh.host_names(), wh.host_stream_names(), wh.room_names())


def live_stream_daily_audience(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).audience()


def named_stream_audience(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return dimensions.named_stream_audience(wh.audience(), wh.host_names(), wh.room_names())


def host_daily_income(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return dimensions.host_daily_income(wh.gifts(), wh.raw.live_users)


def top_gift_recipients(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_gift_recipients(Warehouse(spark, root).gifts(), D.TOP_RECIPIENTS)


def channel_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_comment_counts(Warehouse(spark, root).comments())


def platform_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.platform_daily_summary(wh.plays(), wh.comments(), wh.gifts(), wh.payments())


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.hourly_activity(wh.plays(), wh.comments(), wh.gifts(), wh.live_views())


def approx_daily_viewers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_daily_viewers(_raw_views(spark, root))


def approx_stream_viewers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_stream_viewers(_raw_views(spark, root))


def _raw_views(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly row with its calendar date and viewer id (no length rules)."""
    from pyspark.sql import functions as F

    hours = RawTables(spark, root).live_view_hours
    return hours.select(facts.calendar_date("year", "month", "day").alias("date"),
                        F.col("uid").alias("uuid"), "vid")


def approx_active_users(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.approx_active_users(wh.plays(), wh.comments(), wh.gifts(), wh.payments())


def approx_gift_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_gift_price_quantiles(Warehouse(spark, root).gifts())


# -------------------------------------------------------------- page flow

def page_types(spark: SparkSession, root: str) -> DataFrame:
    return pageflow.page_types(RawTables(spark, root).page_edges)


def focus_page_stats(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).focus_stats()


def inbound_flow(spark: SparkSession, root: str) -> DataFrame:
    return pageflow.inbound_flow(RawTables(spark, root).page_edges, D.FOCUS_PAGES,
                                 D.REPORT_START, D.REPORT_END, D.REPORT_BIDS, D.TOP_NEIGHBOURS)


def outbound_flow(spark: SparkSession, root: str) -> DataFrame:
    return pageflow.outbound_flow(RawTables(spark, root).page_edges, D.FOCUS_PAGES,
                                  D.REPORT_START, D.REPORT_END, D.REPORT_BIDS, D.TOP_NEIGHBOURS)


def page_flow_report(spark: SparkSession, root: str) -> DataFrame:
    """Write every page-flow table to a new folder; return both flows as stored there."""
    raw = RawTables(spark, root)
    paths = pageflow.write_page_flow_report(
        raw.page_edges, raw.page_stats, new_run_folder(spark, "page-flow"), D.FOCUS_PAGES,
        D.REPORT_START, D.REPORT_END, D.REPORT_BIDS, D.TOP_NEIGHBOURS)
    return pageflow.read_page_flow(spark, paths)


def flow_totals(spark: SparkSession, root: str) -> DataFrame:
    return pageflow.flow_totals(Warehouse(spark, root).flow(), D.FOCUS_PAGES, D.REPORT_START,
                                D.REPORT_END)


def exit_rate(spark: SparkSession, root: str) -> DataFrame:
    return pageflow.exit_rate(Warehouse(spark, root).focus_stats())


def flow_by_page_type(spark: SparkSession, root: str) -> DataFrame:
    return pageflow.flow_by_page_type(Warehouse(spark, root).flow())


def flow_by_page_class(spark: SparkSession, root: str) -> DataFrame:
    return pageflow.flow_by_page_class(Warehouse(spark, root).flow())


def neighbour_page_stats(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return pageflow.neighbour_page_stats(wh.flow(), wh.raw.page_stats, D.REPORT_START,
                                         D.REPORT_END, D.REPORT_BIDS)


def all_pages_flow(spark: SparkSession, root: str) -> DataFrame:
    return pageflow.all_pages_flow(RawTables(spark, root).page_edges, D.TOP_NEIGHBOURS)


def page_reach(spark: SparkSession, root: str) -> DataFrame:
    return pageflow.page_reach(RawTables(spark, root).page_edges, D.FOCUS_PAGES, D.REACH_MAX_HOPS)


def video_catalog(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).video_catalog()


def title_to_video(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return pageflow.title_to_video(pageflow.video_neighbour_titles(wh.flow()), wh.video_catalog())


def neighbour_video_plays(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return pageflow.neighbour_video_plays(wh.flow(), wh.video_catalog(), wh.raw.video_plays,
                                          D.REPORT_START, D.REPORT_END, D.REPORT_PLATFORMS)


def new_user_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_user_retention(Warehouse(spark, root).engagement(), D.HISTORY_START)


def payer_conversion(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.payer_conversion(wh.engagement(), wh.payments())


# ------------------------------------------------------------ behaviour

def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return visits.user_sessions(wh.plays(), wh.comments(), wh.gifts(), wh.payments())


def peak_concurrent_visits(spark: SparkSession, root: str) -> DataFrame:
    wh, folder = Warehouse(spark, root), new_run_folder(spark, "visits")
    found = visits.visits(visits.user_minutes(wh.plays(), wh.comments(), wh.gifts(), wh.payments()))
    found.write.parquet(folder)                                  # read several times
    return visits.peak_concurrent_visits(spark.read.schema(found.schema).parquet(folder))


def last_touch_revenue(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return visits.last_touch_revenue(wh.plays(), wh.comments(), wh.payments())


def user_lifetime(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return audience.user_lifetime(wh.plays(), wh.comments(), wh.gifts(), wh.payments(), wh.live_views(),
                                  wh.raw.user_profiles)


def rolling_audience(spark: SparkSession, root: str) -> DataFrame:
    """Store the viewers of each day as a sketch, then merge the sketches of every window."""
    folder = new_run_folder(spark, "daily-viewers")
    audience.store_daily_viewers(Warehouse(spark, root).live_views(), folder)
    return audience.rolling_audience(spark, folder)


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return communities.linked_accounts(wh.plays(), wh.live_views())


def campaign_overlap(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return communities.campaign_overlap(wh.plays(), wh.comments(), wh.raw.live_channels)


def page_importance(spark: SparkSession, root: str) -> DataFrame:
    return importance.page_importance(RawTables(spark, root).page_edges)


def return_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the first days of the scored week who came back later in it, then score all."""
    start, split, end = D.RETURN_WEEK
    folder = new_run_folder(spark, "returns")
    week = _in_range(Warehouse(spark, root).engagement(), start, end)
    week.write.parquet(f"{folder}/engagement")
    week = spark.read.schema(week.schema).parquet(f"{folder}/engagement")
    returns.fit_returns(week, start, split, end, f"{folder}/model")
    stored = f"{folder}/model" if path_exists(spark, f"{folder}/model") else None
    return returns.return_scores(week, start, end, stored)
