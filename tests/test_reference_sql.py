"""Every standard run equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from castlake.plans import reference_sql as R
from castlake.plans import runs, warehouse
from tests.compare import assert_same_rows

EXACT = {
    "play_facts": R.PLAY_FACTS_SQL,
    "play_line_rejects": R.PLAY_LINE_REJECTS_SQL,
    "comment_facts": R.COMMENT_FACTS_SQL,
    "gift_facts": R.GIFT_FACTS_SQL,
    "payment_facts": R.PAYMENT_FACTS_SQL,
    "live_view_facts": R.LIVE_VIEW_FACTS_SQL,
    "fact_load_audit": R.FACT_LOAD_AUDIT_SQL,
    "fact_reject_counts": R.FACT_REJECT_COUNTS_SQL,
    "daily_engagement": R.DAILY_ENGAGEMENT_SQL,
    "campaign_engagement": R.CAMPAIGN_ENGAGEMENT_SQL,
    "new_users": R.NEW_USERS_SQL,
    "campaign_new_users": R.CAMPAIGN_NEW_USERS_SQL,
    "new_user_profiles": R.NEW_USER_PROFILES_SQL,
    "campaign_new_user_profiles": R.CAMPAIGN_NEW_USER_PROFILES_SQL,
    "engagement_calendar": R.ENGAGEMENT_CALENDAR_SQL,
    "campaign_daily_totals": R.CAMPAIGN_DAILY_TOTALS_SQL,
    "new_user_daily_counts": R.NEW_USER_DAILY_COUNTS_SQL,
    "platform_daily_summary": R.PLATFORM_DAILY_SUMMARY_SQL,
    "hourly_activity": R.HOURLY_ACTIVITY_SQL,
    "top_gift_recipients": R.TOP_GIFT_RECIPIENTS_SQL,
    "channel_comment_counts": R.CHANNEL_COMMENT_COUNTS_SQL,
    "host_names": R.HOST_NAMES_SQL,
    "ambiguous_host_ids": R.AMBIGUOUS_HOST_IDS_SQL,
    "host_stream_names": R.HOST_STREAM_NAMES_SQL,
    "host_stream_name_misses": R.HOST_STREAM_NAME_MISSES_SQL,
    "room_names": R.ROOM_NAMES_SQL,
    "unnamed_streams": R.UNNAMED_STREAMS_SQL,
    "stream_names": R.STREAM_NAMES_SQL,
    "live_stream_daily_audience": R.LIVE_STREAM_DAILY_AUDIENCE_SQL,
    "named_stream_audience": R.NAMED_STREAM_AUDIENCE_SQL,
    "host_daily_income": R.HOST_DAILY_INCOME_SQL,
    "page_types": R.PAGE_TYPES_SQL,
    "focus_page_stats": R.FOCUS_PAGE_STATS_SQL,
    "inbound_flow": R.INBOUND_FLOW_SQL,
    "outbound_flow": R.OUTBOUND_FLOW_SQL,
    "page_flow_report": R.PAGE_FLOW_REPORT_SQL,
    "flow_totals": R.FLOW_TOTALS_SQL,
    "exit_rate": R.EXIT_RATE_SQL,
    "flow_by_page_type": R.FLOW_BY_PAGE_TYPE_SQL,
    "flow_by_page_class": R.FLOW_BY_PAGE_CLASS_SQL,
    "neighbour_page_stats": R.NEIGHBOUR_PAGE_STATS_SQL,
    "all_pages_flow": R.ALL_PAGES_FLOW_SQL,
    "page_reach": R.PAGE_REACH_SQL,
    "video_catalog": R.VIDEO_CATALOG_SQL,
    "title_to_video": R.TITLE_TO_VIDEO_SQL,
    "neighbour_video_plays": R.NEIGHBOUR_VIDEO_PLAYS_SQL,
    "new_user_retention": R.NEW_USER_RETENTION_SQL,
    "payer_conversion": R.PAYER_CONVERSION_SQL,
    "user_sessions": R.USER_SESSIONS_SQL,
    "peak_concurrent_visits": R.PEAK_CONCURRENT_VISITS_SQL,
    "last_touch_revenue": R.LAST_TOUCH_REVENUE_SQL,
    "user_lifetime": R.USER_LIFETIME_SQL,
    "campaign_overlap": R.CAMPAIGN_OVERLAP_SQL,
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_run_matches_reference_sql(spark, sf_dir, duck, name):
    df = getattr(runs, name)(spark, sf_dir)
    assert_same_rows(df, duck, EXACT[name])


STORED = {
    "engagement_backfill": R.ENGAGEMENT_BACKFILL_SQL,
    "campaign_engagement_backfill": R.CAMPAIGN_ENGAGEMENT_BACKFILL_SQL,
    "new_users_backfill": R.NEW_USERS_BACKFILL_SQL,
    "campaign_new_users_backfill": R.CAMPAIGN_NEW_USERS_BACKFILL_SQL,
    "live_view_backfill": R.LIVE_VIEW_BACKFILL_SQL,
    "daily_warehouse_run": R.DAILY_WAREHOUSE_RUN_SQL,
    "late_data_recovery": R.LATE_DATA_RECOVERY_SQL,
}


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_run_matches_reference_sql(spark, sf_dir, duck, name):
    df = getattr(warehouse, name)(spark, sf_dir)
    assert_same_rows(df, duck, STORED[name])
