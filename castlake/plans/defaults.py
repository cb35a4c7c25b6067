"""Parameters of the warehouse's standard runs.

Every job takes these as arguments; the ``*_query`` entry points use the
values below.
"""

from __future__ import annotations

import datetime as dt

# First day of the warehouse history: users are "new" from this day on.
HISTORY_START = dt.date(2024, 5, 1)

# The featured campaign and the ids of its cast in the live host table.
FEATURED_CAMPAIGN = "1001"
FEATURED_CAST_IDS = list(range(10000001, 10000020))

# Page-flow report: focus pages, date range and platforms.
FOCUS_PAGES = ["首页频道页||推荐", "首页频道页||少儿", "首页频道页||体育", "首页频道页||音乐",
               "首页频道页||纪实", "王牌强档"]
REPORT_START = dt.date(2024, 5, 1)
REPORT_END = dt.date(2024, 5, 7)
REPORT_BIDS = ["12", "9"]
# The same platforms as the daily video plays name them.
REPORT_PLATFORMS = ["iphone", "android"]
# Neighbour pages kept per page, day, platform and direction before bucketing.
TOP_NEIGHBOURS = 100
# Clicks explored from a focus page by the reach report.
REACH_MAX_HOPS = 3

# Backfill ranges of the standard re-runs.
ENGAGEMENT_BACKFILL = (dt.date(2024, 5, 3), dt.date(2024, 5, 9))
NEW_USER_BACKFILL = (dt.date(2024, 5, 6), dt.date(2024, 5, 10))
LIVE_VIEW_BACKFILL = (dt.date(2024, 5, 2), dt.date(2024, 5, 11))
CALENDAR_RANGE = (dt.date(2024, 5, 1), dt.date(2024, 5, 16))
# Day processed by the standard daily run.
DAILY_RUN_DAY = dt.date(2024, 5, 7)

# Gift recipients listed per day by the top-recipient report.
TOP_RECIPIENTS = 10

# Ids per profile-service request.
PROFILE_BATCH_SIZE = 50

# Week whose users are scored by how likely they return, with the last day of the part that
# the model learns from.
RETURN_WEEK = (dt.date(2024, 5, 1), dt.date(2024, 5, 4), dt.date(2024, 5, 7))

# Users whose ids begin so are forgotten by the standard request.
FORGOTTEN_PREFIX = "f"
