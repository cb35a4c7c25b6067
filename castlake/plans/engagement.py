"""Per-user daily engagement, overall and for one campaign.

The four measures come from four fact tables. Instead of aggregating each
and chaining full outer joins on ``(date, uuid)``, the facts are projected to
one narrow shape, stacked, and aggregated once: a single shuffle whose map
side pre-aggregates, which also absorbs hot keys such as the anonymous user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENGAGEMENT_COLUMNS = ["date", "uuid", "vv_num", "barrage_num", "gift_num", "gift_price", "money"]
MEASURES = ENGAGEMENT_COLUMNS[2:]


def _activity(df: DataFrame, uuid_col: str, **measures) -> DataFrame:
    cols = [F.col("date"), F.col(uuid_col).alias("uuid")]
    for name in MEASURES:
        value = measures.get(name, F.lit(0))
        cols.append(value.cast("long").alias(name))
    return df.select(*cols)


def activity_rows(plays: DataFrame, comments: DataFrame, gifts: DataFrame,
                  payments: DataFrame) -> DataFrame:
    """One narrow row per fact row: ``(date, uuid)`` and its measure increments.

    Plays of the anonymous user ``''`` are dropped; other facts keep it.
    """
    return (
        _activity(plays.where(F.col("uuid") != ""), "uuid", vv_num=F.lit(1))
        .unionByName(_activity(comments, "uuid", barrage_num=F.lit(1)))
        .unionByName(_activity(gifts, "from_uuid", gift_num=F.lit(1),
                               gift_price=F.coalesce(F.col("total_price"), F.lit(0))))
        .unionByName(_activity(payments, "uuid", money=F.coalesce(F.col("money"), F.lit(0))))
    )


def daily_engagement(plays: DataFrame, comments: DataFrame, gifts: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """One row per ``(date, uuid)`` with a play, comment or gift that day.

    ``vv_num``, ``barrage_num`` and ``gift_num`` count fact rows (gift rows are
    per-minute rollups, not gifts), ``gift_price`` sums their value and
    ``money`` the user's spend that day. Users who only paid are left out.
    """
    sums = (activity_rows(plays, comments, gifts, payments)
            .groupBy("date", "uuid")
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))
    active = (F.col("vv_num") + F.col("barrage_num") + F.col("gift_num")) > 0
    return sums.where(active).select(*ENGAGEMENT_COLUMNS)


def campaign_channels(channels: DataFrame, activity_id: str) -> DataFrame:
    """Channel ids tagged with a campaign."""
    return (channels.where(F.col("activityId") == activity_id)
            .select("channelId").where(F.col("channelId").isNotNull()).distinct())


def cast_uids(users: DataFrame, cast_ids: list[int]) -> DataFrame:
    """User ids of a campaign's cast, given their host ids."""
    return (users.where(F.col("id").isin(cast_ids) & F.col("uid").isNotNull())
            .select(F.col("uid").alias("cast_uid")).distinct())


def campaign_engagement(plays: DataFrame, comments: DataFrame, gifts: DataFrame,
                        payments: DataFrame, channels: DataFrame, cast: DataFrame,
                        activity_id: str) -> DataFrame:
    """Engagement limited to one campaign.

    Plays count when their source is one of the campaign's channels, comments
    when tagged with the campaign, gifts when sent to its cast (``cast`` has
    one column ``cast_uid``). Payments are not limited: ``money`` is the whole
    spend of a user who engaged with the campaign that day.
    """
    chans = campaign_channels(channels, activity_id)
    c_plays = plays.join(chans, plays["sourceId"] == chans["channelId"], "left_semi")
    c_comments = comments.where(F.col("activityId") == activity_id)
    c_gifts = gifts.join(cast, gifts["to_uuid"] == cast["cast_uid"], "left_semi")
    return daily_engagement(c_plays, c_comments, c_gifts, payments)


def campaign_daily_totals(engagement: DataFrame) -> DataFrame:
    """Per day: engaged users and the summed measures."""
    return (engagement.groupBy("date")
            .agg(F.count(F.lit(1)).alias("users"), *[F.sum(m).alias(m) for m in MEASURES]))
