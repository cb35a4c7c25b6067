"""Summary reports over the fact tables and cheap approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.columns import date_spine

# Relative standard deviation asked of the distinct-count sketches; the
# reports promise 5 % and HyperLogLog++ at 1 % keeps far inside it.
SKETCH_RSD = 0.01
# Base-2 logarithm of the registers of a stream's sketch: 0.8 % for the largest streams.
STREAM_SKETCH_BITS = 14
# Rank accuracy of the quantile sketch: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10000


def platform_daily_summary(plays: DataFrame, comments: DataFrame, gifts: DataFrame,
                           payments: DataFrame) -> DataFrame:
    """Per day and platform code: fact row counts, gift value and spend."""
    measures = ["plays", "comments", "gift_rows", "gift_price", "payments", "money"]

    def shape(df, **values):
        return df.select("date", "bid", *[values.get(m, F.lit(0)).cast("long").alias(m)
                                          for m in measures])

    stacked = (shape(plays, plays=F.lit(1))
               .unionByName(shape(comments, comments=F.lit(1)))
               .unionByName(shape(gifts, gift_rows=F.lit(1),
                                  gift_price=F.coalesce("total_price", F.lit(0))))
               .unionByName(shape(payments, payments=F.lit(1),
                                  money=F.coalesce("money", F.lit(0)))))
    return stacked.groupBy("date", "bid").agg(*[F.sum(m).alias(m) for m in measures])


def hourly_activity(plays: DataFrame, comments: DataFrame, gifts: DataFrame,
                    views: DataFrame) -> DataFrame:
    """Per day and hour: rows of plays, comments, gifts and live views."""
    measures = ["plays", "comments", "gift_rows", "live_views"]

    def shape(df, name):
        return df.select("date", "hour", *[F.lit(1 if m == name else 0).cast("long").alias(m)
                                           for m in measures])

    stacked = (shape(plays, "plays").unionByName(shape(comments, "comments"))
               .unionByName(shape(gifts, "gift_rows")).unionByName(shape(views, "live_views")))
    return stacked.groupBy("date", "hour").agg(*[F.sum(m).alias(m) for m in measures])


def top_gift_recipients(gifts: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` recipients with the highest gift value (ties by id).

    ``row_number() <= n`` lets Spark cut each day to ``n`` rows per map task
    before the shuffle, so a day is never sorted whole in one task.
    """
    per_host = (gifts.where(F.col("to_uuid") != "").groupBy("date", "to_uuid")
                .agg(F.sum("total_price").alias("gift_price"),
                     F.count(F.lit(1)).alias("gift_rows"),
                     F.count_distinct(F.when(F.col("from_uuid") != "", F.col("from_uuid")))
                     .alias("senders")))
    w = Window.partitionBy("date").orderBy(F.col("gift_price").desc(), F.col("to_uuid").asc())
    return (per_host.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("date", F.col("rank").cast("int").alias("rank"), "to_uuid", "gift_price",
                    "gift_rows", "senders"))


def channel_comment_counts(comments: DataFrame) -> DataFrame:
    """Per day and campaign: comments, distinct commenters and distinct channels."""
    return (comments.groupBy("date", "activityId")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_distinct(F.when(F.col("uuid") != "", F.col("uuid"))).alias("commenters"),
                 F.count_distinct(F.when(F.col("channelId") != "-1", F.col("channelId")))
                 .alias("channels")))


def with_first_day(engagement: DataFrame, since) -> DataFrame:
    """Engagement rows with ``first_day``: their user's first active day on or after ``since``.

    A user has one row a day, so a window over a user stays small, also for the anonymous one.
    """
    counted = F.when(F.col("date") >= F.lit(since).cast("date"), F.col("date"))
    return engagement.withColumn("first_day", F.min(counted).over(Window.partitionBy("uuid")))


def engagement_calendar(engagement: DataFrame, since, start, end) -> DataFrame:
    """Every day of ``start..end`` with its active and new users, 0 on quiet days."""
    spark = engagement.sparkSession
    days = spark.range(1).select(F.explode(date_spine(start, end)).alias("date"))
    counts = with_first_day(engagement, since).groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("date") == F.col("first_day")).alias("new_users"))
    return (days.join(counts, "date", "left")
            .select("date", F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
                    F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users")))


def approx_daily_viewers(views: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Distinct viewers per day, estimated with a HyperLogLog++ sketch."""
    viewer = F.when(F.col("uuid") != "", F.col("uuid"))
    return (views.groupBy("date")
            .agg(F.approx_count_distinct(viewer, rsd).cast("double").alias("viewers")))


def approx_stream_viewers(views: DataFrame) -> DataFrame:
    """Distinct viewers per day and stream, estimated; 0 for streams without viewers.

    Most streams have few viewers. This sketch lists small sets exactly, where registers of a
    fixed number would let two of three viewers collide.
    """
    viewer = F.when(F.col("uuid") != "", F.col("uuid"))
    return (views.where(F.col("vid").isNotNull()).groupBy("date", "vid")
            .agg(F.hll_sketch_agg(viewer, STREAM_SKETCH_BITS).alias("sketch"))
            .select("date", "vid", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))
                    .cast("double").alias("viewers")))


def approx_active_users(plays: DataFrame, comments: DataFrame, gifts: DataFrame,
                        payments: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Distinct identified users per day across the four facts, estimated."""
    ids = (plays.select("date", "uuid")
           .unionByName(comments.select("date", "uuid"))
           .unionByName(gifts.select("date", F.col("from_uuid").alias("uuid")))
           .unionByName(payments.select("date", "uuid")))
    user = F.when(F.col("uuid") != "", F.col("uuid"))
    return ids.groupBy("date").agg(F.approx_count_distinct(user, rsd).cast("double").alias("users"))


def approx_gift_price_quantiles(gifts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of rolled-up gift value per day, estimated."""
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    return (gifts.groupBy("date").agg(q.alias("q"))
            .select("date", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))


RETENTION_DAYS = (1, 3, 7)


def new_user_retention(engagement: DataFrame, since,
                       days: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """Per first-seen day: new users and how many were active again ``k`` days later."""
    offset = F.datediff("date", "first_day")
    return (with_first_day(engagement, since).where(F.col("first_day").isNotNull())
            .select(F.col("first_day").alias("date"), offset.alias("offset")).groupBy("date")
            .agg(F.count_if(F.col("offset") == 0).alias("new_users"),
                 *[F.count_if(F.col("offset") == k).alias(f"retained_{k}d") for k in days]))


def payer_conversion(engagement: DataFrame, payments: DataFrame) -> DataFrame:
    """Per day: active users, those who paid, and payers who were not otherwise active.

    Engagement leaves out users who only paid; this report counts them and
    their spend so the two together account for every payment.
    """
    spend = payments.groupBy("date", "uuid").agg(F.sum("money").alias("money"))
    active = engagement.select("date", "uuid", F.lit(True).alias("active"))
    joined = spend.join(active, ["date", "uuid"], "full")
    is_active = F.coalesce(F.col("active"), F.lit(False))
    paid = F.col("money").isNotNull()
    return (joined.groupBy("date")
            .agg(F.count_if(is_active).alias("active_users"),
                 F.count_if(is_active & paid).alias("paying_active_users"),
                 F.count_if(~is_active).alias("pay_only_users"),
                 F.coalesce(F.sum(F.when(is_active, F.col("money"))), F.lit(0)).cast("long")
                 .alias("active_money"),
                 F.coalesce(F.sum(F.when(~is_active, F.col("money"))), F.lit(0)).cast("long")
                 .alias("pay_only_money")))
