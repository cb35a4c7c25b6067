"""What users did over time: visits, open visits, and the channel before each payment.

Every job first reduces the facts to one row for each user and minute, so that a very busy
user is no more than the minutes of the history, whatever they did in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
COUNTS = ["plays", "comments", "gift_rows", "payments", "money"]


def minute_of() -> Column:
    """Minutes since 1970 of a fact row with date, hour and minute."""
    return F.unix_date("date").cast("long") * MINUTES_PER_DAY + F.col("hour") * 60 + F.col("minute")


def minute_time(minute: Column) -> Column:
    """The zone-less time of a count of minutes since 1970."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(mins=minute.cast("int"))


def user_minutes(plays: DataFrame, comments: DataFrame, gifts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per identified user and minute, the fact rows of each kind and the money spent."""
    def rows(df: DataFrame, uuid: str, **measures) -> DataFrame:
        return df.where(F.col(uuid) != "").select(
            F.col(uuid).alias("uuid"), minute_of().alias("at"),
            *[measures.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])

    one = F.lit(1)
    stacked = (rows(plays, "uuid", plays=one).union(rows(comments, "uuid", comments=one))
               .union(rows(gifts, "from_uuid", gift_rows=one))
               .union(rows(payments, "uuid", payments=one, money=F.col("money"))))
    return stacked.groupBy("uuid", "at").agg(*[F.sum(c).alias(c) for c in COUNTS])


def visits(minutes: DataFrame, silence: int = 30) -> DataFrame:
    """Visits that end after ``silence`` minutes without anything, as uuid, first, last and counts."""
    order = Window.partitionBy("uuid").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(order) > silence, F.lit(True))
    numbered = minutes.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(order))
    return numbered.groupBy("uuid", "visit").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), *[F.sum(c).alias(c) for c in COUNTS]).drop("visit")


def user_sessions(plays: DataFrame, comments: DataFrame, gifts: DataFrame, payments: DataFrame,
                  silence: int = 30) -> DataFrame:
    """Each visit with its first and last minute and what the user did in it."""
    found = visits(user_minutes(plays, comments, gifts, payments), silence)
    return found.select("uuid", minute_time(F.col("first")).alias("start_time"),
                        minute_time(F.col("last")).alias("end_time"), *COUNTS)


def peak_concurrent_visits(found: DataFrame) -> DataFrame:
    """Per day, the most visits open in one minute and the earliest such minute.

    ``found`` are ``visits``. Their starts and ends add up to one change for each minute. The
    changes are summed within each day, on top of what was open when the day began, so no
    task holds more than one day's minutes, or one number for each day.
    """
    day = F.floor(F.col("at") / MINUTES_PER_DAY).cast("int").alias("day")
    change = F.inline(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("change")),
                              F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change"))))
    changes = found.select(change).groupBy(day, "at").agg(F.sum("change").alias("change"))
    # Visits can be open all day long, so every day between the first and the last has a midnight.
    days = found.agg(F.min("first").alias("a"), F.max("last").alias("b")).where("a is not null").select(
        F.explode(F.sequence(*(F.floor(F.col(c) / MINUTES_PER_DAY).cast("int") for c in "ab"))).alias("day"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.join(changes.groupBy("day").agg(F.sum("change").alias("change")), "day", "left") \
        .select("day", (F.col("day").cast("long") * MINUTES_PER_DAY).alias("at"),
                F.coalesce(F.sum("change").over(before), F.lit(0)).alias("change"))
    running = Window.partitionBy("day").orderBy("at")       # a midnight's change joins its opening
    level = changes.union(opening).withColumn("open", F.sum("change").over(running))
    best = level.groupBy("day").agg(F.max(F.struct("open", (-F.col("at")).alias("early"))).alias("best"))
    return best.where("best.open > 0").select(
        F.date_from_unix_date("day").alias("date"), F.col("best.open").alias("open_visits"),
        minute_time(-F.col("best.early")).alias("peak_time"))


def last_touch_revenue(plays: DataFrame, comments: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue per day and channel, each payment credited to its payer's latest channel.

    A touch is a play or comment on a channel; of several in one minute the smallest channel
    counts. Touches and payments are stacked and the last touch is carried forward, so no
    payment ever meets more than one touch. Payments without a touch go to channel NULL.
    """
    channel = F.lit(None).cast("string")
    none = F.lit(0).cast("long")

    def touches(df: DataFrame, column: str, missing: str) -> DataFrame:
        return df.where((F.col("uuid") != "") & (F.col(column) != missing)).select(
            "uuid", minute_of().alias("at"), F.col(column).alias("touched"), none.alias("payments"), none.alias("money"))

    stacked = touches(plays, "sourceId", "").union(touches(comments, "channelId", "-1")).union(
        payments.select("uuid", minute_of().alias("at"), channel.alias("touched"), F.lit(1).cast("long"), "money"))
    minutes = stacked.groupBy("uuid", "at").agg(F.min("touched").alias("touched"), F.sum("payments").alias("payments"),
                                                F.sum("money").alias("money"))
    so_far = Window.partitionBy("uuid").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    credited = minutes.withColumn("channel", F.last("touched", ignorenulls=True).over(so_far)).where("payments > 0")
    date = F.date_from_unix_date(F.floor(F.col("at") / MINUTES_PER_DAY).cast("int")).alias("date")
    return credited.groupBy(date, "channel").agg(
        F.sum("payments").alias("payments"), F.count_distinct(F.when(F.col("uuid") != "", F.col("uuid"))).alias("payers"),
        F.sum("money").alias("money"))
