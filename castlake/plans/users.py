"""First-seen users, their profiles and profile-service requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions import codes
from castlake.functions.columns import too_long
from castlake.operators.batching import number_within

PROFILE_COLUMNS = ["date", "uuid", *codes.PROFILE_FIELDS]


def new_users(engagement: DataFrame, since: dt.date | str) -> DataFrame:
    """Each user's first active day on or after ``since``.

    A ``min`` per user: partial aggregation on the map side, one shuffle by
    user. The anonymous user ``''`` is a user like any other.
    """
    return (engagement.where(F.col("date") >= F.lit(since).cast("date"))
            .groupBy("uuid").agg(F.min("date").alias("date"))
            .select("date", "uuid"))


def parse_profiles(replies: DataFrame) -> DataFrame:
    """Flatten profile-service replies ``(uuid, profile_json)`` into profile fields.

    A missing key gives ``''``, a JSON null gives NULL, anything else its
    text. Identical repeated replies count once.
    """
    return (replies.select("uuid", "profile_json").distinct()
            .select("uuid", reply_object("profile_json").alias("obj"))
            .where(F.col("obj").isNotNull())
            .select("uuid", *profile_field_columns("obj")))


def reply_object(text_col: str):
    """A profile reply (JSON object text) as a map; NULL when it is not an object."""
    return F.from_json(F.col(text_col), "map<string,string>")


def profile_field_columns(obj_col: str) -> list:
    """The profile fields of a reply map: missing key ``''``, JSON null NULL, else the text."""
    return [F.when(F.map_contains_key(F.col(obj_col), f), F.col(obj_col)[f])
            .otherwise(F.lit("")).alias(f) for f in codes.PROFILE_FIELDS]


def profile_checks(users: DataFrame, replies: DataFrame,
                   limits: dict[str, int] = codes.PROFILE_LIMITS) -> DataFrame:
    """Users ``(date, uuid)`` joined to their parsed replies, with a reject reason.

    The unknown birthday becomes NULL; over-long fields give ``length``.
    Users without a reply get no row.
    """
    profiles = parse_profiles(replies)
    joined = users.join(profiles, "uuid", "inner").select(
        "date", "uuid",
        *[F.when(F.col(f) == codes.UNKNOWN_BIRTHDAY, F.lit(None).cast("string"))
          .otherwise(F.col(f)).alias(f) if f == "birthday" else F.col(f)
          for f in codes.PROFILE_FIELDS])
    return joined.withColumn("reason", F.when(too_long(limits), F.lit("length")))


def new_user_profiles(users: DataFrame, replies: DataFrame) -> DataFrame:
    return (profile_checks(users, replies).where(F.col("reason").isNull())
            .select(*PROFILE_COLUMNS))


def new_user_daily_counts(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per first-seen day: new users, those with a profile, and VIPs among them."""
    per_day = users.groupBy("date").agg(F.count(F.lit(1)).alias("new_users"))
    with_profile = (profiles.groupBy("date")
                    .agg(F.count(F.lit(1)).alias("with_profile"),
                         F.count_if(F.col("isVip") == "1").alias("vip")))
    return (per_day.join(with_profile, "date", "left")
            .select("date", "new_users",
                    F.coalesce("with_profile", F.lit(0)).cast("long").alias("with_profile"),
                    F.coalesce("vip", F.lit(0)).cast("long").alias("vip")))


def profile_request_batches(users: DataFrame, size: int = 50) -> DataFrame:
    """Group each day's identified new users into requests of at most ``size`` ids.

    Users are numbered 0..n-1 within their day without sorting a whole day
    in one task (see ``number_within``); ids ``k*size .. k*size+size-1`` form
    batch ``k``, so every batch but the last of a day holds exactly ``size``.
    """
    ids = users.where(F.col("uuid") != "").select("date", "uuid")
    numbered = number_within(ids, ["date"], "uuid", "pos")
    return (numbered.groupBy("date", F.floor(F.col("pos") / size).alias("batch"))
            .agg(F.array_join(F.sort_array(F.collect_list("uuid")), "|").alias("ids"),
                 F.count(F.lit(1)).cast("int").alias("size"))
            .select("date", "batch", "ids", "size"))


def signed_profile_requests(batches: DataFrame, secret_key: str, client_ip: str = "0.0.0.0",
                            source: str = "0", invoker: str = "pc") -> DataFrame:
    """Turn id batches into signed profile-service requests.

    The request parameter ``data`` is the JSON text ``{"uip", "uuid", "from"}``
    with the pipe-joined ids. The signature is the lower-case SHA-1 of the
    sorted ``key=value&`` pairs of ``data`` and ``invoker`` followed by
    ``secret_key=<key>``, all lower-cased; it signs exactly the text sent.
    """
    data = F.to_json(F.struct(F.lit(client_ip).alias("uip"), F.col("ids").alias("uuid"),
                              F.lit(source).alias("from")))
    with_data = batches.withColumn("data", data)
    signed_text = F.lower(F.concat(F.lit("data="), F.col("data"), F.lit("&invoker="),
                                   F.lit(invoker), F.lit("&secret_key="), F.lit(secret_key)))
    sign = F.sha1(signed_text.cast("binary"))
    query = F.concat(F.lit("invoker="), F.lit(invoker), F.lit("&data="),
                     F.url_encode(F.col("data")), F.lit("&sign="), F.col("sign"))
    return (with_data.withColumn("sign", sign).withColumn("query", query)
            .select("date", "batch", "ids", "size", "data", "sign", "query"))
