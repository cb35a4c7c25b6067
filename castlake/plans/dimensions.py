"""Name dimensions of the three kinds of live stream, and live audience reports.

Streamed ids are first reduced to distinct keys (a partial/final aggregate
over the big hourly fact, so the hot stream collapses to one row early);
only then are they matched against the host and room tables, which are
fixed-size dimensions that the planner can broadcast when small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOST_STREAM = 1
HOST_PAIR_STREAM = 2
ROOM_STREAM = 3


def streamed_ids(hours: DataFrame, stream_type: int) -> DataFrame:
    """Distinct ``vid`` of the hourly fact rows of one stream type."""
    return hours.where(F.col("type") == stream_type).select("vid").distinct()


def _hosts_by_vid(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").cast("string").alias("id_text"), "id", "uid", "nickName")


def host_name_pairs(hours: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct ``(id, nickName)`` of hosts whose id (in decimal) was streamed as type 1."""
    ids = streamed_ids(hours, HOST_STREAM)
    hosts = _hosts_by_vid(users)
    return (ids.join(hosts, ids["vid"] == hosts["id_text"], "inner")
            .select("id", "nickName").distinct())


def ambiguous_host_ids(hours: DataFrame, users: DataFrame) -> DataFrame:
    """Streamed host ids with two or more distinct names (NULL counts as a name)."""
    return (host_name_pairs(hours, users).groupBy("id")
            .agg(F.count(F.lit(1)).alias("names"))
            .where(F.col("names") >= 2))


def host_names(hours: DataFrame, users: DataFrame, count_rows: bool = False) -> DataFrame:
    """Type-1 name dimension: nicknames of streamed host ids, ambiguous ids purged.

    By default an id is ambiguous when it has two distinct names; with
    ``count_rows`` any id with two matching rows is purged, identical
    repeats included.
    """
    if count_rows:
        ids = streamed_ids(hours, HOST_STREAM)
        hosts = _hosts_by_vid(users)
        matches = ids.join(hosts, ids["vid"] == hosts["id_text"], "inner").select("id", "nickName")
    else:
        matches = host_name_pairs(hours, users)
    return (matches.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n"), F.first("nickName").alias("name"))
            .where(F.col("n") == 1).select("id", "name"))


def merge_host_names(existing: DataFrame, pairs: DataFrame) -> DataFrame:
    """Merge streamed (id, nickName) pairs into stored names, then purge ambiguous ids.

    The pairs must still hold every name of an id. The result is meant to be written as a
    new version of the dimension.
    """
    both = existing.select("id", "name").union(pairs.select("id", "nickName")).distinct()
    return (both.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.first("name").alias("name"))
            .where(F.col("n") == 1).select("id", "name"))


def streamed_pairs(hours: DataFrame) -> DataFrame:
    """Distinct ``(vid, liveid)`` of type-2 rows."""
    return hours.where(F.col("type") == HOST_PAIR_STREAM).select("vid", "liveid").distinct()


def host_stream_names(hours: DataFrame, users: DataFrame) -> DataFrame:
    """Type-2 name dimension: the smallest nickname of each streamed ``(id, uid)`` pair."""
    pairs = streamed_pairs(hours)
    hosts = _hosts_by_vid(users)
    cond = (pairs["vid"] == hosts["id_text"]) & (pairs["liveid"] == hosts["uid"])
    return (pairs.join(hosts, cond, "inner").groupBy("id", "uid")
            .agg(F.min("nickName").alias("name")))


def host_stream_name_misses(hours: DataFrame, users: DataFrame) -> DataFrame:
    """Streamed type-2 pairs without a host row (NULL parts never match)."""
    pairs = streamed_pairs(hours)
    hosts = _hosts_by_vid(users)
    cond = (pairs["vid"] == hosts["id_text"]) & (pairs["liveid"] == hosts["uid"])
    return pairs.join(hosts, cond, "left_anti")


def room_names(hours: DataFrame, rooms: DataFrame) -> DataFrame:
    """Type-3 name dimension: distinct ``(id, name)`` of streamed rooms."""
    ids = streamed_ids(hours, ROOM_STREAM)
    r = rooms.select(F.col("id").cast("string").alias("id_text"), "id", "name")
    return ids.join(r, ids["vid"] == r["id_text"], "inner").select("id", "name").distinct()


def merge_room_names(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new room names into a stored dimension without duplicating rows."""
    return existing.select("id", "name").unionByName(new.select("id", "name")).distinct()


def unnamed_streams(hours: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """Type-1 and type-3 stream ids that no host or room row names."""
    host_ids = users.select(F.col("id").cast("string").alias("id_text")).distinct()
    room_ids = rooms.select(F.col("id").cast("string").alias("id_text")).distinct()
    t1 = streamed_ids(hours, HOST_STREAM)
    t3 = streamed_ids(hours, ROOM_STREAM)
    return (t1.join(host_ids, t1["vid"] == host_ids["id_text"], "left_anti")
            .select(F.lit(HOST_STREAM).alias("type"), "vid")
            .unionByName(t3.join(room_ids, t3["vid"] == room_ids["id_text"], "left_anti")
                         .select(F.lit(ROOM_STREAM).alias("type"), "vid")))


def stream_names(hosts: DataFrame, host_pairs: DataFrame, rooms: DataFrame) -> DataFrame:
    """The three name dimensions stacked as ``(type, vid, uid, name)``."""
    null_text = F.lit(None).cast("string")
    return (hosts.select(F.lit(HOST_STREAM).alias("type"), F.col("id").cast("string").alias("vid"),
                         null_text.alias("uid"), "name")
            .unionByName(host_pairs.select(F.lit(HOST_PAIR_STREAM).alias("type"),
                                           F.col("id").cast("string").alias("vid"), "uid", "name"))
            .unionByName(rooms.select(F.lit(ROOM_STREAM).alias("type"),
                                      F.col("id").cast("string").alias("vid"),
                                      null_text.alias("uid"), "name")))


def live_stream_daily_audience(views: DataFrame) -> DataFrame:
    """Per day and stream: views, distinct viewers and distinct devices ('' not counted).

    The distinct counts are planned by Spark as a two-level aggregate keyed
    by (stream, viewer) first, so a hot stream is spread over many tasks.
    """
    return (views.groupBy("date", "type", "vid")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count_distinct(F.when(F.col("uuid") != "", F.col("uuid"))).alias("viewers"),
                 F.count_distinct(F.when(F.col("did") != "", F.col("did"))).alias("devices")))


def named_stream_audience(audience: DataFrame, hosts: DataFrame, rooms: DataFrame) -> DataFrame:
    """Stream audience with the display name of type-1 and type-3 streams."""
    host_names_by_vid = hosts.select(F.col("id").cast("string").alias("name_vid"),
                                     F.lit(HOST_STREAM).alias("name_type"), "name")
    room_names_by_vid = (rooms.groupBy(F.col("id").cast("string").alias("name_vid"))
                         .agg(F.min("name").alias("name"))
                         .select("name_vid", F.lit(ROOM_STREAM).alias("name_type"), "name"))
    names = host_names_by_vid.unionByName(room_names_by_vid)
    cond = (audience["vid"] == names["name_vid"]) & (audience["type"] == names["name_type"])
    return (audience.join(names, cond, "left")
            .select("date", "type", "vid", "views", "viewers", "devices", "name"))


def host_daily_income(gifts: DataFrame, users: DataFrame) -> DataFrame:
    """Per day and host: gift rows received, their value and distinct senders, with the name."""
    hosts = users.where(F.col("uid").isNotNull()).select("id", "uid").distinct()
    names = users.groupBy("id").agg(F.min("nickName").alias("name"))
    received = gifts.join(hosts, gifts["to_uuid"] == hosts["uid"], "inner")
    per_host = (received.groupBy("date", "id")
                .agg(F.count(F.lit(1)).alias("gift_rows"),
                     F.sum("total_price").alias("gift_price"),
                     F.count_distinct(F.when(F.col("from_uuid") != "", F.col("from_uuid")))
                     .alias("senders")))
    return (per_host.join(names, "id", "left")
            .select("date", "id", "name", "gift_rows", "gift_price", "senders"))
