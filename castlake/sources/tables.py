"""Raw input tables of the warehouse.

Every reader selects only the columns a job needs, so Parquet scans prune
columns, and filters written after the read reach the scan as pushed
filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of each raw input, in storage order.
RAW_COLUMNS = {
    "play_log_lines": ["log_path", "line_no", "value"],
    "comment_audit": ["create_time", "device", "video_id", "uuid", "barrage_content", "ip"],
    "live_channels": ["activityId", "channelId"],
    "gift_events": ["id", "day", "ctime", "invokerSource", "type", "from_uid", "to_uid",
                    "gid", "ip", "popularity_inc", "total_price"],
    "pay_orders": ["order_id", "create_time", "platform_id", "product_id", "title",
                   "pay_account", "paid_amount", "status"],
    "live_view_hours": ["year", "month", "day", "hour", "bid", "uid", "vid", "liveid",
                        "did", "type"],
    "live_users": ["id", "uid", "nickName"],
    "live_rooms": ["id", "name"],
    "page_edges": ["date", "bid", "ref", "url", "pv", "uv"],
    "page_stats": ["date", "bid", "url", "pv", "uv", "entrypagecount", "exitpagecount"],
    "user_profiles": ["uuid", "profile_json"],
    "videos": ["id", "title", "pid", "rootid"],
    "collections": ["id", "title"],
    "classes": ["id", "classcn"],
    "video_plays": ["date", "bid", "vid", "vv"],
}


class RawTables:
    """Lazy access to the raw inputs stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.select(*RAW_COLUMNS[name]) if name in RAW_COLUMNS else df

    @cached_property
    def play_log_lines(self) -> DataFrame:
        return self.read("play_log_lines")

    @cached_property
    def comment_audit(self) -> DataFrame:
        return self.read("comment_audit")

    @cached_property
    def live_channels(self) -> DataFrame:
        return self.read("live_channels")

    @cached_property
    def gift_events(self) -> DataFrame:
        return self.read("gift_events")

    @cached_property
    def pay_orders(self) -> DataFrame:
        return self.read("pay_orders")

    @cached_property
    def live_view_hours(self) -> DataFrame:
        return self.read("live_view_hours")

    @cached_property
    def live_users(self) -> DataFrame:
        return self.read("live_users")

    @cached_property
    def live_rooms(self) -> DataFrame:
        return self.read("live_rooms")

    @cached_property
    def page_edges(self) -> DataFrame:
        return self.read("page_edges")

    @cached_property
    def page_stats(self) -> DataFrame:
        return self.read("page_stats")

    @cached_property
    def user_profiles(self) -> DataFrame:
        return self.read("user_profiles")

    @cached_property
    def videos(self) -> DataFrame:
        return self.read("videos")

    @cached_property
    def collections(self) -> DataFrame:
        return self.read("collections")

    @cached_property
    def classes(self) -> DataFrame:
        return self.read("classes")

    @cached_property
    def video_plays(self) -> DataFrame:
        return self.read("video_plays")


# Columns in which a raw row names a user. Log lines name theirs in the payload.
USER_COLUMNS = {
    "comment_audit": ["uuid"],
    "gift_events": ["from_uid", "to_uid"],
    "pay_orders": ["pay_account"],
    "live_view_hours": ["uid", "liveid"],
    "live_users": ["uid"],
    "user_profiles": ["uuid"],
}


class WithoutUsers(RawTables):
    """Raw inputs without the rows that name a forgotten user.

    ``forgotten`` makes of a column of ids whether each is forgotten.
    """

    def __init__(self, spark: SparkSession, root: str, forgotten: Callable[[Column], Column]):
        super().__init__(spark, root)
        self.forgotten = forgotten

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        for column in USER_COLUMNS.get(name, []):
            df = df.where(~F.coalesce(self.forgotten(F.col(column)), F.lit(False)))
        return df


def read_days(spark: SparkSession, path: str, start: dt.date | str | None = None,
              end: dt.date | str | None = None, date_col: str = "date",
              schema: str | None = None) -> DataFrame:
    """Read a date-partitioned dataset, pruned to ``start..end`` (inclusive).

    With a ``schema``, a dataset that holds no rows yet reads as an empty table.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if start is not None:
        df = df.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(date_col) <= F.lit(end).cast("date"))
    return df
