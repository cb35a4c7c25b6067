"""Users seen together: accounts linked by devices, and campaigns that share an audience."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.components import connected_components
from castlake.session import new_run_folder


def linked_accounts(plays: DataFrame, views: DataFrame) -> DataFrame:
    """Groups of accounts that share devices, directly or through other accounts.

    Devices are nodes of the graph too, so a device of many accounts is a star around it and
    not a link for every two of them. Accounts sort before devices, so the smallest node of a
    group names it.
    """
    pairs = plays.select("uuid", "did").union(views.select("uuid", "did")).where("uuid <> '' and did <> ''")
    edges = pairs.select(F.concat(F.lit("a"), "uuid").alias("a"), F.concat(F.lit("d"), "did").alias("b"))
    nodes = connected_components(edges)
    account = F.col("node").startswith("a")
    folder = os.path.join(new_run_folder(plays.sparkSession, "linked-accounts"), "groups")
    nodes.groupBy("component").agg(F.count_if(account).alias("accounts"), F.count_if(~account).alias("devices")) \
        .write.parquet(folder)                 # Spark can then split a very large group
    groups = plays.sparkSession.read.schema("component string, accounts long, devices long").parquet(folder)
    return nodes.where(account).join(groups, "component").select(
        F.substring("node", 2, 1 << 30).alias("uuid"), F.substring("component", 2, 1 << 30).alias("group_uuid"),
        "accounts", "devices")


def campaign_overlap(plays: DataFrame, comments: DataFrame, channels: DataFrame) -> DataFrame:
    """For every two campaigns with users in common: the users of each, and those of both.

    Users of the same campaigns are counted together first. Pairs are formed once for each
    such set of campaigns, not for each user.
    """
    mapped = channels.where("activityId is not null").select("activityId", "channelId").distinct()
    played = plays.select("uuid", F.col("sourceId").alias("channelId")).where("uuid <> ''").distinct() \
        .join(mapped, "channelId").select("uuid", "activityId")
    members = comments.select("uuid", "activityId").union(played) \
        .where("uuid <> '' and activityId is not null and activityId <> '-1'").distinct()
    sets = members.groupBy("uuid").agg(F.sort_array(F.collect_list("activityId")).alias("campaigns")) \
        .groupBy("campaigns").agg(F.count("*").alias("n"))
    users = sets.select(F.explode("campaigns").alias("campaign"), "n").groupBy("campaign").agg(F.sum("n").alias("users"))
    pairs = sets.select(F.posexplode("campaigns").alias("at", "campaign_a"), "campaigns", "n") \
        .select("campaign_a", F.explode(F.expr("slice(campaigns, at + 2, size(campaigns))")).alias("campaign_b"), "n") \
        .groupBy("campaign_a", "campaign_b").agg(F.sum("n").alias("shared"))
    first, second = (users.select(F.col("campaign").alias(f"campaign_{x}"), F.col("users").alias(f"users_{x}"))
                     for x in "ab")
    return pairs.join(first, "campaign_a").join(second, "campaign_b").select(
        "campaign_a", "campaign_b", "users_a", "users_b", "shared")
