"""Profile enrichment by calling the profile service from the executors.

Requests (signed batches of at most 50 ids) are spread over tasks; each
task calls ``fetch`` once per request and parses the reply's ``msg`` map
into one row per user. The number of partitions of ``requests`` caps how
many calls run at once. ``fetch`` may run twice for a request when a task is
retried, so it must be a read-only call.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions import codes
from castlake.plans.users import profile_field_columns, reply_object

REPLY_SCHEMA = "date date, batch long, uuid string, profile_json string"


def fetch_profiles(requests: DataFrame, fetch: Callable[[str], str],
                   concurrency: int | None = None) -> DataFrame:
    """Call ``fetch(query)`` for each signed request; one row per user in the reply.

    The reply is a JSON object whose ``msg`` maps ids to profile objects;
    ids missing from the reply give no row. ``profile_json`` keeps each
    profile object as JSON text so the usual field rules apply to it.
    """
    if concurrency:
        requests = requests.repartition(concurrency)

    def call(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for day, batch, query in part[["date", "batch", "query"]].itertuples(index=False):
                reply = json.loads(fetch(query))
                for key, profile in (reply.get("msg") or {}).items():
                    uuid = profile.get("uuid", key) if isinstance(profile, dict) else key
                    rows.append((day, int(batch), uuid, json.dumps(profile, ensure_ascii=False)))
            yield pd.DataFrame(rows, columns=["date", "batch", "uuid", "profile_json"])

    return requests.select("date", "batch", "query").mapInPandas(call, REPLY_SCHEMA)


def profile_fields(replies: DataFrame) -> DataFrame:
    """``(date, uuid, profile_json)`` replies to the profile output columns."""
    return (replies.select("date", "uuid", reply_object("profile_json").alias("obj"))
            .select("date", "uuid", *profile_field_columns("obj"))
            .withColumn("birthday", F.when(F.col("birthday") == codes.UNKNOWN_BIRTHDAY,
                                           F.lit(None).cast("string"))
                        .otherwise(F.col("birthday"))))
