"""Plays and gifts that were filed on another day, brought back to their own day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions import codes
from castlake.functions.columns import too_long
from castlake.plans import facts
from castlake.plans.engagement import ENGAGEMENT_COLUMNS, MEASURES


def recovered_plays(checks: DataFrame) -> DataFrame:
    """Plays that were set aside only because their log folder has another day."""
    late = checks.where((F.col("reason") == "late") & ~too_long(codes.PLAY_LIMITS))
    return late.select(*facts.PLAY_COLUMNS)


def on_own_day(events: DataFrame) -> DataFrame:
    """Gift events filed on the day of their time, so that they join the others of their minute."""
    return events.withColumn("day", F.to_date("ctime"))


def changed_rows(corrected: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``corrected`` engagement that ``stored`` lacks or has with other measures."""
    old = stored.select("date", "uuid", F.struct(*MEASURES).alias("old"))
    return corrected.join(old, ["date", "uuid"], "left") \
        .where(F.col("old").isNull() | (F.col("old") != F.struct(*MEASURES))) \
        .select(*ENGAGEMENT_COLUMNS, F.col("old").isNull().alias("is_new"))
