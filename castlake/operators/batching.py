"""Dense numbering of rows within large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sub-buckets per group: a group is numbered in this many independent slices.
DEFAULT_SLICES = 64


def number_within(df: DataFrame, group_cols: list[str], order_col: str, out_col: str,
                  slices: int = DEFAULT_SLICES) -> DataFrame:
    """Number the rows of each group 0..n-1 without sorting a whole group in one task.

    Rows are hashed by ``order_col`` into ``slices`` slices per group. Each
    slice is numbered by a window over ``(group, slice)``; the slice sizes
    (one small row per slice) are turned into running offsets, which are
    joined back. The numbering is deterministic, so a retried task produces
    the same numbers, and the largest sort is a group's size / ``slices``.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(order_col)), F.lit(slices)))
    parts = group_cols + ["_slice"]
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*parts).orderBy(order_col)) - 1)
    sizes = sliced.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.partitionBy(*group_cols).orderBy("_slice")
                         .rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select(*parts, F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (local.join(offsets, parts, "inner")
            .withColumn(out_col, F.col("_offset") + F.col("_local"))
            .drop("_slice", "_local", "_offset"))
