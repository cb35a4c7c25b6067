"""Top-n neighbours per group with the rest summed into one tail bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_with_tail(rows: DataFrame, group_cols: list[str], item_col: str, n: int,
                    tail_label: str, order_col: str = "pv",
                    sum_cols: tuple[str, ...] = ("pv", "uv")) -> DataFrame:
    """Keep items ranked ``n`` or better per group; relabel the others ``tail_label``.

    Rows are ranked by ``order_col`` descending with NULL first, ties sharing
    a rank, so more than ``n`` rows can be kept. The result has one row per
    ``(group, item)`` with ``sum_cols`` summed (NULLs ignored, NULL if all
    NULL); totals per group are preserved.

    Plan: ``rank() <= n`` lets Spark insert a partial window-group limit
    before the shuffle, so at most about ``n`` rows per group and map task
    travel, however hot a group is. The tail is not ranked at all: it is the
    group total (a partial/final aggregate) minus the kept rows' total.
    """
    order = F.col(order_col).desc_nulls_first()
    window = Window.partitionBy(*group_cols).orderBy(order)
    kept = (rows.withColumn("_rank", F.rank().over(window))
            .where(F.col("_rank") <= n).drop("_rank"))

    def stats(df: DataFrame, prefix: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias(f"{prefix}rows")]
        for c in sum_cols:
            aggs += [F.sum(c).alias(f"{prefix}{c}"), F.count(c).alias(f"{prefix}{c}_n")]
        return df.groupBy(*group_cols).agg(*aggs)

    totals = stats(rows, "all_")
    kept_totals = stats(kept, "kept_")
    tail_cols = []
    for c in sum_cols:
        remaining = F.col(f"all_{c}_n") - F.coalesce(F.col(f"kept_{c}_n"), F.lit(0))
        value = F.col(f"all_{c}") - F.coalesce(F.col(f"kept_{c}"), F.lit(0))
        tail_cols.append(F.when(remaining > 0, value).alias(c))
    tail = (totals.join(kept_totals, group_cols, "left")
            .where(F.col("all_rows") > F.coalesce(F.col("kept_rows"), F.lit(0)))
            .select(*group_cols, F.lit(tail_label).alias(item_col), *tail_cols))
    return (kept.select(*group_cols, item_col, *sum_cols).unionByName(tail)
            .groupBy(*group_cols, item_col)
            .agg(*[F.sum(c).alias(c) for c in sum_cols]))
