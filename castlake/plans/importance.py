"""How much of the app's traffic leads to each page, directly or through other pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.session import new_run_folder


def page_importance(edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """The share of time that an endless reader spends on each page.

    At each step the reader follows a link of the page with probability ``follow``, in
    proportion to its views; otherwise, and on pages without links, all pages are equally
    likely next. Shares are passed along the links until they change by less than
    ``tolerance`` in sum. Each round is written to the shared folder, so a lost executor
    costs one round. A link is summed before its first use and never leaves its place.
    """
    spark, folder = edges.sparkSession, new_run_folder(edges.sparkSession, "page-importance")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.schema(df.schema).parquet(os.path.join(folder, name))

    views = stored(edges.where("ref is not null and url is not null and ref <> '' and pv > 0")
                   .groupBy("ref", "url").agg(F.sum("pv").alias("pv")), "views")
    totals = views.groupBy("ref").agg(F.sum("pv").alias("total"))
    links = stored(views.join(totals, "ref").select("ref", "url", (F.col("pv") / F.col("total")).alias("share")), "links")
    pages = stored(links.select(F.col("ref").alias("page")).union(links.select("url")).distinct(), "pages")
    n = pages.count()
    if not n:
        return pages.withColumn("importance", F.lit(None).cast("double"))

    # ``led`` is what links lead to a page; all else is spread evenly over the pages.
    state, spread, change, turn = pages.withColumn("led", F.lit(0.0)), 1 / n, 1.0, 0
    while change >= tolerance:
        turn += 1
        now = (F.col("led") + F.lit(spread)).alias("before")
        led = state.select(F.col("page").alias("ref"), now).join(links, "ref").groupBy(F.col("url").alias("page")) \
            .agg((F.sum(F.col("before") * F.col("share")) * follow).alias("led"))
        state = stored(state.select("page", now).join(led, "page", "left")
                       .select("page", "before", F.coalesce("led", F.lit(0.0)).alias("led")), f"round-{turn}")
        spread = (1 - state.agg(F.sum("led")).first()[0]) / n
        change = state.agg(F.sum(F.abs(F.col("led") + F.lit(spread) - F.col("before")))).first()[0]
    return state.select("page", (F.col("led") + F.lit(spread)).alias("importance"))
