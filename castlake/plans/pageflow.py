"""Page-flow reports: where a page's traffic comes from and where it goes.

All focus pages are handled in one plan: ``focus`` and ``direction`` are
columns, not loop variables. The focus list is a handful of literals, so
filters on it reach the Parquet scan as ``In`` predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.functions import codes
from castlake.functions.columns import page_class, split_page
from castlake.operators.ranking import top_n_with_tail

FLOW_COLUMNS = ["focus", "direction", "date", "bid", "ref", "url", "uv", "pv", "url_1",
                "vid_title", "url_2"]
FLOW_SCHEMA = ("focus string, direction string, date date, bid string, ref string, url string, "
               "uv long, pv long, url_1 string, vid_title string, url_2 string")
_STATS = "date date, bid string, url string, pv long, uv long, entrypagecount long, exitpagecount long, focus string"
# Columns of the stored report tables. Declared, so that a table without rows can be read.
REPORT_SCHEMAS = {
    "focus_page_stats": _STATS.replace("url string, ", ""),
    "inbound_flow": FLOW_SCHEMA,
    "outbound_flow": FLOW_SCHEMA,
    "flow_totals": "start_date date, end_date date, inbound_pv long, outbound_pv long, focus string",
    "exit_rate": "date date, pv long, exitpagecount long, exitpage_rate double, focus string",
    "flow_by_page_type": "direction string, url_1 string, pv long, focus string",
    "flow_by_page_class": "direction string, url_2 string, pv long, focus string",
    "neighbour_page_stats": _STATS,
    "neighbour_video_plays": "date date, bid string, vid long, vid_title string, pid long, pid_title string, "
                             "cid long, cid_title string, vv long, focus string",
}
INBOUND = "in"
OUTBOUND = "out"


def _in_range(df: DataFrame, start, end, bids) -> DataFrame:
    out = df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return out.where(F.col("bid").isin(list(bids))) if bids is not None else out


def classify(df: DataFrame, page_col: str) -> DataFrame:
    """Add page type ``url_1``, title ``vid_title`` and class ``url_2`` of a page column."""
    page_type, title = split_page(page_col)
    return (df.withColumn("url_1", page_type).withColumn("vid_title", title)
            .withColumn("url_2", page_class(F.col("url_1"))))


def page_types(edges: DataFrame) -> DataFrame:
    """Every page name of the graph (plus the tail label) split and classified."""
    spark = edges.sparkSession
    pages = (edges.select(F.col("ref").alias("page"))
             .unionByName(edges.select(F.col("url").alias("page")))
             .where(F.col("page").isNotNull())
             .unionByName(spark.createDataFrame([(codes.TAIL_PAGE,)], "page string"))
             .distinct())
    return classify(pages, "page").select("page", "url_1", "vid_title", "url_2")


def focus_page_stats(stats: DataFrame, focus_pages: list[str], start, end, bids) -> DataFrame:
    """Daily statistics rows of each focus page; repeated rows stay repeated."""
    rows = _in_range(stats, start, end, bids).where(F.col("url").isin(focus_pages))
    return rows.select(F.col("url").alias("focus"), "date", "bid", "pv", "entrypagecount",
                       "exitpagecount", "uv")


def _flow(edges: DataFrame, focus_pages: list[str], start, end, bids, n: int,
          direction: str) -> DataFrame:
    focus_col, item_col = ("url", "ref") if direction == INBOUND else ("ref", "url")
    rows = (_in_range(edges, start, end, bids).where(F.col(focus_col).isin(focus_pages))
            .select(F.col(focus_col).alias("focus"), "date", "bid", "ref", "url", "pv", "uv"))
    ranked = top_n_with_tail(rows, ["focus", "date", "bid"], item_col, n, codes.TAIL_PAGE)
    flow = (ranked.withColumn(focus_col, F.col("focus"))
            .withColumn("direction", F.lit(direction)))
    return classify(flow, item_col).select(*FLOW_COLUMNS)


def inbound_flow(edges: DataFrame, focus_pages: list[str], start, end, bids,
                 n: int = 100) -> DataFrame:
    """Previous pages of each focus page: top ``n`` per day and platform, the rest bucketed."""
    return _flow(edges, focus_pages, start, end, bids, n, INBOUND)


def outbound_flow(edges: DataFrame, focus_pages: list[str], start, end, bids,
                  n: int = 100) -> DataFrame:
    """Next pages of each focus page: top ``n`` per day and platform, the rest bucketed."""
    return _flow(edges, focus_pages, start, end, bids, n, OUTBOUND)


def page_flow(edges: DataFrame, focus_pages: list[str], start, end, bids,
              n: int = 100) -> DataFrame:
    """Both directions stacked."""
    return (inbound_flow(edges, focus_pages, start, end, bids, n)
            .unionByName(outbound_flow(edges, focus_pages, start, end, bids, n)))


def order_flow(flow: DataFrame) -> DataFrame:
    """Order flow rows for reading: by day, platform, then views, most first.

    A sort inside each output task (the report is written one folder per
    focus page), not a global sort: no extra shuffle for presentation.
    """
    return flow.sortWithinPartitions("focus", "direction", "date", "bid",
                                     F.col("pv").desc_nulls_last())


def _focus_frame(spark: SparkSession, focus_pages: list[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in focus_pages], "focus string")


def flow_totals(flow: DataFrame, focus_pages: list[str], start, end) -> DataFrame:
    """Per focus page: total inbound and outbound views over the range (0 when none)."""
    sums = (flow.groupBy("focus")
            .agg(F.sum(F.when(F.col("direction") == INBOUND, F.col("pv"))).alias("inbound_pv"),
                 F.sum(F.when(F.col("direction") == OUTBOUND, F.col("pv"))).alias("outbound_pv")))
    return (_focus_frame(flow.sparkSession, focus_pages).join(sums, "focus", "left")
            .select("focus", F.lit(start).cast("date").alias("start_date"),
                    F.lit(end).cast("date").alias("end_date"),
                    F.coalesce("inbound_pv", F.lit(0)).cast("long").alias("inbound_pv"),
                    F.coalesce("outbound_pv", F.lit(0)).cast("long").alias("outbound_pv")))


def exit_rate(focus_stats: DataFrame) -> DataFrame:
    """Per focus page and day: views, exits and exits per view (4 decimals)."""
    sums = (focus_stats.groupBy("focus", "date")
            .agg(F.sum("pv").alias("pv"), F.sum("exitpagecount").alias("exitpagecount")))
    rate = F.when(F.col("pv") != 0,
                  F.round(F.col("exitpagecount").cast("double") / F.col("pv"), 4))
    return sums.withColumn("exitpage_rate", rate)


def flow_by_page_type(flow: DataFrame) -> DataFrame:
    return flow.groupBy("focus", "direction", "url_1").agg(F.sum("pv").alias("pv"))


def flow_by_page_class(flow: DataFrame) -> DataFrame:
    return flow.groupBy("focus", "direction", "url_2").agg(F.sum("pv").alias("pv"))


def neighbours(flow: DataFrame) -> DataFrame:
    """Distinct neighbour pages of each focus page, as named in its flow rows.

    Pages folded into the tail bucket lost their names there, so they are
    not neighbours.
    """
    page = F.when(F.col("direction") == INBOUND, F.col("ref")).otherwise(F.col("url"))
    return flow.select("focus", page.alias("page")).distinct()


def neighbour_page_stats(flow: DataFrame, stats: DataFrame, start, end, bids) -> DataFrame:
    """Statistics rows of every neighbour page of each focus page."""
    near = neighbours(flow)
    rows = _in_range(stats, start, end, bids)
    return (rows.join(near, rows["url"] == near["page"], "inner")
            .select("focus", "date", "bid", "url", "pv", "uv", "entrypagecount",
                    "exitpagecount"))


def all_pages_flow(edges: DataFrame, n: int = 100) -> DataFrame:
    """Top-``n`` previous and next pages, the rest bucketed, for every page, day and platform."""
    def seen_from(page: str, direction: str, neighbour: str):
        return F.struct(F.col(page).alias("page"), F.lit(direction).alias("direction"),
                        F.col(neighbour).alias("neighbour"))

    # Each edge counts for both of its pages; one scan emits the two rows.
    ends = F.array(seen_from("url", INBOUND, "ref"), seen_from("ref", OUTBOUND, "url"))
    rows = edges.select("date", "bid", "pv", "uv", F.inline(ends)).where(F.col("page").isNotNull())
    ranked = top_n_with_tail(rows, ["page", "direction", "date", "bid"], "neighbour", n,
                             codes.TAIL_PAGE)
    return ranked.select("page", "direction", "date", "bid", "neighbour", "pv", "uv")


def page_reach(edges: DataFrame, focus_pages: list[str], max_hops: int = 3) -> DataFrame:
    """Pages reachable from each focus page within ``max_hops`` clicks, with the fewest clicks.

    Hop ``k`` is the distinct ``(focus, page)`` pairs one click beyond hop
    ``k - 1``: a chain of ``max_hops`` joins against the distinct link list,
    each bounded by focus pages x pages. The fewest clicks is the smallest
    hop a pair appears in. No hop is recomputed by a later one.
    """
    links = (edges.where(F.col("ref").isNotNull() & F.col("url").isNotNull()
                         & (F.col("ref") != "") & (F.col("pv") > 0))
             .select(F.col("ref").alias("src"), F.col("url").alias("dst")).distinct())
    frontier = (_focus_frame(edges.sparkSession, focus_pages)
                .select("focus", F.col("focus").alias("page")))
    hops = []
    for hop in range(1, max_hops + 1):
        frontier = (frontier.join(links, frontier["page"] == links["src"], "inner")
                    .select("focus", F.col("dst").alias("page")).distinct())
        hops.append(frontier.withColumn("hops", F.lit(hop)))
    reached = hops[0]
    for more in hops[1:]:
        reached = reached.unionByName(more)
    return (reached.where(F.col("page") != F.col("focus"))
            .groupBy("focus", "page").agg(F.min("hops").cast("int").alias("hops")))


VIDEO_PAGE_TYPES = [codes.ON_DEMAND_PAGE, codes.OFFLINE_PLAY_PAGE]


def video_catalog(videos: DataFrame, collections: DataFrame, classes: DataFrame) -> DataFrame:
    """Each video with its collection and that collection's class, ids and titles.

    ``videos (id, title, pid, rootid)`` joins ``collections (id, title)`` on
    ``pid`` and ``classes (id, classcn)`` on ``rootid``; videos without
    either are left out.
    """
    v = videos.select(F.col("id").alias("vid"), F.col("title").alias("vid_title"), "pid",
                      F.col("rootid").alias("cid"))
    c = collections.select(F.col("id").alias("pid"), F.col("title").alias("pid_title"))
    k = classes.select(F.col("id").alias("cid"), F.col("classcn").alias("cid_title"))
    return (v.join(c, "pid", "inner").join(k, "cid", "inner")
            .select("vid", "vid_title", "pid", "pid_title", "cid", "cid_title"))


def video_neighbour_titles(flow: DataFrame, page_types: list[str] = VIDEO_PAGE_TYPES) -> DataFrame:
    """Distinct ``(focus, vid_title)`` of on-demand and offline-play neighbour pages."""
    return (flow.where(F.col("url_1").isin(page_types) & (F.col("vid_title") != ""))
            .select("focus", "vid_title").distinct())


def title_to_video(titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve titles to the smallest catalog video id with exactly that title.

    Titles without a catalog video are dropped. The catalog side is reduced
    to one row per title before the join, so a title shared by many videos
    costs one row.
    """
    first_vid = catalog.groupBy("vid_title").agg(F.min("vid").alias("vid"))
    return titles.join(first_vid, "vid_title", "inner")


def neighbour_video_plays(flow: DataFrame, catalog: DataFrame, video_plays: DataFrame,
                          start, end, platforms: list[str] | None = None) -> DataFrame:
    """Daily plays of the catalog videos named by each focus page's video neighbours.

    ``video_plays (date, bid, vid, vv)`` uses platform names; rows in
    ``start..end`` (and ``platforms`` when given) of the resolved videos
    are returned with video, collection and class titles.
    """
    resolved = title_to_video(video_neighbour_titles(flow), catalog).select("focus", "vid")
    plays = _in_range(video_plays, start, end, platforms)
    titled = plays.join(resolved, "vid", "inner")
    return (titled.join(catalog, "vid", "inner")
            .select("focus", "date", "bid", "vid", "vid_title", "pid", "pid_title", "cid",
                    "cid_title", "vv"))


def write_page_flow_report(edges: DataFrame, stats: DataFrame, root: str,
                           focus_pages: list[str], start, end, bids, n: int = 100,
                           fmt: str = "parquet") -> dict[str, str]:
    """Write every page-flow table for all focus pages under ``root/<start>_<end>/``.

    The flow is computed once and persisted, since five of the tables are
    built from it; each table is partitioned by focus page.
    """
    from castlake.sinks.files import write_reports

    flow = page_flow(edges, focus_pages, start, end, bids, n).persist()
    focus_stats = focus_page_stats(stats, focus_pages, start, end, bids).persist()
    tables = {
        "focus_page_stats": focus_stats,
        "inbound_flow": order_flow(flow.where(F.col("direction") == INBOUND)),
        "outbound_flow": order_flow(flow.where(F.col("direction") == OUTBOUND)),
        "flow_totals": flow_totals(flow, focus_pages, start, end),
        "exit_rate": exit_rate(focus_stats),
        "flow_by_page_type": flow_by_page_type(flow),
        "flow_by_page_class": flow_by_page_class(flow),
        "neighbour_page_stats": neighbour_page_stats(flow, stats, start, end, bids),
    }
    paths = write_reports(tables, root, report_label(start, end), focus_pages, fmt=fmt)
    flow.unpersist()
    focus_stats.unpersist()
    return paths


def report_label(start, end) -> str:
    """Folder name of a report on the days ``start..end``."""
    return f"{dt.date.fromisoformat(str(start)):%Y%m%d}_{dt.date.fromisoformat(str(end)):%Y%m%d}"


def read_page_flow(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Both flows of a report that ``write_page_flow_report`` stored as Parquet."""
    inbound, outbound = (spark.read.schema(FLOW_SCHEMA).parquet(paths[name]).select(*FLOW_COLUMNS)
                         for name in ("inbound_flow", "outbound_flow"))
    return inbound.unionByName(outbound)
