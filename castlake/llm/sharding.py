"""Spread documents over equally large shards while keeping linked ones together.

Balanced label propagation: every document starts in a shard by hash. In each round a
document looks up, for every key it shares with others, the shard that holds most of them,
and moves there as far as the shard's quota allows. A group with more
documents than a shard takes no part and comes after the last shard. Afterwards all documents
are numbered in the order of shard and key, and the numbers are cut into equal ranges. This
makes the sizes exact, and a group is parted only where a range ends inside it. DataFrame code
throughout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.session import new_run_folder

# Rows numbered by one task at a time are at most about this many, and fewer in small tables.
MOST_CELL_ROWS = 50_000
CELLS = 4096


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """The rows written to the shared folder and read back, which cuts their lineage."""
    df.write.parquet(os.path.join(folder, name))
    return df.sparkSession.read.schema(df.schema).parquet(os.path.join(folder, name))


def move_quotas(flows: list[tuple[int, int, int]], sizes: dict[int, int],
                capacity: float) -> dict[int, float]:
    """Share of the willing documents each shard may take in.

    ``flows`` has (from, to, documents). A shard takes in what fits its capacity once those
    that leave it have gone; as others may refuse these, the shares are settled in turns.
    """
    shares = {to: 1.0 for _, to, _ in flows}
    for _ in range(20):
        leaving: dict[int, float] = {}
        arriving: dict[int, int] = {}
        for source, target, count in flows:
            leaving[source] = leaving.get(source, 0.0) + count * shares[target]
            arriving[target] = arriving.get(target, 0) + count
        shares = {to: min(1.0, max(0.0, capacity - sizes.get(to, 0) + leaving.get(to, 0.0)) / n)
                  for to, n in arriving.items()}
    return shares


def propagate_labels(nodes: DataFrame, links: DataFrame, shards: int, rounds: int,
                     slack: float, folder: str) -> DataFrame:
    """(node, shard, anchor, anchor_size) after the last round.

    ``links`` has (node, key); nodes with a key in common are linked. ``anchor`` is the key
    a node follows, null for nodes that share no key. A key with more nodes than a shard has
    a number of its own after the last shard, for the nodes that have no smaller one.
    """
    groups = links.groupBy("key").agg(F.count("*").alias("key_size")).where("key_size > 1")
    links = _stored(links.join(groups, "key"), folder, "links")
    rows = nodes.count()
    whole = F.col("key_size") > rows / shards
    large = [r.key for r in links.where(whole).select("key").distinct().orderBy("key").collect()]
    least = links.groupBy("node").agg(F.min("key_size").alias("key_size"))
    settled = least.where(whole).count() if large else 0
    # The other nodes fill so many shards.
    shards = max(1, -(-(rows - settled) * shards // max(rows, 1)))
    start = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
    small = links.where(~whole)
    # Only linked nodes ever move, so the rounds carry no others.
    moving = _stored(small.select("node", "key", "key_size", start.alias("shard")), folder, "round-0")
    resting = {r.shard: r["count"] for r in
               nodes.select(start.alias("shard")).groupBy("shard").count().collect()}
    capacity = (rows - settled) / shards * (1 + slack)
    linked = {r.shard: r["count"] for r in links.select("node", start.alias("shard")).distinct()
              .groupBy("shard").count().collect()}
    resting = {s: n - linked.get(s, 0) for s, n in resting.items()}
    for turn in range(1, rounds + 1):
        votes = moving.groupBy("key", "shard").agg(F.count("*").alias("votes"))
        tie = F.xxhash64("key", "shard")
        leading = votes.groupBy("key").agg(
            F.max(F.struct("votes", tie.alias("tie"), "shard")).alias("lead"))
        pull = moving.join(leading, "key").groupBy("node").agg(
            F.max(F.struct("lead.votes", "lead.tie", "lead.shard")).alias("lead"),
            F.first("shard").alias("shard"))
        pull = _stored(pull.select("node", "shard", F.col("lead.shard").alias("target")),
                       folder, f"pull-{turn}")
        counts = pull.groupBy("shard", "target").count().collect()
        sizes = dict(resting)
        for r in counts:
            sizes[r.shard] = sizes.get(r.shard, 0) + r["count"]
        flows = [(r.shard, r.target, r["count"]) for r in counts if r.shard != r.target]
        if not flows:
            break
        quotas = move_quotas(flows, sizes, capacity)
        share = F.create_map(*[F.lit(x) for to, q in quotas.items() for x in (to, float(q))])
        draw = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        moved = pull.select("node", F.when((F.col("shard") != F.col("target"))
                                           & (draw < F.element_at(share, F.col("target"))),
                                           F.col("target")).otherwise(F.col("shard")).alias("shard"))
        moving = _stored(small.join(moved, "node"), folder, f"round-{turn}") \
            .select("node", "key", "key_size", "shard")
    if large:
        after = F.create_map(*[F.lit(x) for i, key in enumerate(large) for x in (key, shards + i)])
        moving = moving.unionByName(links.where(whole).select(
            "node", "key", "key_size", F.element_at(after, F.col("key")).alias("shard")))
    anchors = moving.groupBy("node").agg(F.min(F.struct("key_size", "key", "shard")).alias("a"))
    return nodes.join(anchors, "node", "left").select(
        "node", F.coalesce("a.shard", start).alias("shard"), F.col("a.key").alias("anchor"),
        F.coalesce("a.key_size", F.lit(1)).alias("anchor_size"))


def assign_shards(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = 4,
                  slack: float = 0.25) -> DataFrame:
    """(node, shard, slot) for every row of ``nodes``, whose column ``node`` is unique.

    Shard sizes differ by one row at most, and slots count from 0 without gaps. ``links``
    has the columns node and key. A group larger than a shard fills whole shards. An empty
    table gives no rows; with fewer rows than shards some shards stay empty.
    """
    folder = new_run_folder(nodes.sparkSession, "sharding")
    nodes = nodes.select("node")
    labels = propagate_labels(nodes, links.select("node", "key"), shards, rounds, slack, folder)
    rows = nodes.count()
    cell_rows = min(MOST_CELL_ROWS, max(16, rows // CELLS))
    spread = max(1, rows // shards // cell_rows)
    # Small groups share a cell with others; a group larger than a cell has several. Rows
    # without links come first and last in a shard, so that ranges end among them.
    parts = F.ceil(F.col("anchor_size") / cell_rows)
    half = 2 * F.pmod(F.xxhash64("node", F.lit("half")), F.lit(2))
    cells = labels.select(
        "node", "anchor", "shard",
        F.when(F.col("anchor").isNull(), half).otherwise(1).alias("band"),
        F.pmod(F.xxhash64(F.coalesce(F.xxhash64("anchor"), F.col("node"))), F.lit(spread)).alias("cell"),
        F.when(F.col("anchor_size") > cell_rows, 1 + F.pmod(F.xxhash64("node"), parts))
        .otherwise(0).alias("part"))
    cells = _stored(cells, folder, "cells")
    key = ["shard", "band", "cell", "part"]
    before = Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    counts = cells.groupBy(*key).agg(F.count("*").alias("rows"))
    counts = _stored(counts.select(*key, F.coalesce(F.sum("rows").over(before), F.lit(0))
                                   .alias("before")), folder, "counts")
    place = F.row_number().over(Window.partitionBy(*key).orderBy("anchor", "node")) - 1
    numbered = cells.withColumn("place", place).join(counts, key) \
        .select("node", (F.col("before") + F.col("place")).alias("number"))
    shard = F.expr(f"number * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", shard.cast("int")) \
        .select("node", "shard", (F.col("number") - first).alias("slot"))
