"""The trie of conversation prefixes: which conversations begin alike, and for how long.

Every prefix of a conversation is a digest that chains its turns. Most prefixes belong to
one conversation only, and a count-min sketch of all digests proves it for nearly all of
them: it never counts too little, so an estimate of one is exact. Such prefixes, and all
that follow them, are described where they stand. Only the others are grouped exactly.

Sums over a node's subtree need no walk through its levels. Each node is carried by its
smallest conversation, whose own prefixes are the node's ancestors. So the sums first run
up every conversation, and then the conversations of each node are added.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.session import new_run_folder

ROOT = bytes(16)
# Counters of the sketch: four for each prefix, in either of its two rows, between these bounds.
# Beyond the upper one fewer prefixes are proved single, and more are grouped exactly.
LEAST_SLOTS, MOST_SLOTS = 1 << 16, 1 << 25
SLICE = 1 << 16

SHARED, HEAD, TAIL = range(3)
PREFIXES = "conv_id long, depth long, node binary, parent binary, bytes long, last boolean"


def _chained(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation, from the empty one on."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, node = None, 0, ROOT
        held: list[tuple] = []                   # the last prefix, until it is known to be last
        for batch in batches:
            rows = held
            for c, digest, size in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if digest is None:
                    conv, depth, node, parent, size = c, 0, ROOT, None, 0
                else:
                    parent, depth = node, depth + 1
                    node = blake2b(parent + digest, digest_size=16).digest()
                rows.append((conv, depth, node, parent, size))
            held = rows[-1:]
            yield _prefix_batch(rows[:-1], [a[0] != b[0] for a, b in zip(rows, rows[1:])])
        yield _prefix_batch(held, [True] * len(held))

    ordered = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("digest").isNotNull(), F.col("turn").asc_nulls_first(), "digest")
    return ordered.select("conv_id", "digest", "bytes").mapInArrow(chain, PREFIXES)


def _prefix_batch(rows: list[tuple], last: list[bool]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), pa.array(last, pa.bool_())],
        names=["conv_id", "depth", "node", "parent", "bytes", "last"])


def _slots(nodes: pa.Array, slots: int) -> np.ndarray:
    """The counter of each digest in both rows of the sketch, which lie end to end."""
    data = nodes.fill_null(ROOT).cast(pa.binary(16))
    halves = np.frombuffer(data.buffers()[1], dtype=np.uint64).reshape(-1, 2)[data.offset:][:len(data)]
    return (halves % np.uint64(slots)).astype(np.int64) + np.array([0, slots])


def repeated_slots(prefixes: DataFrame, slots: int) -> np.ndarray:
    """Which counters of the sketch stand at two or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * slots, dtype=np.uint8)
        for batch in batches:
            place, n = np.unique(_slots(batch.column("node"), slots), return_counts=True)
            total[place] = np.minimum(total[place] + np.minimum(n, 2), 2)
        slices = total.reshape(-1, SLICE)
        used = np.flatnonzero(slices.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([slices[i].tobytes() for i in used], pa.binary())],
                                         names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                counts = np.frombuffer(counts.as_buffer(), dtype=np.uint8)
                slices[i] = np.minimum(slices[i] + counts, 2) if i in slices else counts
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(slices), pa.int64()),
             pa.array([np.packbits(s > 1).tobytes() for s in slices.values()], pa.binary())], names=["slice", "counts"])

    schema = "slice long, counts binary"
    merged = prefixes.select("node").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema)
    repeated = np.zeros((2 * slots // SLICE, SLICE // 8), dtype=np.uint8)
    for row in merged.toLocalIterator():
        repeated[row["slice"]] = np.frombuffer(row.counts, dtype=np.uint8)
    return repeated.ravel()


def _screened(prefixes: DataFrame, slots: int) -> DataFrame:
    """Add ``kind``: TAIL if the prefix before is proved to belong to one conversation, HEAD
    if only the prefix itself is, SHARED otherwise."""
    repeated = prefixes.sparkSession.sparkContext.broadcast(repeated_slots(prefixes, slots))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def single(nodes: pa.Array) -> np.ndarray:
            place = _slots(nodes, slots)
            return ((repeated.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1).min(axis=1) == 0

        for batch in batches:
            parent = single(batch.column("parent")) & (batch.column("depth").to_numpy() > 0)
            kind = np.where(parent, TAIL, np.where(single(batch.column("node")), HEAD, SHARED))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kind.astype(np.int32))],
                                             names=[*batch.schema.names, "kind"])

    return prefixes.mapInArrow(screen, PREFIXES + ", kind int")


def _ends(members: DataFrame) -> DataFrame:
    """For each node a SHA-256 of its conversations' ids in ascending order, comma-joined.

    The ids of a node pass by in order, so a node of any size takes no memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for batch in batches:
            done = []
            for n, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if n != node:
                    done.append((node, state.hexdigest()))
                    node, state = n, sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            yield rows(done)
        yield rows([(node, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        done = [d for d in done if d[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                           pa.array([d[1] for d in done], pa.string())], names=["node", "ends"])

    return members.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id") \
        .mapInArrow(digest, "node binary, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, slots: int | None = None) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list more conv_ids, of
    conversations without turns. Turns are ordered by ``turn``, nulls first, and equal ones
    by their content. Null roles and texts count as empty. Rows without conv_id are left out,
    other columns are ignored, and repeated rows are turns of their own.

    Returns, for each node: conv_id, its smallest conversation; depth, the turns of the
    prefix; parent_conv_id, null for the root; n_convs, the conversations that begin with it;
    n_children; n_leaves, childless nodes in its subtree, which it belongs to; saved_bytes,
    the UTF-8 bytes of text that storing each node of the subtree once saves; ends_sha256, of
    the conversations that end there (see ``_ends``), or of nothing. No conversations give no
    rows, not even a root.
    """
    spark, folder = turns.sparkSession, new_run_folder(turns.sparkSession, "prefix-trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.schema(df.schema).parquet(os.path.join(folder, name))

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(content).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    starts = turns.select("conv_id")
    if conversations is not None:
        starts = starts.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    starts = starts.distinct().select("conv_id", *[F.lit(None).cast(t).alias(c) for c, t in turns.dtypes[1:]])
    prefixes = stored(_chained(turns.union(starts)), "prefixes")
    if slots is None:
        slots = min(max(LEAST_SLOTS, 1 << (4 * prefixes.count()).bit_length()), MOST_SLOTS)
    prefixes = stored(_screened(prefixes, slots), "screened")

    shared, single = prefixes.where(F.col("kind") == SHARED), prefixes.where(F.col("kind") != SHARED)
    nodes = stored(shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("bytes").alias("bytes"), F.count("*").alias("n_convs"), F.min("last").alias("leaf")), "nodes")

    none, zero = F.lit(None), F.lit(0).cast("long")
    carried = nodes.select("conv_id", "depth", none.cast("binary").alias("node"), F.col("leaf").cast("long").alias("leaves"),
                           ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")) \
        .union(single.where("last").select("conv_id", "depth", none.cast("binary"), F.lit(1).cast("long"), zero))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    sums = shared.select("conv_id", "depth", "node", zero.alias("leaves"), zero.alias("saved")).union(carried) \
        .select("node", F.sum("leaves").over(upwards).alias("leaves"), F.sum("saved").over(upwards).alias("saved")) \
        .where("node is not null").groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    heads = single.where(F.col("kind") == HEAD)
    children = nodes.select("parent").union(heads.select("parent")).where("parent is not null") \
        .groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    ends = _ends(shared.where("last"))

    nobody = F.sha2(F.lit("").cast("binary"), 256)
    grouped = nodes.join(sums, "node", "left").join(children, "node", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent", "n_convs", F.coalesce("children", zero).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"),
        F.coalesce("ends", nobody).alias("ends_sha256"))

    def alone(rows: DataFrame, parent: str) -> DataFrame:
        own = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
        return rows.select("conv_id", "depth", parent, F.lit(1).cast("long").alias("n_convs"),
                           (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                           zero.alias("saved_bytes"), F.when(F.col("last"), own).otherwise(nobody).alias("ends_sha256"))

    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A parent that isn't among the grouped nodes has this one conversation only.
    parent = F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))).alias("parent_conv_id")
    rest = ["n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    joined = stored(grouped.union(alone(heads, "parent")), "parents").join(named, "parent", "left")
    tails = single.where(F.col("kind") == TAIL).withColumn("parent_conv_id", F.col("conv_id"))
    return joined.select("conv_id", "depth", parent, *rest).union(alone(tails, "parent_conv_id"))
