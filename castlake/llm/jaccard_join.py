"""Exact similarity join of documents on their word shingles, and the groups it forms.

Prefix filtering: with every set in one order, rarest shingle first, two similar sets share
a shingle among their first few. Only these prefixes are joined. The pairs that come out
must pass three more filters before their sets are compared: on length, on the position of
the shared shingle, and on the rest of the sets: classes of shingles in which one set has an
odd number and the other an even one bound their difference from below. 512 classes sort out
most pairs; what is left is compared by as many classes as a set has shingles, so that long
texts are told apart too before their sets travel.

What is wanted are the groups that links form, so not every pair of a large group matters.
Equal sets are one node from the start. For every shared shingle, all nodes are first
compared with one hub. Then only pairs are joined that these links have left in different
groups. No link between groups is lost, and each pair is compared once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.llm.batches import document_batches, giving_back
from castlake.operators.components import connected_components
from castlake.llm.text_bytes import BASE, mix, shingle_hashes, text_blocks
from castlake.session import new_run_folder

# Slots of the shared table of shingle frequencies, and into how many rows it is cut.
FREQUENCY_BITS = 18
FREQUENCY_SLICES = 64
SKETCH_WORDS = 8
BLOCK_BYTES = 1 << 18
# A list of keys is broadcast if it has no more rows than this (16 MB).
MOST_BROADCAST_KEYS = 1_000_000

SETS_SCHEMA = ("doc_id long, text_key long, node long, size int, sketch array<long>, "
               "prefix array<long>, classes binary")


def _frequencies(docs: DataFrame, words: int) -> bytes:
    """How many documents hold shingles of each slot, over all documents, as int64.

    The table has the same size for any corpus. It only orders the shingles: frequent ones
    stand out from what other shingles add to their slot.
    """
    width = (1 << FREQUENCY_BITS) // FREQUENCY_SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column("text"), BLOCK_BYTES):
                values = shingle_hashes(data, bounds, words)[0]
                slots = (values >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
                total += np.bincount(slots, minlength=len(total))
        if total.any():
            yield from rows(dict(enumerate(total.reshape(FREQUENCY_SLICES, width))))

    def rows(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(slices), pa.int32()), pa.array([x.astype("<i8").tobytes() for x in slices.values()],
                                                          pa.binary())], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                slices[i] = slices.get(i, 0) + np.frombuffer(counts, dtype="<i8")
        if slices:
            yield from rows(slices)

    schema = "slice int, counts binary"
    summed = docs.select("text").mapInArrow(giving_back(count), schema).repartition("slice").mapInArrow(add, schema)
    total = np.zeros((FREQUENCY_SLICES, width), dtype=np.int64)
    for row in summed.collect():
        total[row.slice] = np.frombuffer(row.counts, dtype="<i8")
    return total.tobytes()


def _sets(docs: DataFrame, words: int, percent: int, frequencies: bytes) -> DataFrame:
    """One row for each document: its set's node, size, parity sketch and prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.frombuffer(shared.value, dtype=np.int64)
        rank = np.empty(len(frequency), dtype=np.int64)      # rarest slot first
        rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text"), BLOCK_BYTES):
                values, starts = shingle_hashes(data, bounds, words)
                sizes = np.diff(starts)
                texts = len(sizes)
                owner = np.repeat(np.arange(texts), sizes)
                order = np.argsort((owner << FREQUENCY_BITS)
                                   | rank[(values >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)],
                                   kind="stable")            # equal ranks stay sorted by value
                length = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                inside = np.arange(len(values)) - starts[owner] < length[owner]
                prefix = values[order][inside]
                bits = 64 * SKETCH_WORDS
                parity = np.bincount(owner * bits + (values % np.uint64(bits)).astype(np.int64),
                                     minlength=texts * bits).astype(np.int64) & 1
                sketch = np.packbits(parity.astype(np.uint8)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, texts) for c in ("doc_id", "text_key")),
                     pa.array(_nodes(values, starts).view(np.int64)), pa.array(sizes.astype(np.int32)),
                     _lists(np.full(texts, SKETCH_WORDS), sketch), _lists(length, prefix.view(np.int64)),
                     pa.array(_classes(values, owner, sizes), pa.binary())],
                    names=["doc_id", "text_key", "node", "size", "sketch", "prefix", "classes"])

    return docs.mapInArrow(giving_back(describe), SETS_SCHEMA)


def _lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    bounds = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))


def _classes(values: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Parity bits of each set, one for each of its classes: a power of two, at least its size."""
    width = 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(width)])
    at = bounds[owner] + (values & (width - 1).astype(np.uint64)[owner]).astype(np.int64)
    bits = np.packbits((np.bincount(at, minlength=bounds[-1]) & 1).astype(np.uint8)).tobytes()
    return [bits[a:b] for a, b in zip(bounds[:-1] // 8, bounds[1:] // 8, strict=True)]


def _least_difference(x: bytes, y: bytes) -> int:
    """How many shingles at least are in one of two sets only, by their parity bits."""
    width = min(len(x), len(y))        # the finer classes add up to the coarser ones
    x, y = (np.bitwise_xor.reduce(np.frombuffer(v, dtype=np.uint64).reshape(-1, width // 8)) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def _nodes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values * BASE), out=sums[1:])
    return mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64))


def _may_link(percent: int, left: str, right: str) -> Column:
    """Whether sizes and sketches leave room for a similarity of ``percent``."""
    differing = sum(F.bit_count(F.col(f"{left}.sketch")[i].bitwiseXOR(F.col(f"{right}.sketch")[i]))
                    for i in range(SKETCH_WORDS))
    a, b = F.col(f"{left}.size"), F.col(f"{right}.size")
    return ((100 * F.least(a, b) >= percent * F.greatest(a, b))
            & (differing * (100 + percent) <= (a + b) * (100 - percent)))


def _known_keys(keys: DataFrame) -> DataFrame:
    """``keys`` to join a larger table with: broadcast if their number allows."""
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST_KEYS else keys


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int,
            folder: str) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough."""
    spark = pairs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.schema(df.schema).parquet(os.path.join(folder, name))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, x, y = (batch.column(c).to_pylist() for c in ("sizes", "x", "y"))
            keep = [_least_difference(v, w) * (100 + percent) <= n * (100 - percent)
                    for n, v, w in zip(sizes, x, y, strict=True)]
            yield batch.select(["a", "b", "a_key", "b_key"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "candidates")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    sketches = stored(sets.join(_known_keys(wanted), "node").groupBy("node").agg(
        F.min("text_key").alias("key"), F.first("size").alias("size"), F.first("classes").alias("classes")),
        "sketches")
    left, right = (sketches.select(*[F.col(c).alias(f"{side}_{c}") for c in sketches.columns]) for side in "ab")
    pairs = stored(
        pairs.join(left, F.col("a") == F.col("a_node")).join(right, F.col("b") == F.col("b_node"))
        .select("a", "b", "a_key", "b_key", (F.col("a_size") + F.col("b_size")).alias("sizes"),
                F.col("a_classes").alias("x"), F.col("b_classes").alias("y"))
        .mapInArrow(giving_back(sift), "a long, b long, a_key long, b_key long"), "pairs")
    keys = stored(pairs.select(F.explode(F.array("a_key", "b_key")).alias("text_key")).distinct(), "keys")
    pairs = pairs.select("a", "b")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column("text"), BLOCK_BYTES):
                values, starts = shingle_hashes(data, bounds, words)
                content = values.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_nodes(values, starts).view(np.int64)),
                     pa.array([content[8 * a:8 * b] for a, b in zip(starts[:-1], starts[1:], strict=True)],
                              pa.binary())], names=["node", "shingles"])

    texts = docs.join(_known_keys(keys), "text_key", "left_semi").select("text")
    # Both joins below reuse the exchange of this one.
    shingles = texts.mapInArrow(giving_back(shingle), "node long, shingles binary").dropDuplicates(["node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(shingles.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    return stored(joined.select("a", "b", "x", "y").mapInArrow(giving_back(compare), "a long, b long"), "links")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """For every document its number of distinct shingles and its group of similar ones.

    Returns doc_id, text_key (hash of the text), n_shingles and component_id: the smallest
    doc_id that can be reached over links between documents whose shingle sets have a
    Jaccard similarity of at least ``percent`` / 100. Lower and upper case A-Z are the same.

    A text with fewer words than a shingle has its whole word sequence as its one shingle.
    Null texts and those without words have no shingles and are linked with nothing. Null
    ids don't name a group unless all its ids are null. Repeated rows give repeated rows.
    """
    document_batches(docs.sparkSession)
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "similar-groups")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.xxhash64(text), F.lit(0)).alias("text_key"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.schema(df.schema).parquet(os.path.join(folder, name))

    sets = stored(_sets(docs, words, percent, _frequencies(docs, words)), "sets")
    # ``first`` orders the nodes; the first one that has a shingle is its hub.
    nodes = sets.where("size > 0").groupBy("node").agg(
        F.coalesce(F.min("doc_id"), "node").alias("first"), F.first("prefix").alias("prefix"))
    entries = nodes.select("node", "first", F.posexplode("prefix").alias("at", "shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("n"), F.min("first").alias("hub")) \
        .where("n > 1").select("shingle", "hub")
    near = stored(entries.select("shingle", "node", "at").join(shared, "shingle"), "near")

    features = sets.join(near.select("node").distinct(), "node").groupBy("node").agg(
        F.coalesce(F.min("doc_id"), "node").alias("first"), F.first("size").alias("size"),
        F.first("sketch").alias("sketch"))
    features = stored(features, "features")
    pairs = near.select("node", "hub").distinct().join(features.alias("l"), "node") \
        .join(features.alias("r"), F.col("hub") == F.col("r.first")) \
        .where((F.col("l.node") != F.col("r.node")) & _may_link(percent, "l", "r")) \
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    links = _linked(pairs, docs, sets, words, percent, os.path.join(folder, "hubs"))

    # Shingles whose nodes the hubs have not brought into one group.
    groups = connected_components(links)
    near = near.join(groups, "node", "left").select(
        "shingle", "node", "at", F.coalesce("component", "node").alias("component"))
    apart = near.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("shingle")
    near = stored(near.join(apart, "shingle").join(features.drop("first"), "node"), "apart")
    a, b = near.alias("l"), near.alias("r")
    room = F.least(F.col("l.size") - F.col("l.at"), F.col("r.size") - F.col("r.at"))
    pairs = a.join(b, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.node") < F.col("r.node"))
                   & (F.col("l.component") != F.col("r.component"))
                   & (room * (100 + percent) >= percent * (F.col("l.size") + F.col("r.size")))
                   & _may_link(percent, "l", "r")) \
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()
    links = links.union(_linked(pairs, docs, sets, words, percent, os.path.join(folder, "others")))

    groups = stored(connected_components(links), "groups")
    members = sets.select("doc_id", "text_key", "node", "size").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    names = members.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("name"))
    return members.join(names, "component", "left").select(
        "doc_id", "text_key", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("name")).otherwise(F.col("doc_id")).alias("component_id"))
