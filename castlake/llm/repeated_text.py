"""Find and cut passages that occur more than once anywhere in a corpus, to the byte.

A passage of ``length`` bytes is repeated if the same bytes start at another place. To meet,
equal passages must reach one task, so each is dealt by its anchor: the 32-byte string in it
with the smallest hash. Neighbouring passages mostly share their anchor and travel together,
as one stretch of text. Stretches whose anchor occurs once are done. Those that agree in
full are repeated in full. The others are sorted by suffix arrays, one for each shard of
some megabytes, whose common prefixes tell which passages are repeated.

An anchor with very many different stretches, such as the border of a licence text, would
take too much memory. Its passages are counted by hash instead, spread over all tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.batches import document_batches, giving_back
from castlake.llm.suffix_array import permuted_common_prefixes, suffix_array
from castlake.llm.text_bytes import SubstringHashes, text_blocks
from castlake.session import new_run_folder

ANCHOR_BYTES = 32
BLOCK_BYTES = 1 << 18
# A shard is closed once it has so many bytes. An anchor with more bytes than the second
# number is counted by hash, so no shard is larger than both together.
SHARD_BYTES = 1 << 19
MOST_BYTES = 1 << 20

STRETCHES_SCHEMA = "text_key long, anchor long, content long, start int, passages int"


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, start, passages, anchor, content) of all stretches of the texts of a block.

    A stretch is a run of starts of passages with one anchor; content hashes all its bytes.
    """
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return empty, empty, empty, empty, empty
    hashes = SubstringHashes(data)
    anchor = hashes.windows(ANCHOR_BYTES)
    # Smallest upper half of a hash in each passage, the first of equals by its position.
    low = (anchor & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchor), dtype=np.uint64)
    width, places = 1, length - ANCHOR_BYTES + 1
    while 2 * width <= places:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < places:
        low = np.minimum(low[:width - places], low[places - width:])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(at)]
    inside = np.arange(len(at)) + length <= bounds[text + 1]
    breaks = np.ones(len(at) + 1, dtype=bool)
    breaks[1:-1] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    breaks = np.flatnonzero(breaks)
    start, passages = breaks[:-1], np.diff(breaks)
    keep = inside[start]
    start, passages = start[keep], passages[keep]
    content = hashes.of(start, start + passages - 1 + length)
    return (text[start], start - bounds[text[start]], passages, anchor[at[start]].view(np.int64),
            content.view(np.int64))


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Blocks of texts, and of each longer text pieces that share no start of a passage."""
    for first, data, bounds in text_blocks(column, BLOCK_BYTES):
        if len(data) <= BLOCK_BYTES:
            yield first, data, bounds, 0
        else:
            for at in range(0, len(data) - length + 1, BLOCK_BYTES):
                piece = data[at:at + BLOCK_BYTES + length - 1]
                yield first, piece, np.array([0, len(piece)]), at


def repeated_starts(texts: list[bytes], passages: list[int], copies: list[int],
                    length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, from, to): runs of starts in each stretch whose passages occur twice or
    more among all stretches, each counted as often as ``copies`` says."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    first = np.cumsum([0, *map(len, texts)])[:-1]
    count = np.array(passages)
    weight = np.zeros(len(data), dtype=np.int32)         # 0: no passage starts here
    own = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    starts = np.repeat(first, count) + own
    weight[starts] = np.repeat(np.minimum(copies, 2), count)
    order = suffix_array(data)
    group = np.flatnonzero(permuted_common_prefixes(data, order)[order] < length)
    total = np.add.reduceat(weight[order], group)
    repeated = np.zeros(len(data) + 1, dtype=bool)
    repeated[order] = np.repeat(total > 1, np.diff(group, append=len(data)))
    mark = repeated[starts]
    edge = np.ones(len(mark) + 1, dtype=bool)
    edge[1:-1] = (mark[1:] != mark[:-1]) | (own[1:] == 0)
    edge = np.flatnonzero(edge)
    begin, size = edge[:-1], np.diff(edge)
    keep = mark[begin] if len(begin) else np.zeros(0, dtype=bool)
    stretch = np.repeat(np.arange(len(count)), count)
    return stretch[begin[keep]], own[begin[keep]], own[begin[keep]] + size[keep]


def _stretch_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Bytes of the wanted stretches, cut out of their texts."""
    schema = "anchor long, content long, copies long, passages int, crowded boolean, bytes binary"
    by_text = wanted.groupBy("text_key").agg(F.collect_list(F.struct(
        "anchor", "content", "copies", "passages", "crowded", "start")).alias("stretches"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, rows in zip(*batch.columns, strict=True):
                text, rows = text.as_buffer(), rows.values
                start, count = rows.field("start").to_numpy(), rows.field("passages").to_numpy()
                content = [text[a:a + n - 1 + length].to_pybytes()
                           for a, n in zip(start.tolist(), count.tolist(), strict=True)]
                names = ["anchor", "content", "copies", "passages", "crowded"]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.field(n) for n in names), pa.array(content, pa.binary())],
                    names=[*names, "bytes"])

    texts = docs.select("text_key", "text").join(by_text, "text_key").dropDuplicates(["text_key"])
    return texts.select("text", "stretches").mapInArrow(giving_back(cut), schema)


def _sorted_shards(texts: DataFrame, length: int) -> DataFrame:
    """Repeated runs of starts (anchor, content, from, to) by suffix arrays."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0

        def found() -> pa.RecordBatch:
            anchor, content, copies, passages, texts = map(list, zip(*rows, strict=True))
            stretch, begin, end = repeated_starts(texts, passages, copies, length)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.array(anchor)[stretch]), pa.array(np.array(content)[stretch]),
                 pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))],
                names=["anchor", "content", "from", "to"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield found()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[-1])
        if rows:
            yield found()

    dealt = texts.select("anchor", "content", "copies", "passages", "bytes") \
        .repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(giving_back(search), "anchor long, content long, from int, to int")


def _counted_passages(texts: DataFrame, length: int) -> DataFrame:
    """The same runs, one start each, by counting hashes of single passages."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                value = SubstringHashes(np.frombuffer(row[-1], dtype=np.uint8)).windows(length)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([x] * len(value), pa.int64()) for x in row[:3]),
                     pa.array(np.arange(len(value), dtype=np.int32)), pa.array(value.view(np.int64))],
                    names=["anchor", "content", "copies", "from", "passage"])

    rows = texts.select("anchor", "content", "copies", "bytes").mapInArrow(
        giving_back(hashes), "anchor long, content long, copies long, from int, passage long")
    often = rows.groupBy("passage").agg(F.sum("copies").alias("n")).where("n > 1").select("passage")
    return rows.join(often, "passage").select("anchor", "content", "from",
                                              (F.col("from") + 1).alias("to"))


def repeated_spans(docs: DataFrame, length: int, folder: str,
                   most_bytes: int = MOST_BYTES) -> DataFrame:
    """(text_key, spans) of texts with repeated passages. ``docs`` has text_key and text."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(os.path.join(folder, name))
        return spark.read.schema(df.schema).parquet(os.path.join(folder, name))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds, at in _pieces(batch.column("text"), length):
                text, start, passages, anchor, content = stretches(data, bounds, length)
                start += at
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").take(pa.array(text + first)), pa.array(anchor),
                     pa.array(content), pa.array(start.astype(np.int32)),
                     pa.array(passages.astype(np.int32))],
                    names=["text_key", "anchor", "content", "start", "passages"])

    found = stored(docs.select("text_key", "text").mapInArrow(giving_back(split), STRETCHES_SCHEMA), "stretches")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"),
                                          F.max("content").alias("high")).where("n > 1")
    # Spark splits a very common anchor among tasks only if no aggregate stands below the join.
    anchors = stored(anchors.select("anchor", (F.col("low") < F.col("high")).alias("mixed")), "anchors")
    found = stored(found.join(anchors, "anchor"), "repeated")

    one = F.min(F.struct("text_key", "start", "passages")).alias("one")
    different = found.where("mixed").groupBy("anchor", "content").agg(F.count("*").alias("copies"), one)
    different = stored(different.select("anchor", "content", "copies", "one.*"), "different")
    crowded = different.groupBy("anchor").agg(F.sum(F.col("passages") - 1 + length).alias("n")) \
        .where(F.col("n") > most_bytes)
    crowded = stored(crowded.select("anchor", F.lit(True).alias("crowded")), "crowded")   # very few
    wanted = different.join(crowded, "anchor", "left").withColumn(
        "crowded", F.coalesce("crowded", F.lit(False)))
    texts = stored(_stretch_texts(docs, wanted, length), "texts")
    runs = stored(_sorted_shards(texts.where("not crowded"), length)
                  .union(_counted_passages(texts.where("crowded"), length)), "runs")

    whole = found.where("not mixed").select("text_key", "start", F.lit(0).alias("from"),
                                            F.col("passages").alias("to"))
    partly = found.where("mixed").join(runs, ["anchor", "content"]).select("text_key", "start", "from", "to")
    return whole.union(partly).select(
        "text_key", F.struct((F.col("start") + F.col("from")).alias("start"),
                             (F.col("start") + F.col("to") - 1 + length).alias("end")).alias("span")) \
        .distinct().groupBy("text_key").agg(F.collect_list("span").alias("spans"))


def _within_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The range without characters in UTF-8 that it covers in part."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def cut_repeated_text(docs: DataFrame, length: int = 200, text: str = "text",
                      most_bytes: int = MOST_BYTES, whole_characters: bool = False) -> DataFrame:
    """Add ``spans`` and ``kept`` to every document.

    ``spans`` are the maximal byte ranges of the text in UTF-8 that are covered by passages
    of ``length`` bytes which also start anywhere else, in this or another row. ``kept`` are
    the bytes outside them, joined; they can begin or end inside a character, unless
    ``whole_characters`` narrows the spans to characters they cover in full.

    Null texts count as empty and, like all texts shorter than ``length``, are kept whole.
    Repeated rows repeat each other. A text takes about three times its size in memory, however
    long it is. Other columns pass through; existing columns named
    spans or kept are replaced.
    """
    document_batches(docs.sparkSession)
    folder = new_run_folder(docs.sparkSession, "repeated-text")
    key = F.xxhash64(F.col(text))
    column = F.coalesce(F.col(text), F.lit("")).cast("binary")
    spans = repeated_spans(docs.select(key.alias("text_key"), column.alias("text")), length, folder,
                           most_bytes)
    rows = docs.drop("spans", "kept").select(F.struct("*").alias("document"), key.alias("text_key"))
    joined = rows.join(spans, "text_key", "left").select("document", "spans")
    schema = joined.withColumn("kept", F.lit(None).cast("binary")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            merged, kept = [], []
            documents = batch.column("document")
            for value, found in zip(documents.field(text), batch.column("spans").to_pylist(), strict=True):
                data = value.as_buffer().to_pybytes() if value.is_valid else b""
                runs: list[list[int]] = []
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if runs and span["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span["end"])
                    else:
                        runs.append([span["start"], span["end"]])
                if whole_characters:
                    runs = [_within_characters(data, *run) for run in runs]
                merged.append([{"start": a, "end": b} for a, b in runs])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [documents, pa.array(merged, kind), pa.array(kept, pa.binary())],
                names=["document", "spans", "kept"])

    return joined.mapInArrow(giving_back(cut), schema).select("document.*", "spans", "kept")
