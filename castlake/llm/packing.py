"""Pack tokenised documents into fixed-length sequences with a controlled source mixture.

Each source is a queue of documents. Deficit round-robin serves the queues: a window of
tokens owes every queue its target share, serves whole tokens, and carries the remainder
over to the next window. What a queue has received after w windows is thus a rounded
multiple of its share, so any task can compute the state of every queue at any window
instead of waiting for the windows before it. Windows are filled without gaps and cut into
sequences; only the last sequence of all may be short.

Two passes read the documents in place, and neither shuffles them. The first writes token
ids with each document's offset among its source's tokens of the same task; the second adds
the tokens of earlier tasks, from a small table of sums, and cuts the pieces.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.llm.batches import document_batches, giving_back
from castlake.llm.byte_bpe import PIECE_PATTERN, read_ranks
from castlake.llm.tokenizer_files import tokenizer_bytes
from castlake.session import new_run_folder

# Strings that stand for one token each, after the ranks of the vocabulary.
SPECIAL_TOKENS = ["<|endoftext|>"]
# A source with a smaller share of the text shares one queue with all others like it, so
# there are at most this many queues and one more. That queue is served lap by lap, and the
# documents of each source are dealt to all laps in turn, so that no window lacks them.
MOST_QUEUES = 1024
SHARED_QUEUE = -1
LAPS = 64

TOKENS_SCHEMA = ("doc_id long, queue int, lap int, part int, before long, doc_tokens long, ids binary")
PIECES_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                 "offset long, ids binary")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    tokens = read_ranks(ranks)
    special = {text: len(tokens) + i for i, text in enumerate(SPECIAL_TOKENS)}
    return tiktoken.Encoding("packing", pat_str=PIECE_PATTERN, special_tokens=special,
                             mergeable_ranks={token: i for i, token in enumerate(tokens)})


def id_type(ranks: bytes, end_id: int) -> str:
    """The smallest numpy type that holds every token id."""
    return "<u2" if max(_encoding(ranks).n_vocab - 1, end_id) < 1 << 16 else "<u4"


def large_sources(docs: DataFrame, text: str, source: str) -> dict[str | None, int]:
    """Queue numbers of the sources that hold at least 1/MOST_QUEUES of all text.

    There can't be more than MOST_QUEUES such sources, whatever the table holds.
    """
    size = F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("size")
    whole = docs.agg(size).first().size or 0
    rows = docs.groupBy(source).agg(size).where(F.col("size") * MOST_QUEUES >= whole).select(source).collect()
    return {name: i for i, name in enumerate(sorted((r[0] for r in rows),
                                                    key=lambda x: (x is None, x or "")))}


def write_tokens(docs: DataFrame, folder: str, queues: dict[str | None, int], end_id: int,
                 ranks: bytes) -> DataFrame:
    """Write every document's ids, its queue and lap, and its offset there within the task."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, queues))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value[0])
        queue_of, part = shared.value[1], TaskContext.get().partitionId()
        served: dict[tuple[int, int], int] = defaultdict(int)
        dealt: dict[str | None, int] = {}
        kind = id_type(shared.value[0], end_id)
        end = np.array([end_id], dtype=kind).tobytes()
        for batch in batches:
            doc_ids, texts, sources = batch.columns
            places, befores, sizes, ids = [], [], [], []
            for text, source in zip(texts.to_pylist(), sources.to_pylist(), strict=True):
                tokens = encoding.encode_to_numpy(text or "", allowed_special="all")
                place = queue_of.get(source, SHARED_QUEUE), 0
                if place[0] == SHARED_QUEUE:
                    lap = dealt.get(source, crc32(f"{part} {source}".encode())) % LAPS
                    dealt[source] = lap + 1
                    place = SHARED_QUEUE, lap
                places.append(place)
                befores.append(served[place])
                sizes.append(len(tokens) + 1)
                served[place] += len(tokens) + 1
                ids.append(tokens.astype(kind).tobytes() + end)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *(pa.array([p[i] for p in places], pa.int32()) for i in (0, 1)),
                 pa.array([part] * len(ids), pa.int32()),
                 pa.array(befores, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "queue", "lap", "part", "before", "doc_tokens", "ids"])

    docs.mapInArrow(giving_back(encode), TOKENS_SCHEMA).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(TOKENS_SCHEMA).parquet(folder)


@dataclass(frozen=True)
class Stretch:
    """Windows that share one set of queue shares. ``bounds`` holds the running total of
    the queues' tokens over the whole stretch, in queue order."""

    first_window: int
    windows: int
    bounds: tuple[int, ...]
    taken: tuple[int, ...]       # tokens each queue gave before the stretch

    def served(self, queue: int, window: int) -> int:
        """Tokens the queue gives in the first ``window`` windows of the stretch."""
        return self.cut(queue, window) - self.cut(queue - 1, window)

    def cut(self, queue: int, window: int) -> int:
        return self.bounds[queue] * window // self.windows if queue >= 0 else 0


def plan_stretches(tokens: list[int], shares: list[float], window: int) -> list[Stretch]:
    """Share out all tokens over windows. A queue that runs dry leaves its share to the
    others in proportion; there are at most two stretches for each queue."""
    left, taken, first, out = list(tokens), [0] * len(tokens), 0, []
    while any(left):
        weight = [s if n else 0.0 for s, n in zip(shares, left, strict=True)]
        if not any(weight):
            weight = [float(n) for n in left]
        whole = sum(weight)
        # Each queue gives at least one token to each window, or its rounded total could fall.
        windows = min(min(n, int(n * whole / (w * window)))
                      for n, w in zip(left, weight, strict=True) if w)
        total = min(max(windows, 1) * window, sum(left))
        least = [windows if w else 0 for w in weight]
        amounts = [min(n, max(m, int(total * w / whole)))
                   for n, m, w in zip(left, least, weight, strict=True)]
        rest = total - sum(amounts)
        for i in sorted(range(len(left)), key=lambda i: -weight[i]):
            step = max(-(amounts[i] - least[i]), min(rest, left[i] - amounts[i]))
            amounts[i] += step
            rest -= step
        out.append(Stretch(first, max(windows, 1), tuple(accumulate(amounts)), tuple(taken)))
        left = [n - a for n, a in zip(left, amounts, strict=True)]
        taken = [n + a for n, a in zip(taken, amounts, strict=True)]
        first += max(windows, 1)
    return out


def cut_pieces(stretches: list[Stretch], queue: int, at: int, size: int, window: int,
               sequence: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, length, sequence, offset) of each piece of a document that lies at token
    ``at`` of its queue."""
    done = 0
    k = bisect_right(stretches, at, key=lambda s: s.taken[queue]) - 1
    while done < size:
        stretch = stretches[k]
        inside = at + done - stretch.taken[queue]
        amount = stretch.served(queue, stretch.windows)
        if inside >= amount:
            k += 1
            continue
        w = inside * stretch.windows // amount
        while stretch.served(queue, w) > inside:
            w -= 1
        while stretch.served(queue, w + 1) <= inside:
            w += 1
        length = min(size - done, stretch.served(queue, w + 1) - inside)
        place = ((stretch.first_window + w) * window + inside - stretch.served(queue, w)
                 + stretch.cut(queue - 1, w + 1) - stretch.cut(queue - 1, w))
        while length:
            piece = min(length, sequence - place % sequence)
            yield done, piece, place // sequence, place % sequence
            done, place, length = done + piece, place + piece, length - piece


def pack(docs: DataFrame, sequence: int = 1024, window_sequences: int = 64, end_id: int = 0,
         mixture: dict[str | None, float] | None = None, doc_id: str = "doc_id",
         text: str = "text", source: str = "source", ranks_file: str = "byte_bpe_50k.tiktoken",
         tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence and its token ids.

    ``mixture`` maps sources to the token shares every window of ``window_sequences``
    sequences should have, until a source runs dry; sources it leaves out come last. By
    default each source has its share of all tokens, so all run dry together.

    Every token of every document, with ``end_id`` after each, lies in exactly one piece.
    Null texts count as empty and give the end token alone; null sources are a source of
    their own; repeated rows are packed as often as they occur. An empty table gives no
    pieces. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    document_batches(docs.sparkSession)
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.col(source).cast("string").alias("source"))
    ranks = tokenizer_bytes(ranks_file, tokenizer_dir)
    queues = large_sources(docs, "text", "source")
    for name in mixture or {}:
        queues.setdefault(name, len(queues))
    folder = new_run_folder(spark, "packing")
    tokens = write_tokens(docs, os.path.join(folder, "tokens"), queues, end_id, ranks)

    # One row for each queue, lap and task: small enough to be broadcast by size.
    sums = tokens.groupBy("queue", "lap", "part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("lap", "part").rowsBetween(Window.unboundedPreceding, -1)
    sums.select("queue", "lap", "part", "tokens",
                F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base")
                ).write.parquet(os.path.join(folder, "bases"))
    bases = spark.read.schema("queue int, lap int, part int, tokens long, base long").parquet(
        os.path.join(folder, "bases"))
    totals = {r.queue: r.total for r in
              bases.groupBy("queue").agg(F.sum("tokens").alias("total")).collect()}

    order = sorted(totals)
    place = {queue: i for i, queue in enumerate(order)}
    amounts = [totals[queue] for queue in order]
    if mixture:
        named = {queues[name]: share for name, share in mixture.items()}
        shares = [float(named.get(queue, 0)) for queue in order]
    else:
        shares = [float(n) for n in amounts]
    window = sequence * window_sequences
    stretches = plan_stretches(amounts, shares, window)
    kind = id_type(ranks, end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            rows: list[tuple] = []
            pieces = []
            for doc, queue, at, size, ids in zip(*(c.to_pylist() for c in batch.columns),
                                                 strict=True):
                values = np.frombuffer(ids, dtype=kind).astype("<u4").tobytes()
                for start, length, number, offset in cut_pieces(
                        stretches, place[queue], at, size, window, sequence):
                    rows.append((doc, start, length, size, number, offset))
                    pieces.append(values[4 * start:4 * (start + length)])
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(pieces, pa.binary())],
                names=[*names, "ids"])

    placed = tokens.join(bases.select("queue", "lap", "part", "base"), ["queue", "lap", "part"])
    return placed.select("doc_id", "queue", (F.col("base") + F.col("before")).alias("at"),
                         "doc_tokens", "ids").mapInArrow(giving_back(cut), PIECES_SCHEMA)
