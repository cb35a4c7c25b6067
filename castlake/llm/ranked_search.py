"""Ranked lexical search: the documents that score highest for each query, exactly.

A document is stored with a sketch of its terms: every term is hashed to one of some slots,
and a slot keeps the largest number of occurrences among its terms. What a slot says about
a query term can be too much but never too little, so a few lookups bound a document's
score from above. Queries come in blocks of bounded size and are looked up together.

Two rounds give exact results. The documents with the highest bounds are scored first; the
last of their best scores is a threshold. Then documents are scored in order of falling
bounds, until no bound is left that reaches the threshold or what a task has found itself.
Only documents that are scored have their text split into terms again.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.llm.batches import document_batches
from castlake.llm.text_bytes import LOWER, text_blocks, word_hashes, word_spans
from castlake.session import new_run_folder

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[128:] = True
for _first, _last in ("09", "AZ", "az"):
    TERM_BYTES[ord(_first):ord(_last) + 1] = True

BLOCK_BYTES = 1 << 18
SLOTS_PER_TERM = 4
# What the byte in a slot stands for: exact counts up to 191, then ever larger steps.
LEVELS = np.concatenate([np.arange(192), np.ceil(191 * (2 ** 30 / 191) ** (np.arange(1, 65) / 64))]).astype(np.int64)
# Terms of a block of queries. More queries mean more blocks, not larger ones.
BLOCK_TERMS = 10_000
SCORED_AT_ONCE = 32

INDEX_SCHEMA = ("doc_id long, text string, terms long, sketch binary, "
                "vocabulary binary, holders binary")


def term_counts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hashes, occurrences, bounds, terms): distinct terms of each text, text after text,
    and how many terms each has with repeats. A-Z count as lower case."""
    texts = len(bounds) - 1
    starts, ends = word_spans(data, bounds, TERM_BYTES)
    value = word_hashes(LOWER[data], starts, ends)
    terms = np.diff(np.searchsorted(starts, bounds))
    owner = np.repeat(np.arange(texts), terms)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    new = np.flatnonzero(new)
    return value[new], np.diff(new, append=len(value)), np.searchsorted(owner[new], np.arange(texts + 1)), terms


def build_index(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every document with its sketch to ``folder`` and read it back.

    Beside the documents stand rows that count, for a few hundred documents each, how many
    of them hold each term. They are all that is needed to weigh the terms of a query.
    """
    spark = docs.sparkSession
    document_batches(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text"), BLOCK_BYTES):
                value, count, start, terms = term_counts(data, bounds)
                distinct = np.diff(start)
                slots = np.where(distinct > 0, 1 << np.ceil(np.log2(
                    np.maximum(SLOTS_PER_TERM * distinct, 1))).astype(np.int64), 0)
                edge = np.concatenate([[0], np.cumsum(slots)])
                place = np.repeat(edge[:-1], distinct) \
                    + (value & np.repeat(slots - 1, distinct).astype(np.uint64)).astype(np.int64)
                sketch = np.zeros(edge[-1], dtype=np.uint8)
                np.maximum.at(sketch, place, np.searchsorted(LEVELS, count).astype(np.uint8))
                content = sketch.tobytes()
                rows, holders = np.unique(value, return_counts=True)
                texts = len(terms)
                none = pa.nulls(texts, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, texts) for c in ("doc_id", "text")), pa.array(terms),
                     pa.array([content[a:b] for a, b in zip(edge[:-1], edge[1:], strict=True)], pa.binary()),
                     none, none], schema=_arrow_schema())
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()),
                     pa.nulls(1, pa.binary()), pa.array([rows.tobytes()], pa.binary()),
                     pa.array([holders.astype("<i8").tobytes()], pa.binary())], schema=_arrow_schema())

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .mapInArrow(describe, INDEX_SCHEMA).withColumn("row", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, INDEX_SCHEMA.split(", "))])


@dataclass(frozen=True)
class QueryBlock:
    """Queries with the terms of each, as places in a common sorted vocabulary."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    documents: int = 0          # with at least one term
    occurrences: int = 0        # of all terms in all documents
    weights: np.ndarray | None = None

    def scores(self, found: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Score of documents (rows) for all queries, by occurrences of the vocabulary."""
        m = 10 + 90 * length * self.documents // self.occurrences
        impact = self.weights * (1_000_000_000 * found // (1000 * found + 8 * m[:, None]))
        return np.add.reduceat(impact[:, self.terms], self.starts, axis=1)

    def bounds(self, sketches: pa.Array, length: np.ndarray) -> np.ndarray:
        """The same from above, by the documents' sketches. All must have a term."""
        edge = np.frombuffer(sketches.buffers()[1], dtype=np.int32)[sketches.offset:][:len(sketches) + 1].astype(np.int64)
        slots = np.frombuffer(sketches.buffers()[2], dtype=np.uint8)
        out = np.empty((len(length), len(self.starts)), dtype=np.int64)
        for a in range(0, len(length), 64):
            at, size = edge[a:a + 65], np.diff(edge[a:a + 65])
            place = at[:-1, None] + (self.vocabulary & (size - 1).astype(np.uint64)[:, None]).astype(np.int64)
            out[a:a + 64] = self.scores(LEVELS[slots[place]], length[a:a + 64])
        return out

    def exact(self, texts: pa.Array, length: np.ndarray) -> np.ndarray:
        """Scores from whole texts."""
        out = []
        for first, data, bounds in text_blocks(texts, BLOCK_BYTES):
            value, count, start, terms = term_counts(data, bounds)
            place = np.minimum(np.searchsorted(self.vocabulary, value), len(self.vocabulary) - 1)
            known = self.vocabulary[place] == value
            found = np.zeros((len(terms), len(self.vocabulary)), dtype=np.int64)
            found[np.repeat(np.arange(len(terms)), np.diff(start))[known], place[known]] = count[known]
            out.append(self.scores(found, length[first:first + len(terms)]))
        return np.concatenate(out)


class Ranking:
    """The best ``size`` documents of each query so far; equal scores by smaller number."""

    def __init__(self, queries: int, size: int):
        self.score = np.zeros((queries, size), dtype=np.int64)
        self.document = np.full((queries, size), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        score = np.concatenate([self.score, scores.T], axis=1)
        document = np.concatenate([self.document, np.broadcast_to(documents, scores.T.shape)], axis=1)
        best = np.lexsort((document, -score), axis=1)[:, :self.score.shape[1]]
        self.score, self.document = (np.take_along_axis(x, best, axis=1) for x in (score, document))

    def least(self) -> np.ndarray:
        """What a document must score to be ranked: at least one point."""
        return np.maximum(self.score[:, -1], 1)

    def rows(self, ids: list[int | None], document: str) -> Iterator[pa.RecordBatch]:
        query, place = np.nonzero(self.score > 0)
        if len(query):
            number = self.document[query, place]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[q] for q in query], pa.int64()),
                 pa.array(number, pa.int64(), mask=number == np.iinfo(np.int64).max),
                 pa.array(self.score[query, place])], names=["item_id", document, "score"])


def query_blocks(queries: DataFrame, item_id: str, text: str) -> Iterator[QueryBlock]:
    """All queries in blocks of at most ``BLOCK_TERMS`` terms, or of one query with more.

    Rows of one id are one query. Queries without terms are left out, as they find nothing.
    """
    ids: list[int | None] = []
    terms: list[np.ndarray] = []

    def block() -> QueryBlock:
        vocabulary, places = np.unique(np.concatenate(terms), return_inverse=True)
        return QueryBlock(list(ids), vocabulary, places, np.cumsum([0, *map(len, terms)])[:-1])

    merged = queries.groupBy(F.col(item_id).cast("long").alias("id")).agg(
        F.concat_ws(" ", F.collect_set(text)).alias("text"))
    for row in merged.toLocalIterator():
        data = np.frombuffer(row.text.encode(), dtype=np.uint8)
        value = term_counts(data, np.array([0, len(data)]))[0] if len(data) else data
        if len(value):
            if terms and sum(map(len, terms)) + len(value) > BLOCK_TERMS:
                yield block()
                ids, terms = [], []
            ids.append(row.id)
            terms.append(value)
    if terms:
        yield block()


def _weighed(block: QueryBlock, index: DataFrame) -> QueryBlock:
    """The block with the corpus figures that its scores depend on."""
    corpus = index.where("terms > 0").agg(F.count("*").alias("n"), F.sum("terms").alias("l")).first()
    vocabulary = block.vocabulary

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for value, count in zip(*batch.columns, strict=True):
                value = np.frombuffer(value.as_buffer(), dtype=np.uint64)
                if len(value):
                    place = np.minimum(np.searchsorted(value, vocabulary), len(value) - 1)
                    total += np.where(value[place] == vocabulary, np.frombuffer(count.as_buffer(), "<i8")[place], 0)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "holders"])

    holders = np.zeros(len(vocabulary), dtype=np.int64)
    counts = index.where("vocabulary is not null").select("vocabulary", "holders") \
        .mapInArrow(look_up, "place long, holders long").groupBy("place").agg(F.sum("holders").alias("n"))
    for row in counts.collect():                      # one row for each term of the block at most
        holders[row.place] = row.n
    n = corpus.n
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * int(h) + 1))) for h in holders]
    return QueryBlock(block.ids, vocabulary, block.terms, block.starts, n, corpus.l or 1, np.array(weights))


def _threshold(block, index: DataFrame, size: int) -> np.ndarray:
    """For each query a score that its last ranked document reaches at least: the last of
    the best exact scores among the documents with the highest bounds."""
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(len(block.value.ids), size)
        for batch in batches:
            ranking.add(block.value.bounds(batch.column("sketch"), batch.column("terms").to_numpy()),
                        batch.column("row").to_numpy())
        yield from ranking.rows(list(range(len(block.value.ids))), "row")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(len(block.value.ids), size)
        for batch in batches:
            ranking.add(block.value.exact(batch.column("text"), batch.column("terms").to_numpy()),
                        batch.column("row").to_numpy())
        yield from ranking.rows(list(range(len(block.value.ids))), "row")

    def best(df: DataFrame, order) -> DataFrame:
        window = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "row")
        return df.withColumn("rank", F.row_number().over(window)).where(order)

    documents = index.where("terms > 0")
    first = best(documents.select("row", "terms", "sketch").mapInArrow(highest, "item_id long, row long, score long"),
                 F.col("rank") <= size).select("row").distinct()
    # No more rows than the block has terms, times ``size``.
    exact = documents.select("row", "terms", "text").join(F.broadcast(first), "row") \
        .mapInArrow(score, "item_id long, row long, score long")
    threshold = np.ones(len(block.value.ids), dtype=np.int64)
    for row in best(exact, F.col("rank") == size).collect():         # one row for each query at most
        threshold[row.item_id] = row.score
    return threshold


def _ranked(block, threshold: np.ndarray, index: DataFrame, size: int) -> DataFrame:
    """The best documents of each task for each query, by exact scores."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = block.value
        ranking = Ranking(len(queries.ids), size)
        for batch in batches:
            length = batch.column("terms").to_numpy()
            number = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
            bounds = queries.bounds(batch.column("sketch"), length)
            room = bounds - np.maximum(threshold, ranking.least())
            left = np.argsort(-room.max(axis=1), kind="stable")
            while len(left := left[(bounds[left] >= np.maximum(threshold, ranking.least())).any(axis=1)]):
                now, left = left[:SCORED_AT_ONCE], left[SCORED_AT_ONCE:]
                ranking.add(queries.exact(batch.column("text").take(pa.array(now)), length[now]), number[now])
        yield from ranking.rows(queries.ids, "doc_id")

    return index.where("terms > 0").select("doc_id", "terms", "sketch", "text") \
        .mapInArrow(search, "item_id long, doc_id long, score long")


def search(spark: SparkSession, index: DataFrame, queries: DataFrame, size: int = 10,
           item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``size`` documents of an index that score highest for each query.

    Returns item_id, rank (from 1), doc_id and score. The score sums, over the query's
    distinct terms, the term's weight, which falls with the share of documents that hold it,
    times a share of at most 10**6 that rises with its occurrences and falls with the length
    of the document. Documents without any of the terms aren't ranked. Equal scores are
    ordered by doc_id, null ids last; repeated documents are ranked one by one.

    Null and empty texts have no terms, neither as documents nor as queries. Rows of one
    item_id are one query. An empty index or no queries give no rows.
    """
    folder = new_run_folder(spark, "ranked-search")
    hits = spark.createDataFrame([], "item_id long, doc_id long, score long")
    hits.write.parquet(os.path.join(folder, "block=0"))
    for number, block in enumerate(query_blocks(queries, item_id, text), start=1):
        shared = spark.sparkContext.broadcast(_weighed(block, index))
        found = _ranked(shared, _threshold(shared, index, size), index, size)
        found.write.parquet(os.path.join(folder, f"block={number}"))
    hits = spark.read.schema(hits.schema).parquet(folder)
    window = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return hits.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= size) \
        .select("item_id", "rank", "doc_id", "score")
