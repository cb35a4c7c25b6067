"""Nearest neighbours by cosine, searched along several shifted space-filling curves.

Each curve orders all vectors by the Hilbert key of a random, shifted projection, and is cut
into ranges of equal size. Vectors that are close tend to be close on some curve. A query
therefore looks at its own range and the next few on either side, on every curve, scores
every vector there exactly, and merges what the curves found.

Ranges are a fixed share of all vectors, so recall does not fall as the table grows. For
vectors without any structure this costs about as much as comparing all; then no index
could do better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CURVES = 5
RANGES = 16
LEAST_IN_RANGE = 64   # small tables have fewer ranges
REACH = 3             # ranges searched on either side of a query's own
PLANE_BITS = 15       # of each of the two coordinates on a curve
# Queries and candidates that meet in one task at a time.
MOST_QUERIES, MOST_CANDIDATES = 8192, 65536
CHUNK = 4096
STEPS = 1 << 40       # scores closer than 1 / STEPS count as equal when candidates are picked


def hilbert_keys(x: np.ndarray, y: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points on a grid of 2**bits by 2**bits."""
    x, y = x.astype(np.int64), y.astype(np.int64)
    key = np.zeros(len(x), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        side = np.int64(1) << bit
        right, top = x & side > 0, y & side > 0
        key = key << 2 | np.where(right, np.where(top, 2, 3), np.where(top, 1, 0))
        x, y = x & side - 1, y & side - 1
        flip = right & ~top
        x, y = np.where(flip, side - 1 - x, x), np.where(flip, side - 1 - y, y)
        x, y = np.where(top, x, y), np.where(top, y, x)
    return key


def curve_keys(units: np.ndarray, curve: int) -> np.ndarray:
    """Keys of unit vectors on one curve: a random plane, shifted, on a grid."""
    random = np.random.RandomState(curve)
    size = units.shape[1]
    plane = np.linalg.qr(random.normal(size=(size, min(2, size))))[0]
    flat = units @ plane * np.sqrt(size) + random.uniform(-0.5, 0.5, plane.shape[1])
    grid = ((1 << PLANE_BITS) - 1) / (1 + np.exp(-1.7 * flat))
    return hilbert_keys(grid[:, 0], grid[:, -1], PLANE_BITS)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _best(query: np.ndarray, distance: np.ndarray, ids: np.ndarray, score: np.ndarray,
          k: int) -> tuple[np.ndarray, ...]:
    """The k nearest rows of each query, ties to the smaller id."""
    order = np.lexsort((ids, distance, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[place < k]
    return query[place < k], distance[order], ids[order], score[order]


def nearest(vectors: DataFrame, is_query: str, k: int = 5, vec_id: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): up to k nearest vectors of each query.

    ``is_query`` is a SQL condition on the rows of ``vectors``. ``score`` is the cosine in
    double precision. Ranks count from 1, ties go to the smaller id. Candidates are all
    rows with another id. Rows without id, and vectors that are null, zero, of another
    length than most, or hold nulls, NaN or infinities, take no part.
    """
    values = F.col(embedding)
    good = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector"),
                          F.expr(is_query).alias("query")).where(
        F.col("vec_id").isNotNull() & values.isNotNull()
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0))
    common = good.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("query").alias("queries")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common["size"]
    good = good.where(F.size("vector") == size)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(_matrix(batch.column(0), size))
            for curve in range(CURVES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([curve] * len(units), pa.int32()), pa.array(curve_keys(units, curve))],
                    names=["curve", "key"])

    ranges = min(RANGES, max(2, common["n"] // LEAST_IN_RANGE))
    cuts = [i / ranges for i in range(1, ranges)]
    # A common vector can span several borders; the empty ranges between them would use up REACH.
    borders = {r.curve: np.unique(r.cuts) for r in good.select("vector").mapInArrow(keys, "curve int, key long")
               .groupBy("curve").agg(F.percentile_approx("key", cuts, 10_000).alias("cuts")).collect()}
    candidate_parts = -(-common["n"] // ranges // MOST_CANDIDATES) or 1
    query_parts = -(-common["queries"] * (2 * REACH + 1) // ranges // MOST_QUERIES) or 1
    parts = candidate_parts * query_parts

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(_matrix(batch.column("vector"), size))
            ids = batch.column("vec_id").to_numpy()
            queries = np.flatnonzero(batch.column("query").fill_null(False).to_numpy(zero_copy_only=False))
            for curve in range(CURVES):
                place = np.searchsorted(borders[curve], curve_keys(units, curve))
                first = (curve * ranges + place) * parts
                for part in range(query_parts):      # a candidate meets every part of the queries
                    yield rows(batch, np.arange(len(ids)), first + part * candidate_parts
                               + ids % candidate_parts, False)
                for step in range(-REACH, REACH + 1):
                    near = queries[(place[queries] + step >= 0) & (place[queries] + step < ranges)]
                    for part in range(candidate_parts):
                        yield rows(batch, near, first[near] + step * parts
                                   + ids[near] % query_parts * candidate_parts + part, True)

    def rows(batch: pa.RecordBatch, which: np.ndarray, bins: np.ndarray, query: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(bins), pa.array([not query] * len(which), pa.bool_()),
             *(batch.column(c).take(pa.array(which)) for c in ("vec_id", "vector"))],
            names=["bin", "candidate", "vec_id", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asked, found = None, [], None
        for batch in batches:
            bins = batch.column("bin").to_numpy()
            kinds = batch.column("candidate").to_numpy(zero_copy_only=False)
            change = np.flatnonzero((np.diff(bins) != 0) | (np.diff(kinds.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *change], [*change, len(bins)], strict=True):
                if bins[a] != current:
                    yield from result(asked, found)
                    current, asked, found = bins[a], [], None
                ids = batch.column("vec_id").slice(a, b - a).to_numpy()
                part = _units(_matrix(batch.column("vector").slice(a, b - a), size))
                if not kinds[a]:
                    asked.append((ids, part))
                elif asked:
                    if len(asked) > 1:
                        asked = [tuple(map(np.concatenate, zip(*asked, strict=True)))]
                    for i in range(0, len(ids), CHUNK):
                        found = compare(*asked[0], ids[i:i + CHUNK], part[i:i + CHUNK], found)
        yield from result(asked, found)

    def compare(query_ids, queries, ids, units, found):
        by_id = np.argsort(ids, kind="stable")
        ids, units = ids[by_id], units[by_id]
        distance = np.rint((1 - queries @ units.T) * STEPS).astype(np.int64)
        distance[query_ids[:, None] == ids[None]] = 4 * STEPS
        packed = distance * CHUNK + np.arange(len(ids))          # ties go to the smaller id
        top = np.argpartition(packed, min(k, len(ids)) - 1, axis=1)[:, :k]
        query = np.repeat(np.arange(len(queries)), top.shape[1])
        top = top.ravel()
        far = distance[query, top]
        keep = far < 4 * STEPS
        query, top, far = query[keep], top[keep], far[keep]
        new = (query, far, ids[top], np.einsum("ij,ij->i", queries[query], units[top]))
        return _best(*(map(np.concatenate, zip(found, new, strict=True)) if found else new), k)

    def result(asked, found) -> Iterator[pa.RecordBatch]:
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(asked[0][0][found[0]]), pa.array(found[2]), pa.array(found[3])],
                names=["query_id", "vec_id", "score"])

    dealt = good.mapInArrow(deal, f"bin long, candidate boolean, vec_id long, vector {dict(good.dtypes)['vector']}")
    hits = dealt.repartition("bin").sortWithinPartitions("bin", "candidate").mapInArrow(search, schema)
    hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
