"""Ranked search against a plain scan that scores every document for every query."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from castlake.llm import queries, ranked_search
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def scan(documents, items, size=10):
    """(item, rank, document, score) by scoring all pairs."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counts = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    n, total = len(counts), sum(length for _, _, length in counts)
    holders = Counter(t for _, c, _ in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in words}
        scores = []
        for doc_id, c, length in counts:
            m = 10 + 90 * length * n // total
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in words)
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:size], start=1)]
    return sorted(rows, key=str)


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_equals_a_full_scan_on_odd_rows(spark, tmp_path):
    words = "alpha beta gamma delta straße 北京 naïve x1 the the the".split()
    documents = [(i, " ".join(words[(i * k) % len(words)] for k in range(1, 3 + i % 9))) for i in range(300)]
    documents += [(300, None), (301, ""), (302, "...!"), (None, "gamma delta"), (5, documents[5][1]),
                  (303, "ALPHA-beta;Alpha" * 3000), (304, "z" * 5000 + " 北京"), (305, "the " * 100_000 + "x1")]
    items = [(0, "alpha gamma"), (1, "the"), (2, None), (3, "?"), (4, "nowhere"), (5, "Straße 北京 x1"), (5, "beta"),
             (6, "z" * 5000), (1, "the")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    docs = docs.selectExpr("*", "1 as row", "2 as terms", "'x' as sketch")
    index = ranked_search.build_index(docs, str(tmp_path / "index"))
    found = ranked_search.search(spark, index, spark.createDataFrame(items, "item_id long, text string"))
    assert result(found) == scan(documents, items)


def test_many_small_blocks_of_queries_give_the_same(spark, tmp_path, monkeypatch):
    documents = [(i, f"a{i % 7} b{i % 5} c{i % 3} d{i}") for i in range(200)]
    items = [(i, f"a{i % 9} b{i} d{i * 11}") for i in range(40)]
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 7)
    index = ranked_search.build_index(spark.createDataFrame(documents, "doc_id long, text string"),
                                      str(tmp_path / "index"))
    found = ranked_search.search(spark, index, spark.createDataFrame(items, "item_id long, text string"), size=3)
    assert result(found) == scan(documents, items, 3)


@pytest.mark.parametrize("documents, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find(spark, tmp_path, documents, items):
    index = ranked_search.build_index(spark.createDataFrame(documents, "doc_id long, text string"),
                                      str(tmp_path / "index"))
    found = ranked_search.search(spark, index, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0


def test_whole_tables(spark):
    folder = data_dir()
    documents, items = ([tuple(r) for r in spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
                         .select(*c).collect()] for t, c in (("documents", ["doc_id", "text"]),
                                                             ("benchmark", ["item_id", "text"])))
    found = queries.best_documents(spark, folder)
    assert dict(found.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert result(found) == scan(documents, items)
