"""The operators on whole tables, and the stages of the corpus pipeline, on odd small tables."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from castlake.llm import queries, stages

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, row int"
LONG = " ".join(f"word{i * i % 9973}" for i in range(3000))
# Made-up texts: "vile" marks those that the labels call toxic.
TEXTS = [None, "", " \n\t ", "a  b", "a b", "a\tb", "naïve 北京 🙂 text", LONG, LONG, LONG.upper() + " end",
         "one " * 500, *(f"calm note number {i} about rivers and {'ab' * (i % 5)} hills" for i in range(90)),
         *(f"vile slur number {i} you vile {'ab' * (i % 5)} fool" for i in range(30))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None, None if i % 3 else "web", len(t or ""), True, 1) for i, t in enumerate(TEXTS)]
    _write(spark, path, rows, [(i, int(i % 2), int("vile" in (t or ""))) for i, t in enumerate(TEXTS)])
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    _write(spark, path, [], [])
    return path


def _write(spark, path, documents, labels):
    tables = {"documents": (documents, DOCUMENTS), "labels": (labels, "doc_id long, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, f"{name}.parquet"))


def _rows(df):
    rows = df.collect()
    assert len(rows) == len({r.doc_id for r in rows}) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def test_toxicity_scores(spark, folder):
    df = queries.toxicity_scores(spark, folder)
    assert df.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = _rows(df)
    for i, text in enumerate(TEXTS):
        assert rows[i].held_out == (crc32(str(i).encode()) % 4 == 2)
        assert 0 <= rows[i].score <= 1 and rows[i].predicted == int(rows[i].score >= 0.3)
        assert i in range(3, 11) or rows[i].predicted == int("vile" in (text or ""))


def test_exact_duplicates(spark, folder):
    df = queries.exact_duplicates(spark, folder)
    assert df.dtypes == [("doc_id", "bigint"), ("keep_id", "bigint"), ("group_size", "bigint"), ("kept", "boolean"),
                         ("text_sha256", "string")]
    rows, groups = _rows(df), defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(rows[i])[1:] == (ids[0], len(ids), i == ids[0], sha256(text.encode()).hexdigest())


def test_repeated_passages(spark, folder):
    df = queries.repeated_passages(spark, folder)
    assert df.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_removed", "bigint"), ("n_spans", "bigint"),
                         ("kept_sha256", "string")]
    texts = [(t or "").encode() for t in TEXTS]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for i, row in _rows(df).items():
        covered = bytearray(len(texts[i]))
        for at in range(len(texts[i]) - 199):
            if seen[texts[i][at:at + 200]] > 1:
                covered[at:at + 200] = b"\1" * 200
        kept = bytes(b for b, c in zip(texts[i], covered, strict=True) if not c)
        assert tuple(row)[1:] == (len(texts[i]), sum(covered), len(re.findall(b"\1+", bytes(covered))),
                                  sha256(kept).hexdigest())


def test_similar_documents(spark, folder):
    rows = _rows(queries.similar_documents(spark, folder))
    assert rows[8].component_id == rows[9].component_id == 7 and rows[0].component_id == 0 and rows[0].n_shingles == 0


def test_shards_are_even_and_gapless(spark, folder):
    rows = _rows(queries.document_shards(spark, folder)).values()
    slots = defaultdict(list)
    for r in rows:
        assert r.law == "rows" and r.size == len((TEXTS[r.doc_id] or "").encode()) + 8 and r.grown_shard is None
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(24)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_tokens_and_sequences_cover_every_document(spark, folder):
    counts, ids = _rows(queries.document_token_counts(spark, folder)), _rows(queries.token_round_trip(spark, folder))
    assert counts[0].n_tokens == ids[0].n_tokens == 0 and all(r.over_limit == (r.n_tokens > 4096) for r in counts.values())
    assert all(ids[i].decoded_sha256 == sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS))
    pieces = defaultdict(list)
    for p in queries.packed_sequences(spark, folder).collect():
        pieces[p.doc_id].append(p)
    for i, parts in pieces.items():
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == at and p.offset + p.length <= 1024
            at += p.length
        assert at == parts[0].doc_tokens == ids[i].n_tokens + 1
    assert len(pieces) == len(TEXTS)


def test_stages_keep_columns_and_do_their_part(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    docs = docs.union(docs.where("doc_id in (0, 12)"))                    # repeated rows
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.dtypes == docs.dtypes, name
        texts[name] = [r.text for r in out.collect()]
    clean, exact, near, cut = texts.values()
    assert not any("vile" in (t or "") for t in clean) and sum("calm" in (t or "") for t in clean) == 91
    assert clean.count(None) == 2 and "naïve 北京 🙂 text" in clean
    assert Counter(exact)[LONG] == 1 and sum(t in ("a  b", "a b", "a\tb") for t in exact) == 1
    assert sum((t or "").lower().startswith(LONG[:99]) for t in near) == 1
    assert len(cut) == len(TEXTS) + 2 and LONG not in cut and "naïve 北京 🙂 text" in cut
    assert stages.pack_sequences(spark, docs, folder).count() >= len(TEXTS) + 2


def test_half_covered_characters_stay_whole(spark, folder):
    shared = "é" * 150                                      # 300 bytes; the passages start inside characters too
    rows = [(1, "x" + shared + "abc"), (2, "ya" + shared + "€"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0L as n_chars")
    assert {r.doc_id: r.text for r in stages.cut_repeated_passages(spark, docs, folder).collect()} \
        == {1: "xabc", 2: "ya€", 3: None}


def test_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, empty).count() == 0
    for query in (queries.toxicity_scores, queries.exact_duplicates, queries.repeated_passages,
                  queries.similar_documents, queries.document_shards, queries.document_token_counts,
                  queries.token_round_trip, queries.packed_sequences, queries.license_statements):
        assert query(spark, empty).count() == 0


def test_pipeline_runs_through(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.count() and {r.doc_id for r in packed.select("doc_id").collect()} <= set(range(len(TEXTS)))
