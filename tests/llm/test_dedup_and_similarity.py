"""Exact copies, similar groups and repeated passages against brute force on small rows."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest

from castlake.llm import exact_dedup, jaccard_join, repeated_text
from castlake.operators.components import connected_components
from castlake.llm.suffix_array import permuted_common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, digest string, kept string"      # with clashing names


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "d", "k") for i, t in rows], SCHEMA)


def _sentences(seed, count):
    draw = random.Random(seed)
    return [" ".join(draw.choice("abcdefghijklmnopqrstuvwxyz") * draw.randint(1, 9) for _ in range(count))
            for _ in range(20)]


def test_suffix_array_and_common_prefixes_match_sorting():
    draw = random.Random(4)
    for letters in (b"a", b"ab", b"abc", bytes(range(256))):
        for _ in range(60):
            text = bytes(draw.choice(letters) for _ in range(draw.randint(1, 50)))
            data = np.frombuffer(text, dtype=np.uint8)
            order = suffix_array(data)
            assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
            shared = permuted_common_prefixes(data, order)
            for a, b in zip(order[:-1], order[1:], strict=True):
                assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 10 for i in range(10, 41)}, **{100 + i: 100 for i in range(9)}}
    assert len(found) == 31 + 9


def _index(spark):
    return exact_dedup.DigestIndex(spark, tempfile.mkdtemp(prefix="castlake-index-"), 4)


def test_exact_duplicates_keep_the_smallest_id_once(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (3, "a b"), (9, None), (8, ""), (None, "a b"), (None, "x"), (7, " ")]
    marked = exact_dedup.mark_duplicates(_docs(spark, rows), _index(spark), "one").collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in marked) == Counter(
        [(5, 3, 4), (3, 3, 4), (3, 3, 4), (None, 3, 4), (9, 8, 2), (8, 8, 2), (None, None, 1), (7, 7, 1)])
    kept = [r for r in marked if r.kept]
    assert sorted((r.doc_id or 0) for r in kept) == [0, 3, 7, 8]
    whole = exact_dedup.drop_duplicates(_docs(spark, rows), _index(spark), "one").collect()
    assert sorted((r.doc_id or 0) for r in whole) == [0, 3, 7, 8] and all(r.kept == "k" for r in whole)


def test_digest_index_remembers_earlier_batches_and_survives_a_repeat(spark):
    index = _index(spark)
    first, second = _docs(spark, [(1, "old"), (2, "older")]), _docs(spark, [(0, "old"), (4, "new")])
    assert exact_dedup.mark_duplicates(first, index, "first").where("kept").count() == 2
    for _ in range(2):
        rows = exact_dedup.mark_duplicates(second, index, "second").collect()
        assert {r.doc_id: (r.keep_id, r.kept) for r in rows} == {0: (1, False), 4: (4, True)}
    assert index.rows().count() == 3
    assert exact_dedup.mark_duplicates(_docs(spark, []), index, "third").count() == 0


def _similar(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    named = {}
    for (doc, _), g in zip(rows, group, strict=True):
        if doc is not None:
            named[g] = min(named.get(g, doc), doc)
    return Counter((d, len(s), named.get(g) if s else d) for (d, _), s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(spark, words, percent):
    draw, rows = random.Random(percent), []
    for base in _sentences(words, 60)[:6]:
        for _ in range(12):
            text = base.split(" ")
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = draw.choice("XYZ")
            rows.append((len(rows), " ".join(text)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "two words"), (204, "Two  Words"), (3, "again"),
             (None, rows[0][1]), (None, "alone"), rows[5], (205, "long " * 30_000)]
    found = jaccard_join.similar_groups(_docs(spark, rows), words, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == _similar(rows, words, percent)


def test_similar_groups_of_an_empty_table(spark):
    assert jaccard_join.similar_groups(_docs(spark, [])).count() == 0


def _cut(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        marked = {k for i in range(len(d) - length + 1) if seen[d[i:i + length]] > 1
                  for k in range(i, i + length)}
        out.append(bytes(b for i, b in enumerate(d) if i not in marked))
    return out


@pytest.mark.parametrize("most_bytes", [1 << 20, 1])
def test_repeated_passages_match_brute_force(spark, most_bytes):
    base, draw = _sentences(1, 80), random.Random(8)
    texts = [base[0], base[0], base[1] + base[2], "é" * 7 + base[2][5:300] + base[3], base[4][:60] + base[5],
             base[6] + base[5][3:] + "ü", "a" * 400, "ab" * 150, None, "", "short", base[7] * 2]
    texts += [_sentences(i, 30)[0] + base[8][:130] + str(draw.random()) for i in range(30, 40)]
    docs = _docs(spark, list(enumerate(texts)))
    rows = repeated_text.cut_repeated_text(docs, 100, most_bytes=most_bytes).collect()
    want = _cut(texts, 100)
    assert {r.doc_id: bytes(r.kept) for r in rows} == dict(enumerate(want))
    assert all(r.digest == "d" for r in rows)
    assert all(sum(s.end - s.start for s in r.spans) == len((r.text or "").encode()) - len(r.kept) for r in rows)


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_text.cut_repeated_text(_docs(spark, [])).count() == 0


def test_long_texts_are_cut_into_pieces_without_losing_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 150)
    draw = random.Random(8)
    shared = "".join(draw.choice("abc") for _ in range(260))
    texts = ["".join(draw.choice("abcdefgh") for _ in range(n)) for n in (149, 150, 700, 1301)]
    texts = [texts[0] + shared, texts[2][:333] + shared + texts[2][333:], shared[5:120], texts[3], texts[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeated_text.cut_repeated_text(docs, 100).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in rows} == {
        0: [(149, 409)], 1: [(333, 593)], 2: [(0, 115)], 3: [], 4: []}


def test_documents_of_long_regular_words_are_not_linked(spark):
    word = "a"
    while len(word) < 1024:                       # each half the opposite of the other
        word += word.translate(str.maketrans("ab", "ba"))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word)]
    groups = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in groups} == {1: 1, 2: 2, 3: 1}
