"""Toxicity, page extraction, nearest neighbours and sharding on small rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from castlake.llm import html_text, nearest, sharding, toxicity

# Made-up training texts for the test; "blarg" and "snork" stand for offensive words.
PLAIN = "the a of in on rain sun tree house river stone walk talk green blue seven old new".split()


def _labelled(count, seed=0):
    draw = random.Random(seed)
    texts, marks = [], []
    for i in range(count):
        words = draw.choices(PLAIN, k=draw.randint(5, 60))
        if i % 3 == 0:
            words.insert(draw.randrange(len(words)), draw.choice(["blarg", "snork"]))
        texts.append(" ".join(words))
        marks.append(int(i % 3 == 0))
    return texts, marks


def test_toxicity_on_held_out_texts_and_unseen_spellings():
    model = toxicity.train(*_labelled(400))
    score = model.scorer()
    texts, marks = _labelled(300, seed=1)
    found = score(texts) >= 0.5
    assert np.mean(found == np.array(marks, dtype=bool)) > 0.98
    assert score(["old blargs walk", "the snorky house"]).min() > score(["the old house"])[0]
    assert len(set(score([None, "", "?!"]))) == 1


def test_toxicity_scores_keep_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "s"), (None, "blarg", "s"), (1, "the sun", "s")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels.limit(0))).count() == 0


def test_main_text_of_pages(spark):
    pages = {
        "article": ("<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>T &amp; U</h1>"
                    "<p><b>One\n two<br>three<p>F&eacute;te<script>x('</p>')</script><div class=ad>Buy</div>"
                    "</article><footer>&copy; me</footer>", "T & U\nOne two three\nFéte"),
        "comments": ("<div id='header'>Site</div><div class='entry-content'><p>Text.</p></div>"
                     "<div class='comments'><p>First!</p></div><form>Mail<input></form>", "Text."),
        "open head": ("<head><title>Site</title><style>p {}</style><body><article><p>One two three."
                      "</article>", "One two three."),
        "cut": ("<article><p>Start of &amp", "Start of &"), "empty": ("", ""), "null": (None, ""),
    }
    rows = spark.createDataFrame([(k, v[0], 1) for k, v in pages.items()], "url string, html string, text int")
    found = html_text.extract_main_text(rows, html_text.default_model())
    assert {r.url: r.text for r in found.collect()} == {k: v[1] for k, v in pages.items()}
    assert html_text.extract_main_text(rows.limit(0), html_text.default_model()).count() == 0


def test_page_model_on_held_out_layouts():
    model, tree = html_text.default_model(), html_text.Tree([], [], [], [])
    for i, page in enumerate(html_text.training_pages(150, seed=77)):
        html_text.read_page(tree, i, page)
    assert np.mean((model.marginals(tree)[0] > 0.5) == np.array(tree.labels)) > 0.97


def test_tree_messages_equal_summing_over_all_labels():
    tree = html_text.Tree([-1, 0, 0, 1, 1], [[i] for i in range(5)], [], [0] * 5)
    draw = np.random.RandomState(3)
    model = html_text.TreeModel(draw.normal(size=html_text.FEATURES), draw.normal(size=(2, 2)))
    total, content = 0.0, np.zeros(5)
    for code in range(32):
        label = [code >> i & 1 for i in range(5)]
        weight = np.exp(sum(model.features[i] for i in range(5) if label[i])
                        + sum(model.pairs[label[p], label[i]] for i, p in enumerate(tree.parents) if p >= 0))
        total += weight
        content += weight * np.array(label)
    assert np.allclose(model.marginals(tree)[0], content / total)


def test_nearest_neighbours_against_brute_force(spark):
    draw = np.random.RandomState(5)
    vectors = draw.normal(size=(600, 16))
    vectors[100:140] = vectors[0]                                    # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [0.0] * 16), (951, [float("nan")] * 16), (952, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        score = np.round(units @ units[query], 12)
        score[query] = -9
        want = np.lexsort((np.arange(600), -score))[:5].tolist()
        own = [r for r in found if r.query_id == query]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - units[query] @ units[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(want))
        if query in (0, 100):
            assert [r.vec_id for r in own] == want
    assert len(found) == 60 and hits >= 54
    assert nearest.nearest(table.limit(0), "true").count() == 0
    assert nearest.nearest(table.where("vec_id < 3"), "true").count() == 6


def test_near_copies_of_a_very_common_vector_find_it(spark):
    draw = np.random.RandomState(8)
    vectors = draw.normal(size=(1000, 16))
    vectors[:400] = vectors[0]
    vectors[400:600] = vectors[0] + 0.01 * draw.normal(size=(200, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = nearest.nearest(table, "vec_id between 400 and 599").collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = units[400:600] @ units.T
    score[np.arange(200), np.arange(400, 600)] = -9
    fifth = np.sort(score, axis=1)[:, -5]
    assert len(found) == 1000
    assert all(r.score > fifth[r.query_id - 400] - 1e-9 for r in found)


def test_hilbert_keys_step_to_neighbours():
    grid = np.arange(64)
    keys = nearest.hilbert_keys(grid % 8, grid // 8, 3)
    order = np.argsort(keys)
    assert sorted(keys) == list(range(64))
    assert np.all(np.abs(np.diff(order % 8)) + np.abs(np.diff(order // 8)) == 1)


def test_shards_are_even_and_keep_groups_together(spark):
    nodes = spark.range(1000).withColumnRenamed("id", "node")
    key = "case when node < 300 then 'hot' when node < 700 then concat('g', node div 4) end as key"
    links = nodes.selectExpr("node", key).where("key is not null")
    rows = sharding.assign_shards(nodes, links, 7).collect()
    assert sorted(r.node for r in rows) == list(range(1000))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    shards = {}
    for r in rows:
        if 300 <= r.node < 700:
            shards.setdefault(r.node // 4, set()).add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 20
    assert len({r.shard for r in rows if r.node < 300}) <= 4         # 2.1 shards' worth of rows
    assert sharding.assign_shards(nodes.limit(0), links.limit(0), 7).count() == 0
