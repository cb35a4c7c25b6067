"""The prefix trie against one built from nested lists."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from castlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def trie(turns, extra=()):
    """The expected rows, from all prefixes of all conversations."""
    talks = defaultdict(list)
    for conv in extra:
        talks[conv] = []
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    paths = {conv: tuple(t[2:] for t in sorted(rows)) for conv, rows in talks.items()}
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children),
                    len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# Made-up turns, few different ones so that conversations often begin alike.
def talks(seed, convs):
    draw = random.Random(seed)
    return [(conv, None if turn == 0 and conv % 7 == 0 else turn, draw.choice(["user", "assistant", None]),
             draw.choice(["hi", "héllo", "", None, "x" * 300]))
            for conv in range(convs) for turn in range(draw.randint(1, 7))]


@pytest.mark.parametrize("slots", [None, 1 << 15])
def test_equals_a_trie_built_in_memory(spark, monkeypatch, slots):
    if slots:                          # a sketch so small that it proves little
        monkeypatch.setattr(prefix_trie, "SLICE", 8)
        slots = 16
    turns = talks(1, 120)
    turns += [(500 + i, t, "user", "same") for i in range(60) for t in range(12)]       # copies
    turns += [(None, 1, "user", "lost"), (3, 2, "user", "hi"), (3, 2, "user", "hi"), (900, 0, "u", "ser"),
              (901, 0, "us", "er")] + [(902, t, "user", "long") for t in range(400)]
    rows = spark.createDataFrame([(*t, "n", 1) for t in turns], SCHEMA).repartition(5)
    more = spark.createDataFrame([(3,), (77777,), (77778,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(rows, more, slots)
    assert result(found) == trie(turns, [3, 77777, 77778])


def test_one_conversation_and_none(spark):
    turns = [(7, 1, "user", "a"), (7, 2, "user", "b")]
    found = prefix_trie.prefix_trie(spark.createDataFrame([(*t, "n", 1) for t in turns], SCHEMA))
    assert result(found) == trie(turns)
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
