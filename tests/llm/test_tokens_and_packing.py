"""Token ids, token counts and packed sequences against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
from array import array

import pytest

from castlake.llm import byte_bpe, packing, token_counts
from castlake.llm.tokenizer_files import tokenizer_bytes

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ALPHABETS = ["abc", "aab ", "the re in er on", "  \n\t", "éñü中文字😀", "0123½ ", "a  b\n", "▁ a", "<s> </s>",
             "<|endoftext|> "]
SCHEMA = "doc_id long, text string, source string, ids string, n_tokens string"   # with clashing names


def _texts(seed, count):
    draw = random.Random(seed)
    return [None, "", " ", "a" * 5000, "long text, " * 2000] + [
        "".join(draw.choice(letters) for _ in range(draw.randint(1, 60)))
        for letters in (draw.choice(ALPHABETS) for _ in range(count))]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, draw, "x", "y") for i, (t, draw) in enumerate(
        zip(texts, ["web", "web", "books", None] * len(texts), strict=False))], SCHEMA)


def test_byte_bpe_equals_merging_and_decodes_to_the_text(spark):
    import tiktoken

    tokens = byte_bpe.read_ranks(tokenizer_bytes("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PIECE_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    texts = _texts(1, 400)
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(_docs(spark, texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert list(array("I", row.ids)) == library.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    assert byte_bpe.encode_texts(_docs(spark, [])).count() == 0


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes("piece_bpe_32k.model"))
    texts = _texts(2, 600)
    rows = token_counts.count_tokens(_docs(spark, texts)).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {
        i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(_docs(spark, [])).count() == 0


@pytest.mark.parametrize("mixture", [None, {"books": 3.0, "web": 1.0}])
def test_packing_places_every_token_once(spark, mixture):
    import tokenizers

    library = tokenizers.Tokenizer.from_str(tokenizer_bytes("byte_bpe_50k.json").decode())
    texts = _texts(3, 150)
    pieces = packing.pack(_docs(spark, texts), sequence=64, window_sequences=4, mixture=mixture).collect()
    ids, places = {}, set()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = ids.setdefault(p.doc_id, [])
        assert (p.start, p.length) == (len(own), len(p.ids) // 4)
        own += array("I", p.ids)
        places |= {p.sequence_id * 64 + p.offset + k for k in range(p.length)}
        assert p.offset + p.length <= 64
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert places == set(range(sum(map(len, ids.values()))))
    assert packing.pack(_docs(spark, [])).count() == 0


def test_windows_keep_the_mixture_until_a_source_runs_dry():
    stretches = packing.plan_stretches([6000, 2000, 8000], [0.5, 0.25, 0.25], 400)
    first = stretches[0]
    for queue, share in enumerate([200, 100, 100]):
        for window in range(first.windows):
            assert abs(first.served(queue, window + 1) - first.served(queue, window) - share) <= 1
    assert sum(s.bounds[-1] for s in stretches) == 16000


def test_many_small_sources_are_spread_over_all_windows(spark, monkeypatch):
    monkeypatch.setattr(packing, "MOST_QUEUES", 4)
    # Sorted by source, so that table order would bring one source after the other.
    rows = [(i, f"word {i} and some more", f"s{i // 320}") for i in range(3200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(2)
    pieces = packing.pack(docs, sequence=64, window_sequences=4).select("doc_id", "sequence_id").collect()
    last = max(p.sequence_id for p in pieces)
    for tenth in range(10):
        found = {p.doc_id // 320 for p in pieces if tenth * last <= 10 * p.sequence_id <= (tenth + 1) * last}
        assert found == set(range(10))
    assert {p.doc_id for p in pieces} == set(range(3200))
