"""Token counts of texts under a SentencePiece BPE model, without encoding each text.

No piece of such a model spans the border before a space, so a text's tokens are the sum
over its pre-tokens, each a space and what follows up to the next one. Counting looks up
pre-token lengths in two tiers: a compact table of frequent pre-tokens, broadcast once,
and a cache in each worker that encodes what the table lacks. Nothing is shuffled.

The frequent pre-tokens are the model's own whole-word pieces: its training made them
pieces because they are frequent. The table is thus bounded by the vocabulary and needs
no pass over the corpus; it changes the speed only, never a count.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.batches import document_batches
from castlake.llm.tokenizer_files import tokenizer_bytes

# The model writes a space as this character; in a text it means the same as a space.
SPACE_MARK = "▁"
# Pre-token lengths a worker remembers before it starts afresh, and their longest text.
CACHED_PRETOKENS = 1_000_000
LONGEST_CACHED_PRETOKEN = 64


def _load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def frequent_lengths(model: bytes) -> bytes:
    """Token counts of the model's whole-word pieces: newline-joined words, then one byte
    for each count. Raises if a piece of the model spans the border before a space."""
    processor = _load(model)
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
        raise ValueError("a piece of this model goes on after a space; counts would not add up")
    words = [piece[1:] for piece in pieces
             if piece[0] == SPACE_MARK and piece[1:].strip(SPACE_MARK + "\n") and piece[1] != SPACE_MARK]
    counts = bytes(map(len, processor.encode(words, num_threads=1)))
    joined = "\n".join(words).encode()
    return struct.pack("<I", len(joined)) + joined + counts


class PretokenLengths(dict):
    """Tokens of each pre-token, by its text without the leading space."""

    def __init__(self, model: bytes, frequent: bytes):
        size = struct.unpack_from("<I", frequent)[0]
        words = frequent[4:4 + size].decode().split("\n") if size else []
        super().__init__(zip(words, frequent[4 + size:], strict=True))
        self.frequent = dict(self)
        self.encode = _load(model).encode
        self.letter = len(self.encode("a"))

    def __missing__(self, word: str) -> int:
        if word.strip(" "):
            count = len(self.encode(word))    # the model puts a space before the word itself
        else:                                 # spaces alone, after a word
            count = len(self.encode("a " + word)) - self.letter
        if len(word) <= LONGEST_CACHED_PRETOKEN:
            if len(self) >= CACHED_PRETOKENS:
                self.clear()
                self.update(self.frequent)
            self[word] = count
        return count

    def total(self, text: str) -> int:
        """Tokens of a whole text. Runs of spaces belong to the word after them."""
        if not text:
            return 0
        if SPACE_MARK in text:
            text = text.replace(SPACE_MARK, " ")
        words = text.split(" ")
        if "" in words:
            words = _join_runs(words)
        return sum(map(self.__getitem__, words))


def _join_runs(words: list[str]) -> list[str]:
    """Put the spaces of a run back before the word that ends it."""
    out, run = [], ""
    for word in words[:-1]:
        if word:
            out.append(run + word)
            run = ""
        else:
            run += " "
    return [*out, run + words[-1]]


@lru_cache(maxsize=2)
def _lengths(model: bytes, frequent: bytes) -> PretokenLengths:
    return PretokenLengths(model, frequent)


def count_tokens(docs: DataFrame, text: str = "text", n_tokens: str = "n_tokens",
                 model_file: str = "piece_bpe_32k.model",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``n_tokens``: the tokens of ``text`` as the model's library counts them, without
    begin or end tokens. Nulls count as empty, and empty texts have 0. Other columns pass
    through; a column already named ``n_tokens`` is replaced."""
    document_batches(docs.sparkSession)
    model = tokenizer_bytes(model_file, tokenizer_dir)
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_lengths(model)))
    docs = docs.drop(n_tokens)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _lengths(*shared.value).total
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(text)).to_pylist()
            counts = pa.array([total(value or "") for value in values], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts],
                                             names=[*batch.schema.names, n_tokens])

    return docs.mapInArrow(count, docs.withColumn(n_tokens, F.lit(None).cast("long")).schema)
