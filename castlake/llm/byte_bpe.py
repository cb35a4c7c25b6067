"""Byte-level BPE: token ids of every text, and the texts back from the ids.

A text is split by the tokenizer's pattern. Within a piece the encoder looks up, for each
position, the longest token that starts there, and walks from token to token. Two tokens
may follow each other only if merging their bytes anew would give the same two tokens;
where no token fits, the walk steps back to a shorter one and never enters a dead position
twice. The result equals the merge-by-merge encoding, in time linear in the piece.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.batches import document_batches
from castlake.llm.tokenizer_files import tokenizer_bytes

# Split pattern that belongs to the rank files of this vocabulary.
PIECE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Encoded pieces and checked token pairs a worker remembers before it starts afresh.
CACHED_PIECES = 400_000
CACHED_PAIRS = 200_000
LONGEST_CACHED_PIECE = 64


def read_ranks(content: bytes) -> list[bytes]:
    """Tokens by rank from a rank file: one base64 token and its rank on each line."""
    ranks = {int(rank): base64.b64decode(token)
             for token, rank in (line.split() for line in content.splitlines() if line)}
    return [ranks[i] for i in range(len(ranks))]


class BytePairCodec:
    """Encodes byte strings to ranks and back. Tokens are held as Latin-1 text."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {token.decode("latin-1"): i for i, token in enumerate(tokens)}
        self.text = list(self.rank)
        self.length = [len(token) for token in tokens]
        self.shorter = [self._shorter(text) for text in self.text]
        self.pairs: dict[tuple[int, int], bool] = {}
        self.left, self.right = list(range(len(tokens))), list(range(len(tokens)))
        for i, text in enumerate(self.text):
            if len(text) > 1:
                self.left[i], self.right[i] = self._halves(i, text)
        self.finder = ahocorasick.Automaton()
        for i, text in enumerate(self.text):
            self.finder.add_word(text, i)
        self.finder.make_automaton()

    def _shorter(self, text: str) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        for end in range(len(text) - 1, 0, -1):
            if text[:end] in self.rank:
                return self.rank[text[:end]]
        return -1

    def _halves(self, token: int, text: str) -> tuple[int, int]:
        """The two tokens whose merge made this one, or twice itself for a token that no
        merge can reach."""
        for cut in range(1, len(text)):
            left, right = self.rank.get(text[:cut], token), self.rank.get(text[cut:], token)
            if left < token and right < token and self._stay_apart(left, right, token):
                return left, right
        return token, token

    def _stay_apart(self, a: int, b: int, below: int) -> bool:
        """Whether no merge of a rank under ``below`` joins bytes of a with bytes of b.

        Undoes the merges inside both tokens from the last to the first. If the two tokens
        at the border could merge before the merge that was undone, they would have.
        """
        while True:
            joined = self.rank.get(self.text[a] + self.text[b])
            if joined is not None and joined < below:
                return False
            a_whole, b_whole = self.left[a] == a, self.left[b] == b
            if a_whole and b_whole:
                return True
            if not a_whole and (a > b or b_whole):
                below, a = a, self.right[a]
            else:
                below, b = b + 1, self.left[b]

    def _adjacent(self, a: int, b: int) -> bool:
        fits = self.pairs.get((a, b))
        if fits is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            fits = self.pairs[a, b] = self._stay_apart(a, b, len(self.tokens))
        return fits

    def encode(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        if text in self.rank:
            return [self.rank[text]]
        longest, length = [0] * len(text), self.length
        for end, token in self.finder.iter(text):
            longest[end + 1 - length[token]] = token   # later ends are longer matches
        dead = bytearray(len(text) + 1)
        out: list[int] = []
        at, token = 0, longest[0] if text else -1
        while at < len(text):
            end = at + length[token]
            if not dead[end] and (not out or self._adjacent(out[-1], token)):
                out.append(token)
                at = end
                token = longest[at] if at < len(text) else -1
                continue
            token = self.shorter[token]
            while token < 0:
                dead[at] = 1
                token = out.pop()
                at -= length[token]
                token = self.shorter[token]
        return out

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EncodedPieces(dict):
    """Token ids of text pieces as native unsigned 32-bit integers, encoded on first use."""

    def __init__(self, codec: BytePairCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.codec.encode(piece.encode())).tobytes()
        if len(piece) <= LONGEST_CACHED_PIECE:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _pieces(content: bytes) -> EncodedPieces:
    return EncodedPieces(BytePairCodec(read_ranks(content)))


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "ids",
                 ranks_file: str = "byte_bpe_50k.tiktoken",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    Nulls count as empty, and empty texts have no ids. Special tokens are never produced.
    Every other column passes through; a column already named ``ids`` is replaced. No
    shuffle: each task encodes the rows it reads, with memory bounded by one Arrow batch
    and the worker's cache.
    """
    document_batches(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_bytes(ranks_file, tokenizer_dir))
    docs = docs.drop(ids) if ids != text else docs

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = _pieces(content.value), regex.compile(PIECE_PATTERN).findall
        for batch in batches:
            out = [b"".join(map(pieces.__getitem__, split(value or "")))
                   for value in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())],
                                             names=[*batch.schema.names, ids])

    schema = docs.withColumn(ids, F.lit(None).cast("binary")).schema
    return docs.mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, ids: str = "ids", text: str = "decoded",
               ranks_file: str = "byte_bpe_50k.tiktoken",
               tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``text``: the bytes that the token ids stand for. Null ids give no bytes."""
    document_batches(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_bytes(ranks_file, tokenizer_dir))
    docs = docs.drop(text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _pieces(content.value).codec
        for batch in batches:
            out = [codec.decode(array("I", value or b""))
                   for value in batch.column(batch.schema.get_field_index(ids)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())],
                                             names=[*batch.schema.names, text])

    schema = docs.withColumn(text, F.lit(None).cast("binary")).schema
    return docs.mapInArrow(decode, schema)
