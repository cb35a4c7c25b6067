"""Hashes of substrings, words and shingles for whole Arrow batches of text at once.

A batch's strings already lie end to end in one Arrow buffer. The functions here work on
that buffer as a numpy byte array, so their cost per document is a few array slots and
not a Python loop. Every hash has 64 bits and depends on the bytes alone, never on the
process, so values from different tasks can be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# One fixed random 64-bit value for each byte.
BYTE_VALUES = np.random.RandomState(7).randint(0, 1 << 32, (2, 256)).astype(np.uint64)
BYTE_VALUES = BYTE_VALUES[0] << np.uint64(32) | BYTE_VALUES[1]

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    key = int(base)
    if key not in _powers or len(_powers[key]) < n:
        filled = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        filled[0] = 1
        _powers[key] = np.multiply.accumulate(filled)
    return _powers[key][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of x over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SubstringHashes:
    """Hashes of any substrings of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(BASE_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every window of that length, by its start."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[:-length or None])


def text_blocks(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of rows of at most ``most_bytes`` together.

    A longer text makes a block of its own. Nulls count as empty. Row ``first + i`` has
    the bytes from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)
    bounds = bounds[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words: runs of bytes that the table ``inside`` marks. A word
    never goes on from one text into the next."""
    part = np.zeros(len(data) + 1, dtype=bool)
    part[:-1] = inside[data]
    before, after = np.zeros_like(part), np.zeros_like(part)
    before[1:], after[:-1] = part[:-1], part[1:]
    before[bounds] = False
    after[bounds - 1] = False
    return np.flatnonzero(part & ~before), np.flatnonzero(part & ~after) + 1


LONG_WORD = 48
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word ``data[start:end]``, eight bytes at a time.

    Each step spreads what it has read over all bits, so words of a regular pattern don't
    meet, as they can in hashes that add up letters times powers.
    """
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:-8] = data
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) * BASE)
    open_ = np.flatnonzero((left > 0) & (left <= LONG_WORD))
    at = 0
    while len(open_):
        rest = left[open_] - at
        read = eight[starts[open_] + at] & _LOW_BYTES[np.minimum(rest, 8)]
        out[open_] = mix((out[open_] ^ read) * BASE + np.uint64(1))
        open_, at = open_[rest > 8], at + 8
    for i in np.flatnonzero(left > LONG_WORD):
        digest = blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: (hashes, bounds), sorted within a text.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle has its whole word sequence as its one shingle; a
    text without words has none.
    """
    texts = len(bounds) - 1
    starts, ends = word_spans(data, bounds, ~SPACES)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(texts + 1, dtype=np.int64)
    word = word_hashes(LOWER[data], starts, ends)
    first = np.searchsorted(starts, bounds)        # of each text, in words
    count = np.diff(first)
    shingles = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    at = np.cumsum(shingles) - shingles
    begin = np.repeat(first[:-1] - at, shingles) + np.arange(int(shingles.sum()))
    owner = np.repeat(np.arange(texts), shingles)
    length = np.minimum(count, words)[owner]
    value = np.zeros(len(begin), dtype=np.uint64)
    for k in range(words):
        inside = k < length
        step = word[np.minimum(begin + k, len(word) - 1)]
        value = np.where(inside, mix(value * BASE + step + np.uint64(k + 1)), value)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value, np.searchsorted(owner, np.arange(texts + 1))
