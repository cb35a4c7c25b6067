"""Suffix arrays by induced sorting, and common prefixes, in whole-array numpy steps."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array in sorted order; a prefix sorts first.

    Suffixes are classified as smaller or larger than the one after them. Those that begin
    a rise are sorted by the substrings between them, and two passes over the buckets of
    first bytes induce the order of all others from theirs.
    """
    text = np.zeros(len(data) + 1, dtype=np.int16)      # ends with a letter below all others
    text[:-1] = data
    text[:-1] += 1
    n = len(text)
    # A suffix rises if the next letter that differs from its first is larger.
    change = np.flatnonzero(text[:-1] != text[1:])
    rising = np.ones(n, dtype=bool)
    rising[:-1] = np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1))
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    leftmost = leftmost[_suffix_order(_substring_names(text, leftmost))]

    sizes = np.bincount(text, minlength=257)
    ends = np.cumsum(sizes)
    order = np.full(n, -1, dtype=np.int32)
    letters = text[leftmost]
    counts = np.bincount(letters, minlength=257)
    tails = ends - counts
    by_letter = np.argsort(letters, kind="stable")
    order[tails[letters[by_letter]] + _within(counts)] = leftmost[by_letter]

    falling = ~rising
    heads = ends - sizes                                 # next free place for falling suffixes
    for letter in np.flatnonzero(sizes):
        done = ends[letter] - sizes[letter]
        while done < heads[letter]:
            batch = order[done:heads[letter]]
            done = heads[letter]
            _induce(text, order, batch, falling, heads, 1)
        _induce(text, order, order[tails[letter]:ends[letter]], falling, heads, 1)

    falling_ends = heads
    heads = ends - 1                                     # and for rising ones, from the end
    for letter in np.flatnonzero(sizes)[::-1]:
        done = ends[letter] - 1
        while done > heads[letter]:
            batch = order[heads[letter] + 1:done + 1][::-1]
            done = heads[letter]
            _induce(text, order, batch, rising, heads, -1)
        _induce(text, order, order[ends[letter] - sizes[letter]:falling_ends[letter]][::-1],
                rising, heads, -1)
    return order[1:]


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. within each group, for groups of the given sizes laid end to end."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def _induce(text: np.ndarray, order: np.ndarray, batch: np.ndarray, wanted: np.ndarray,
            heads: np.ndarray, step: int) -> None:
    """Put the suffixes one letter longer than those of the batch next in their buckets."""
    longer = batch[batch > 0] - 1
    longer = longer[wanted[longer]]
    if not len(longer):
        return
    letters = text[longer]
    by_letter = np.argsort(letters.astype(np.int16), kind="stable")
    counts = np.bincount(letters, minlength=257)
    order[heads[letters[by_letter]] + step * _within(counts)] = longer[by_letter]
    heads += step * counts


def _substring_names(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rank of the substring from each start to the next one, both included.

    Seven letters at a time are packed into one number. Letters after the end count as
    larger than any: where one substring begins another, the longer one falls sooner.
    """
    ends = np.append(starts[1:], len(text) - 1)
    names = np.zeros(len(starts), dtype=np.int64)
    open_ = np.arange(len(starts))
    at = 0
    while len(open_):
        key = np.zeros(len(open_), dtype=np.int64)
        for k in range(at, at + 7):
            place = starts[open_] + k
            letter = text[np.minimum(place, len(text) - 1)]
            key = key << 9 | np.where(place <= ends[open_], letter, 511)
        part = np.zeros(len(starts), dtype=np.int64)
        part[open_] = np.unique(key, return_inverse=True)[1]
        names = np.unique(names * (int(part.max()) + 1) + part, return_inverse=True)[1]
        at += 7
        open_ = open_[starts[open_] + at <= ends[open_]]
    return names


def _suffix_order(names: np.ndarray, step: int = 1) -> np.ndarray:
    """Order of the suffixes of a sequence of names, whose first ``step`` names are ranked.

    Renames pairs of names and sorts the renamed sequence the same way, until all differ.
    """
    count = int(names.max()) + 1 if len(names) else 0
    if count == len(names):
        order = np.empty(count, dtype=np.int64)
        order[names] = np.arange(count)
        return order
    after = np.zeros(len(names), dtype=np.int64)
    after[:-step] = names[step:] + 1
    return _suffix_order(np.unique(names * (count + 1) + after, return_inverse=True)[1], 2 * step)


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix by its start, the length it shares with the one sorted before it.

    Where the letters before both are equal, the length is one less than that of the suffix
    before. Only the others are compared, eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, -1, dtype=np.int32)
    before[order[1:]] = order[:-1]
    own = np.arange(n, dtype=np.int32)
    previous = (own > 0) & (before > 0) & (data[own - 1] == data[np.maximum(before - 1, 0)])
    compare = np.flatnonzero(~previous)
    padded = np.zeros(n + 16, dtype=np.uint8)
    padded[:n] = data
    words = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (n + 8, 8), (1, 1))
    length = np.zeros(n, dtype=np.int32)
    left = compare[before[compare] >= 0]
    while len(left):
        a, b = left + length[left], before[left] + length[left]
        room = n - np.maximum(a, b)
        equal = words[np.minimum(a, n)] == words[np.minimum(b, n)]
        same = np.minimum(np.where(equal.all(axis=1), 8, equal.argmin(axis=1)), room)
        length[left] += same
        left = left[same == 8]
    last = np.maximum.accumulate(np.where(previous, 0, own))
    return np.where(previous, np.maximum(length[last] - (own - last), 0), length)
