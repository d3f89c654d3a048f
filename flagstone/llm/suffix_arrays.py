"""Suffix arrays of byte texts by induced sorting, and their permuted common prefixes, in NumPy.

Suffixes are classified as smaller (S) or larger (L) than their right neighbour.
The leftmost smaller ones are sorted by their substrings, named, and ranked
recursively; all others are induced from them in two linear sweeps over the first
bytes.  The string of names has too large an alphabet for sweeps byte by byte, so
its suffixes are ranked by doubling the compared length.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Mask of the suffixes that are smaller than the one to their right; the last is larger than nothing."""
    step = np.append(np.sign(text[1:].astype(np.int16) - text[:-1]), -1)
    changes = np.flatnonzero(step)
    return step[changes[np.searchsorted(changes, np.arange(len(text)))]] > 0


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sort all suffixes given the order of the leftmost smaller ones."""
    n = len(text)
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    order = np.full(n, -1, np.int64)

    first = text[leftmost]
    lms = np.split(leftmost[np.argsort(first, kind="stable")], np.cumsum(np.bincount(first, minlength=256))[:-1])

    def place(found: np.ndarray, free: np.ndarray, back: bool) -> None:
        letters = text[found]
        by_letter = np.argsort(letters, kind="stable")
        counts = np.bincount(letters, minlength=256)
        rank = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        sorted_letters = letters[by_letter]
        order[free[sorted_letters] - 1 - rank if back else free[sorted_letters] + rank] = found[by_letter]
        free += -counts if back else counts

    free = heads.copy()
    last = np.array([n - 1])
    place(last[~smaller[last]], free, False)
    for letter in np.flatnonzero(sizes):
        done = heads[letter]
        while done < free[letter]:
            wave = order[done : free[letter]] - 1
            done = free[letter]
            wave = wave[wave >= 0]
            place(wave[~smaller[wave]], free, False)
        before = lms[letter] - 1
        place(before[before >= 0], free, False)
    larger_end, free = free, ends.copy()
    place(last[smaller[last]], free, True)
    for letter in np.flatnonzero(sizes)[::-1]:
        done = ends[letter]
        while done > free[letter]:
            wave = order[free[letter] : done][::-1] - 1
            done = free[letter]
            wave = wave[wave >= 0]
            place(wave[smaller[wave]], free, True)
        wave = order[heads[letter] : larger_end[letter]][::-1] - 1
        wave = wave[wave >= 0]
        place(wave[smaller[wave]], free, True)
    return order


def _rank_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names."""
    n, width = len(names), 1
    order = np.argsort(names, kind="stable")
    keys, items, places, ranks = names[order], order, np.arange(n), np.zeros(n, np.int64)
    while len(items):
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[items] = places[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        # Suffixes that no other equals so far keep their place.
        open_ = ~(fresh & np.append(fresh[1:], True))
        items, places = items[open_], places[open_]
        keys = ranks[items] * (n + 1) + np.where(items + width < n, ranks[np.minimum(items + width, n - 1)] + 1, 0)
        by_key = np.argsort(keys, kind="stable")
        keys, items = keys[by_key], items[by_key]
        order[places] = items
        width *= 2
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (bytes) in ascending order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(text, smaller, leftmost)
    if not len(leftmost):
        return order
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ranked = order[is_leftmost[order]]
    # Equal substrings, up to and with the next leftmost smaller suffix's first byte, get equal names.
    lengths = np.diff(np.append(leftmost, len(text) - 1)) + 1
    index = np.searchsorted(leftmost, ranked)
    a, b = ranked[:-1], ranked[1:]
    same = lengths[index[:-1]] == lengths[index[1:]]
    open_, at = np.flatnonzero(same), 0
    while len(open_):
        open_ = open_[lengths[index[open_]] > at]
        differ = text[a[open_] + at] != text[b[open_] + at]
        same[open_[differ]] = False
        open_ = open_[~differ]
        at += 1
    names = np.zeros(len(leftmost), np.int64)
    names[index] = np.concatenate([[0], np.cumsum(~same)])
    return _induce(text, smaller, leftmost[_rank_names(names)])


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, longest: int | None = None) -> np.ndarray:
    """For each suffix, by position, the length it shares with the one before it in ``order``.

    Where the bytes to the left of both are equal, the length is one less than
    that of the position to the left; only the others are compared, at most
    ``longest`` bytes far if given, and so is every position in ``starts``.
    """
    n = len(text)
    longest = n if longest is None else longest
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    at = np.flatnonzero((before > 0) & (np.arange(n) > 0))
    fresh[at] = text[at - 1] != text[before[at] - 1]
    fresh[starts] = True
    at = np.flatnonzero(fresh)
    lengths = np.zeros(len(at), np.int64)
    padded = np.concatenate([text, np.zeros(longest + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    words = np.ascontiguousarray(words[: n + longest]).view(np.uint64).ravel()
    open_ = np.flatnonzero(before[at] >= 0)
    while len(open_) and lengths[open_[0]] < longest:
        i, j = at[open_] + lengths[open_], before[at[open_]] + lengths[open_]
        differ = words[i] ^ words[j]
        low = differ & (~differ + np.uint64(1))
        lengths[open_] += np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        open_ = open_[differ == 0]
    # Zero bytes at the end of the text must not match the padding after it.
    lengths = np.minimum(lengths, n - np.maximum(at, before[at]))
    source = np.cumsum(fresh) - 1
    return np.maximum(0, lengths[source] - (np.arange(n) - at[source]))
