"""Vectorized text primitives for Arrow batches.

Operators read texts as UTF-8 bytes of a whole slice of documents at once.
A slice holds a few megabytes, or one document if that is longer, so the
memory of a task does not depend on the number of documents in its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are processed at once.
SLICE_BYTES = 1 << 20

#: The bytes that separate words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets)`` for runs of texts of at most ``most`` bytes.

    ``data`` holds the bytes of texts ``first`` to ``last`` (exclusive) and
    ``offsets`` their bounds in it.  A null text counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    raw = column.buffers()[2]
    whole = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, last, whole[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last
    # Arrow keeps the memory of earlier batches; workers are reused, so other steps would run short of it.
    pa.default_memory_pool().release_unused()


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values in ``inside``, cut at ``offsets``."""
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    return (np.flatnonzero(inside & (cut[:-1] | ~before)), np.flatnonzero(inside & (cut[1:] | ~after)) + 1)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per text the index of its first word (one more entry than texts)."""
    starts, ends = spans(~SPACE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    if len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span; ``values`` are bytes or 64-bit hashes."""
    codes = _BYTE_CODES[values] if values.dtype == np.uint8 else values
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(values)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of the spans, equal for equal contents wherever they stand."""
    value = (prefix[ends] - prefix[starts]) * _power(_BASE_INVERSE, len(prefix))[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows of ``size`` items that lie within one text.

    ``first`` holds the index of each text's first item, with one more entry than texts.
    """
    owner_end = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(values)) + size <= owner_end)
    return starts, span_hash(rolling(values), starts, starts + size)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words with A-Z in lower case, and per text the index of its first.

    A text of fewer words has one shingle of all its words, a text without words none.
    """
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words = span_hash(rolling(data), starts, ends)
    counts = np.diff(first)
    total = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(total)])
    at = np.repeat(first[:-1] - bounds[:-1], total) + np.arange(bounds[-1])
    return span_hash(rolling(words), at, at + np.repeat(np.minimum(counts, size), total)), bounds
