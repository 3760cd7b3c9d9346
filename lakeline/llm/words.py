"""Hashing the words of whole Arrow text columns with numpy.

A word is a run of bytes other than space and the ASCII controls 9 to 13.  All
of those are single bytes in UTF-8, so words are found and hashed on the
column's buffer without creating a Python string for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = (32, *range(9, 14))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITE_SPACE)] = True

_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[list(WHITE_SPACE)] = 0
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]

# Bytes of text hashed at once; the temporary arrays take about 40 times that.
SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    h = h ^ (h >> np.uint64(29))
    h = h * _MIX
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's start (null: empty)."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes; a longer text comes alone."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word in ``raw``, and for each text the words before it."""
    inside = ~IS_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(raw)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, bounds)


def word_hashes(raw: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order (A-Z as a-z if ``lower``), and for
    each text the number of words before it (one more entry than texts)."""
    starts, counts = word_spans(raw, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    raw = raw[starts[0]:]
    starts = starts - starts[0]
    lengths = np.diff(np.append(starts, len(raw)))
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(raw), dtype=np.int64) - np.repeat(starts, lengths)
    values = (_LOWER_VALUES if lower else _VALUES)[raw] * powers[place]
    return mix(np.add.reduceat(values, starts)), counts


def hashed_texts(column: pa.Array, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash a text column slice by slice: first row, word hashes, word bounds."""
    raw, bounds = text_buffer(column)
    for first, last in slices(bounds):
        part = bounds[first:last + 1]
        yield first, *word_hashes(raw[part[0]:part[-1]], part - part[0], lower)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is
    one shingle, and one without words has none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    size_used = min(size, len(words))
    n = len(words) - size_used + 1
    total = np.full(n, size_used, np.uint64)
    for k in range(size_used):
        total = (total ^ words[k:k + n]) * _BASE
        total ^= total >> np.uint64(31)
    return np.unique(mix(total))
