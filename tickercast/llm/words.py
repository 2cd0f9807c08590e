"""Words and word windows of whole batches of texts as NumPy hash arrays.

A word is a maximal run of characters other than the space and the ASCII
controls 0x09 to 0x0D. Those separators are single bytes in UTF-8, so words are
found and hashed on the raw bytes of an Arrow string column without making one
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Odd multipliers of the byte hash and of the word-window hash.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BYTE_BASE, _BLOCK)
_INVERSES = _powers(pow(_BYTE_BASE, -1, 1 << 64), _BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class TextBytes:
    """The UTF-8 bytes of several texts, one after the other; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_bytes(column: pa.Array) -> TextBytes:
    """The bytes of a string column; a null text has none."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return TextBytes(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return TextBytes(raw[ends[0]:ends[-1]], ends - ends[0])


def slices(column: pa.Array, max_bytes: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of whole texts holding about max_bytes each, to bound the arrays made per byte."""
    ends = text_bytes(column).offsets
    row = 0
    while row < len(ends) - 1:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1)
        yield row, stop
        row = stop


def is_separator(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return _SEPARATOR[data]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A to Z in lower case and everything else unchanged."""
    return _LOWER[data]


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; the ranges are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    powers, inverses = _POWERS, _INVERSES
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        length = int(ends[last - 1]) - base
        if length > len(powers):
            powers = _powers(_BYTE_BASE, length)
            inverses = _powers(pow(_BYTE_BASE, -1, 1 << 64), length)
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum((data[base:base + length].astype(np.uint64) + np.uint64(1)) * powers[:length], out=sums[1:])
        lo, hi = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[hi] - sums[lo]) * inverses[np.minimum(lo, length - 1)] if length else 0
        first = last
    return mix(out)


@dataclass
class Words:
    """The words of several texts in order: words of text i are first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(texts: TextBytes, lower: bool = False) -> Words:
    """All words of the texts with their hashes and byte positions; lower folds A to Z first."""
    data = lower_ascii(texts.data) if lower else texts.data
    inside = ~_SEPARATOR[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(segment_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, texts.offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive entries, also runs that cross from one text into the next."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    total, covered = None, 0
    part, length = hashes, 1
    while True:
        if size & length:
            n = len(hashes) - covered - length + 1
            scale = np.uint64(pow(_WINDOW_BASE, covered, 1 << 64))
            shifted = part[covered:covered + n] * scale
            total = shifted if total is None else total[:n] + shifted
            covered += length
        if length * 2 > size:
            return mix(total)
        part = part[:-length] + part[length:] * np.uint64(pow(_WINDOW_BASE, length, 1 << 64))
        length *= 2


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Whether the window that starts at each word position lies within one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    last = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(n) + size <= last[:n]


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring offsets."""
    totals = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=totals[1:])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def repeated_values(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values that occur at least twice."""
    ordered = np.sort(values)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value occurs in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def covered_by_windows(starts: np.ndarray, size: int) -> np.ndarray:
    """Which of len(starts) + size - 1 positions lie in a window whose start is marked."""
    steps = np.zeros(len(starts) + size, dtype=np.int32)
    steps[:len(starts)] += starts
    steps[size:] -= starts
    return np.cumsum(steps)[:-1] > 0


def join_words(texts: TextBytes, words: Words, kept: np.ndarray) -> pa.Array:
    """Each text as its kept words joined by single spaces."""
    chosen = np.flatnonzero(kept)
    owner = words.text_of[chosen]
    followed = np.zeros(len(chosen), dtype=np.int64)
    followed[:-1] = owner[1:] == owner[:-1]
    starts, ends = words.starts[chosen], words.ends[chosen]
    steps = np.zeros(len(texts.data) + 1, dtype=np.int8)
    steps[starts] += 1
    steps[ends + followed] -= 1
    inside = np.cumsum(steps[:-1], dtype=np.int8) > 0
    data = texts.data.copy()
    data[ends[followed == 1]] = 0x20
    offsets = np.zeros(len(texts) + 1, dtype=np.int32)
    np.cumsum(sums_per_text(inside, texts.offsets), out=offsets[1:])
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
