"""Vectorised word splitting and hashing of Arrow string columns.

Texts are read as UTF-8 bytes, many documents at a time, so no Python string is
made per word.  Only ASCII letters change case and only ASCII bytes separate
words, so multi-byte characters always stay whole.

Hashes are 64 bits wide.  Two different words or word runs share one with a
chance of about 1 in 10^19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer document is taken alone.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C13)
_MASK = (1 << 64) - 1
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, _MASK, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is False for bytes in the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


#: Words are runs of anything but the ASCII space and the control characters tab to carriage return.
SPACED = separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of digits, ASCII letters and non-ASCII characters, after lower-casing.
ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive documents: ``hashes[bounds[i]:bounds[i + 1]]`` are those of row ``first + i``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def _powers(n: int, base: np.uint64) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Splitter:
    """Splits Arrow string arrays into hashed words, a bounded number of bytes at a time."""

    def __init__(self, word_bytes: np.ndarray, lower: bool = True):
        self.word_bytes = word_bytes
        self.lower = lower
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = _powers(n, _BASE), _powers(n, _INVERSE)

    def split(self, texts: pa.Array) -> Iterator[Words]:
        """Words of every row, in order; a null text has none."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
            last = min(last, len(texts))
            yield self._slice(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
            first = last

    def _slice(self, first: int, offsets: np.ndarray, data: np.ndarray) -> Words:
        n = len(data)
        self._grow(n + 1)
        data = _LOWER[data] if self.lower else data
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = self.word_bytes[data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        starts[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * self.up[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.down[starts])
        return Words(first, np.searchsorted(starts, offsets), hashes, starts, ends, data)


def positions(words: Words, size: int) -> np.ndarray:
    """For every run that :func:`windows` returns, the index of its first word."""
    return _runs(words, size)[0]


def _runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    return np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs), bounds


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and each document's bounds in them.

    A document with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(words.bounds)
    at, bounds = _runs(words, size)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + padded[at + k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[i])
        for h in words.hashes[words.bounds[i] : words.bounds[i + 1]]:
            value = np.uint64((int(value) * int(_BASE) + int(h)) & _MASK)
        total[bounds[i]] = value
    return mix(total), bounds
