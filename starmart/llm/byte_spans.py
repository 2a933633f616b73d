"""Hash any span of a text in constant time, for whole Arrow columns at once.

A column's UTF-8 bytes are taken in slices of whole documents.  Prefix sums of a polynomial over the
bytes (modulo 2**64, each byte value standing for a random number) give the hash of every span with a
subtraction and a multiplication, so words, shingles and long windows are hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

#: White space that ends a word: space and the control characters from tab to carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

SLICE_BYTES = 1 << 18
#: Bytes from which a span's own bytes decide whether it equals another.
LONG_SPAN = 512


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``base`` and of its inverse modulo 2**64."""
    def run(b: int) -> np.ndarray:
        steps = np.full(length, b, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return run(base), run(pow(base, -1, 1 << 64))


class SpanHasher:
    """Hashes of spans of one byte array; ``seed`` picks one of many independent hashes."""

    def __init__(self, data: np.ndarray, seed: int = 1):
        self._data = data
        rng = np.random.default_rng(seed)
        values = rng.integers(0, 1 << 64, 256, dtype=np.uint64)
        base = int(rng.integers(0, 1 << 61)) * 8 + 5
        length = 1 << max(SLICE_BYTES.bit_length(), (len(data) + 1).bit_length())
        powers, self._inverse = _powers(base, length)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of ``data[start:end]`` for each pair of positions."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def contents(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """As ``spans``, but long spans are hashed from their bytes.

        Sums modulo 2**64 are equal for certain different strings of 1024 bytes and more, whatever the seed.
        """
        hashes = self.spans(start, end)
        for i in np.flatnonzero(end - start > LONG_SPAN).tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(self._data[start[i]: end[i]])
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes, by its first position."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields the index of the first row, the bytes of the run and the offsets of its texts in them
    (one more than there are texts).  A NULL is an empty text; a longer text is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word in a run of texts; no word crosses two texts."""
    inside = ~WHITE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, side="right") - 1
