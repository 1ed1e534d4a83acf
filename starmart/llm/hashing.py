"""Word hashes of whole Arrow columns of text, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random value per byte; capital ASCII letters share those of small ones.
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
#: Texts are hashed in pieces of about this many bytes, however long they are.
PIECE = 1 << 19


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def slices(texts: pa.Array, size: int = 2 * PIECE) -> Iterator[pa.Array]:
    """A column in runs of whole texts of about ``size`` bytes, so that only one run's hashes are in memory."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    row = 0
    while row < len(texts):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts[row:stop]
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column end to end, and where each text begins and ends. Nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, in order, and the index of each text's first word (plus the end).

    Words are separated by ASCII white space; A-Z count as a-z.
    """
    data, bounds = text_bytes(texts)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, np.searchsorted(starts, starts[first] + PIECE))
        low = starts[first]
        values = _VALUES[data[low : stops[last - 1]]]
        powers = _powers(len(values), _FACTOR)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=sums[1:])
        a, b = starts[first:last] - low, stops[first:last] - low
        hashes[first:last] = (sums[b] - sums[a]) * _powers(len(values), _INVERSE)[a]
        first = last
    return mix(hashes), np.searchsorted(starts, bounds)


_TABLES: dict[int, np.ndarray] = {}


def _powers(n: int, factor: int) -> np.ndarray:
    """The first n powers modulo 2**64; only tables of usual length are kept."""
    table = _TABLES.get(factor)
    if table is None or len(table) < n:
        table = np.full(max(n, 2 * PIECE), factor, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if len(table) <= 4 * PIECE:
            _TABLES[factor] = table
    return table[:n]
