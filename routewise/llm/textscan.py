"""Vectorised scanning of text columns inside Arrow batches.

A word is a run of characters other than space and U+0009 to U+000D. Words are
hashed with a polynomial over random 64-bit byte values, taken from running
sums over the whole buffer, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes scanned at once; a longer text is scanned in several windows.
WINDOW = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * STEP
    h = (h ^ (h >> np.uint64(29))) * BASE
    return h ^ (h >> np.uint64(32))


#: A random value for each byte; LOWER gives A-Z those of a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER = EXACT.copy()
LOWER[65:91] = EXACT[97:123]


class Powers:
    """Powers of BASE and of its inverse modulo 2**64, as many as were asked for."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, value in (("up", int(BASE)), ("down", pow(int(BASE), -1, 1 << 64))):
                steps = np.full(n, value, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and its n + 1 row offsets into them; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most: int = WINDOW) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most`` bytes of text each."""
    ends = buffers(batch.column(text))[1][1:]
    start = 0
    while start < len(batch):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def windows(data: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about WINDOW bytes that end where a segment does; ``breaks`` marks bytes outside segments."""
    start = 0
    while start < len(data):
        stop = min(start + WINDOW, len(data))
        if stop < len(data):
            after = np.flatnonzero(breaks[stop : stop + WINDOW])
            while not len(after) and stop < len(data):
                stop = min(stop + WINDOW, len(data))
                after = np.flatnonzero(breaks[stop : stop + WINDOW])
            stop = min(len(data), stop + int(after[0])) if len(after) else len(data)
        yield start, stop
        start = stop


def segments(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray, values: np.ndarray = EXACT):
    """Hashes, starts and ends of the runs of bytes without a break, none of which crosses a row."""
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    hashes, starts, ends = [], [], []
    for lo, hi in windows(data, breaks):
        inside = ~breaks[lo:hi]
        edge = first[lo : hi + 1]
        begin = inside.copy()
        begin[1:] &= breaks[lo : hi - 1] | edge[1:-1]
        last = inside.copy()
        last[:-1] &= breaks[lo + 1 : hi] | edge[1:-1]
        begin, last = np.flatnonzero(begin), np.flatnonzero(last)
        up, down = Powers.get(hi - lo)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(values[data[lo:hi]] * up, out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[begin]) * down[begin]))
        starts.append(begin + lo)
        ends.append(last + 1 + lo)
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def words(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the n + 1 offsets of its rows into them."""
    data, offsets = buffers(column)
    hashes, starts, _ = segments(data, offsets, SPACE[data], LOWER if lower else EXACT)
    return hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of one text, sorted; a shorter text is one shingle, an empty one none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = hashes[: len(hashes) - size + 1]
    for k in range(1, size):
        out = mix(out * STEP + hashes[k : len(hashes) - size + 1 + k])
    return np.unique(out)
