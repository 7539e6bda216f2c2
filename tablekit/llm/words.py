"""Splitting and hashing the words of many texts at once with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Texts are joined with line feeds into one buffer of about a megabyte,
so the cost of each NumPy call is shared by many short texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

CHUNK_BYTES = 1 << 20
_SLICE = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """The words of a chunk of texts; ``doc`` is the position of a word's text in the chunk."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    offsets: np.ndarray


def chunks(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes; a longer text makes a range of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def split(texts: Sequence[bytes]) -> Words:
    """The words of all texts in order, as byte ranges of one buffer."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    blank = np.ones(len(data) + 2, dtype=bool)
    np.take(SPACES, data, out=blank[1:-1])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edges[::2], edges[1::2]
    return Words(data, start, end, np.searchsorted(offsets, start, side="right") - 1, offsets)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit depends on all others."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(32))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same wherever the bytes stand.

    Ranges must be ascending and not overlap.  The buffer is worked through in slices
    that fit the processor's cache.
    """
    out = np.empty(len(start), dtype=np.uint64)
    if not len(start):
        return out
    widest = min(int(end[-1] - start[0]), max(_SLICE, int((end - start).max())))
    up, down = _powers(_STEP, widest), _powers(pow(_STEP, -1, 1 << 64), widest)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + _SLICE, side="right")))
        part = data[base : end[j - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_SYMBOLS[part] * up[: len(part)], out=sums[1:])
        low, high = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[high] - sums[low]) * down[low]
        i = j
    return mixed(out)


def rolling(keys: np.ndarray, width: int, step: int = 0xBF58476D1CE4E5B9) -> np.ndarray:
    """Hashes of every ``width`` consecutive keys; empty when there are fewer."""
    n = len(keys) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(width):
        out *= np.uint64(step)
        out += keys[j : j + n]
    return mixed(out)


def as_bytes(column: object) -> list[bytes]:
    """UTF-8 bytes of an Arrow string column; null becomes empty."""
    import pyarrow as pa

    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


class Ranges:
    """64-bit hashes of any byte ranges of one buffer, overlapping or not, after a single pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _both_powers(1 << max(16, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_SYMBOLS[data] * up[: len(data)], out=self._sums[1:])

    def at(self, start: np.ndarray, width: int) -> np.ndarray:
        """Hashes of the ``width`` bytes from each start."""
        return mixed((self._sums[start + width] - self._sums[start]) * self._down[start])

    def every(self, width: int) -> np.ndarray:
        """Hashes of all ranges of ``width`` bytes."""
        n = max(0, len(self._sums) - width)
        return mixed((self._sums[width:] - self._sums[:n]) * self._down[:n])


@lru_cache(maxsize=2)
def _both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_STEP, n), _powers(pow(_STEP, -1, 1 << 64), n)
