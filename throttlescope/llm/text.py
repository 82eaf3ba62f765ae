"""Words and word-window hashes of whole Arrow text columns, computed with NumPy.

Functions here run inside ``mapInArrow`` tasks. They work on the UTF-8 bytes of many texts at once,
in runs of about a megabyte, so a task's memory does not depend on how many texts a batch holds.
Words are runs of bytes other than the six ASCII blanks. Hashes are 64 bits wide and depend on
the words alone, never on where they stand, so equal word sequences have equal hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.Generator(np.random.PCG64(1)).integers(1, 2**63, 256, np.uint64)
_LOW = 1 << 12


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, read from two short tables each."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up, self.down = np.ones(0, np.uint64), None

    def _table(self, base: int, n: int) -> np.ndarray:
        steps = np.full(n, base % 2**64, np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)

    def first(self, n: int) -> np.ndarray:
        if len(self.up) < n:
            self.up = self._table(self.base, max(n, 1 << 16))
        return self.up[:n]

    def inverse_at(self, index: np.ndarray) -> np.ndarray:
        high = int(index.max(initial=0)) // _LOW + 1
        if self.down is None or len(self.down[1]) < high:
            self.down = self._table(self.inverse, _LOW), self._table(pow(self.inverse, _LOW, 2**64), max(high, 1024))
        return self.down[0][index % _LOW] * self.down[1][index // _LOW]


_BYTES, _WORDS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (splitmix finaliser), so that any of them can be compared or masked."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of consecutive texts.

    ``data`` bytes of the texts; ``bounds`` byte offsets of the texts (one more than texts);
    ``starts``/``ends`` byte offsets of the words; ``hashes`` of the words;
    ``offsets`` word index at which each text begins (one more than texts).
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        self.data, self.bounds = data, bounds
        solid = ~_BLANK[data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        cuts = bounds[:-1][bounds[:-1] < bounds[1:]]
        first[cuts] = solid[cuts]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        tails = cuts[cuts > 0] - 1
        last[tails] = solid[tails]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.offsets = np.searchsorted(self.starts, bounds)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[_LOWER[data] if lower else data] * _BYTES.first(len(data)), out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * _BYTES.inverse_at(self.starts))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; only those of :meth:`whole` lie in one text."""
        return self.spans(np.arange(max(0, len(self.hashes) - size + 1)), size)

    def spans(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hash of the ``size`` words from word ``start`` on."""
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(len(self.hashes) + 1, np.uint64)
            np.cumsum(self.hashes * _WORDS.first(len(self.hashes)), out=self._sums[1:])
        return mix((self._sums[start + size] - self._sums[start]) * _WORDS.inverse_at(start))

    def whole(self, size: int) -> np.ndarray:
        """For each window of :meth:`windows`, whether it lies in one text."""
        return np.arange(max(0, len(self.hashes) - size + 1)) + size <= np.repeat(self.offsets[1:], np.diff(self.offsets))[: max(0, len(self.hashes) - size + 1)]

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.searchsorted(self.offsets, word, side="right") - 1


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the offsets of its texts in them; a null counts as an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of about ``run_bytes``: first and end row, bytes, offsets of the texts."""
    data, bounds = byte_view(column)
    at, n = 0, len(bounds) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + run_bytes, side="right")) - 1)
        yield at, end, data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


def word_runs(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """:func:`runs` with the words of each run."""
    for at, end, data, bounds in runs(column):
        yield at, end, Words(data, bounds, lower)
