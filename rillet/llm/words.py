"""Words of many texts at once, as flat NumPy arrays over Arrow's UTF-8 buffer.

Operators that run inside Arrow batches share this module: it finds the
words of every text of a batch and hashes words and runs of words without a
Python loop over words. Two word classes are defined on bytes, so they are
exact for any UTF-8 text:

* ``ALNUM``: ASCII letters (lower-cased), digits and every non-ASCII character;
* ``PRINTED``: everything but ASCII white space, unchanged.

Hashes serve to find candidates; callers whose result must be exact compare
the words themselves afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

ALNUM = np.zeros(256, dtype=bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    ALNUM[ord(_first) : ord(_last) + 1] = True
ALNUM[128:] = True

PRINTED = np.ones(256, dtype=bool)
PRINTED[[0x20, *range(0x09, 0x0E)]] = False

# Text bytes handled at once. Temporary arrays take about 40 times as much.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_table: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _table or len(_table["up"]) < n:
        size = max(n, BLOCK_BYTES // 4)
        _table["up"] = _powers(_BASE, size)
        _table["down"] = _powers(pow(_BASE, -1, 2**64), size)
    return _table["up"], _table["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: text ``d`` has words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray  # the bytes, lower-cased if asked for
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def ngrams(self, n: int, step: np.uint64 = _STEP) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, and the word at which each starts; no run crosses texts.

        Another odd ``step`` gives hashes that are independent of these.
        """
        total = len(self.hash) - n + 1
        if total <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        h = self.hash[:total].copy()
        for k in range(1, n):
            h *= step
            h += self.hash[k : k + total]
        inside = np.ones(total, dtype=bool)
        for end in self.first[1:-1]:
            inside[max(0, end - n + 1) : end] = False
        at = np.flatnonzero(inside)
        return mix(h[at]), at

    def texts(self) -> pa.Array:
        """The words themselves, as an array of bytes."""
        step = np.zeros(len(self.data) + 1, np.int8)
        step[self.start] += 1
        step[self.end] -= 1
        inside = np.cumsum(step[:-1], dtype=np.int8).view(bool)
        offsets = np.append(0, np.cumsum(self.end - self.start))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[inside])]
        return pa.Array.from_buffers(pa.large_binary(), len(self.start), buffers)

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()

    def run(self, i: int, n: int) -> tuple[bytes, ...]:
        return tuple(self.word(k) for k in range(i, i + n))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES // 4, side="right")))
        lo, hi = int(start[i]), int(end[j - 1])
        up, down = _power_tables(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum((data[lo:hi].astype(np.uint64) + np.uint64(1)) * up[: hi - lo], out=sums[1:])
        s, e = start[i:j] - lo, end[i:j] - lo
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def split_words(texts: pa.Array, letters: np.ndarray, lower: bool = False) -> Words:
    """Find the words of each text (null: no words)."""
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(1, np.int64), np.zeros(0, np.uint64))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    lo, hi = int(offsets[0]), int(offsets[-1])
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[lo:hi] if body is not None and hi > lo else np.zeros(0, np.uint8)
    if lower:
        data = LOWER[data]
    cuts = offsets - lo
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    change = inside[1:] != inside[:-1]
    # A text may begin with a word right after the last word of the text before.
    touching = cuts[1:-1][inside[cuts[1:-1]] & inside[cuts[1:-1] + 1]] if n > 1 else cuts[:0]
    edges = np.flatnonzero(change)
    start, end = edges[::2], edges[1::2]
    if len(touching):
        touching = np.unique(touching)
        start = np.sort(np.concatenate([start, touching]))
        end = np.sort(np.concatenate([end, touching]))
    return Words(data, start, end, np.searchsorted(start, cuts), _hashes(data, start, end))


def blocks(batch: pa.RecordBatch, column: str = "text", most: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text each (a longer text stands alone)."""
    sizes = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0)), dtype=np.int64)
    i = 0
    while i < len(batch):
        before = int(sizes[i - 1]) if i else 0
        j = max(i + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield batch.slice(i, j - i)
        i = j
