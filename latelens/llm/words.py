"""Vectorised word hashing for Arrow text columns.

A word is a maximal run of characters other than the six ASCII blanks (space,
tab, line feed, vertical tab, form feed, carriage return). All words of a
batch are found and hashed with NumPy, without a Python object per word, so
operators over words cost a few nanoseconds per byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# An odd multiplier has an inverse modulo 2**64, so the hash of any slice comes
# from two prefix sums.
_BASE = 0x9E3779B97F4A7C55
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and document offsets (one more than rows) of a string column; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_POWERS = _powers(2 * _BLOCK_BYTES)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices ``data[start:end]``; slices ascend and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, base + _BLOCK_BYTES, "right")))
        block = data[base:ends[upto - 1]]
        up, down = _POWERS if len(block) <= len(_POWERS[0]) else _powers(len(block))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[:len(block)], out=sums[1:])
        s, e = starts[at:upto] - base, ends[at:upto] - base
        first = np.minimum(s, max(len(block) - 1, 0))
        out[at:upto] = (sums[e] - sums[s]) * down[first] + (e - s).astype(np.uint64)
        at = upto
    return mix(out)


class Words:
    """The words of a text column: byte ranges, hashes and the range of each document.

    ``first[d]:first[d + 1]`` are the words of document ``d``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.offsets = text_buffer(texts)
        blank = _BLANK[self.data]
        # A document's first byte begins a word even if the one before it is no blank.
        edge = np.zeros(len(blank) + 1, bool)
        edge[self.offsets] = True
        before = edge[:-1].copy()
        before[1:] |= blank[:-1]
        after = edge[1:].copy()
        after[:-1] |= blank[1:]
        self.starts = np.flatnonzero(~blank & before)
        self.ends = np.flatnonzero(~blank & after) + 1
        self.hashes = hash_slices(_LOWER[self.data] if lower else self.data, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.offsets, "left")

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words, across document bounds too."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    factor = 1
    for i in range(width):
        total += hashes[i:i + n] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
    return mix(total)


def document_of(first: np.ndarray) -> np.ndarray:
    """The document index of every word, from the documents' word ranges."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def by_bytes(texts: pa.Array, limit: int = 2 << 20):
    """Cut a text column into slices of about ``limit`` bytes; a longer text gets its own."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield texts.slice(at, upto - at)
        at = upto
    pa.default_memory_pool().release_unused()
