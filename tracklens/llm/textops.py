"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of bytes that are not separators.  Words are never turned into
Python strings: each gets a 64-bit hash computed for a whole block of text at once, with
A-Z lower-cased.  UTF-8 keeps every byte of a multi-byte character above 127, so
working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is handled in blocks of about this many bytes, which stay in the processor's cache (a longer document is one block).
BLOCK_BYTES = 1 << 19

#: White space: space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Everything but ASCII letters, digits and non-ASCII characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240301)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_EXACT_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base, and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(19, int(n).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x ^= x >> np.uint64(29)
    x *= _STEP
    return x ^ (x >> np.uint64(32))


@dataclass
class Block:
    """Some whole documents of one Arrow batch."""

    first: int            # row of the first document in its batch
    bounds: np.ndarray    # byte offset of each document in ``data``, and the end
    data: np.ndarray      # UTF-8 bytes

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column (null: empty) into blocks of whole documents."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Block(first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
        first = last


class ByteHashes:
    """Hashes of any byte strings of one block of data, from running sums (case-sensitive)."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_tables(len(data))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_EXACT_VALUES[data] * up[:len(data)], out=self.total[1:])

    def of(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mix((self.total[starts + size] - self.total[starts]) * self.down[starts])


@dataclass
class Words:
    """The words of a block in order; ``bounds`` has the first word of each document, and the end."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """For each word, the index of its document in the block."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(block: Block, separators: np.ndarray = SPACES) -> Words:
    """Split and hash every word of the block."""
    data, n = block.data, len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(block.rows + 1, np.int64))
    inside = ~separators[data]
    begins = np.zeros(n + 1, bool)
    begins[block.bounds] = True
    after = np.ones(n, bool)                      # the byte before is a separator or another document's
    after[1:] = ~inside[:-1]
    starts = np.flatnonzero(inside & (after | begins[:-1]))
    before = np.ones(n, bool)
    before[:-1] = ~inside[1:]
    ends = np.flatnonzero(inside & (before | begins[1:])) + 1
    up, down = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, block.bounds))


def prefixes(block: Block, found: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word (of all of a shorter word)."""
    ends = np.minimum(found.starts + size, found.ends)
    out = np.zeros(len(ends), np.uint64)
    for k in range(size):
        at = np.minimum(found.starts + k, len(block.data) - 1)
        out = out * np.uint64(_BASE) + np.where(found.starts + k < ends, _BYTE_VALUES[block.data[at]], np.uint64(0))
    return mix(out)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first one of each document.

    A document with fewer words gives its whole sequence as one shingle; one without
    words gives none.
    """
    h, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    if not len(h):
        return h, out_bounds
    first = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    left = np.repeat(np.minimum(counts, size), runs)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(k < left, padded[first + k], np.uint64(k + 1))
    return mix(out), out_bounds


def stretches(found: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches of any length: the words from each of ``starts`` to before the one of ``ends``."""
    n = len(found.hashes)
    up, down = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(found.hashes * up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def per_doc(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``bounds`` (empty ranges give 0)."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
