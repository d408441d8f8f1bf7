"""Texts as numpy arrays: bytes, word bounds and rolling hashes for a batch of documents.

The operators of this package run inside ``mapInArrow`` and ``applyInArrow``
tasks.  They look at a batch of texts as one UTF-8 byte array with document
offsets, so that splitting into words and hashing every window of bytes or
words are a few array operations instead of a loop over characters.

All hashes are 64-bit: two different windows among n share a hash with
probability of about n / 2**64 for each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text looked at together; one longer document is taken alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(pattern: str) -> np.ndarray:
    """Which of the 256 byte values belong to words, from a list of ASCII characters that do not."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(pattern.encode("latin-1"), dtype=np.uint8)] = False
    return table


#: Words between ASCII white space.
SPACED = byte_class(" \t\n\v\f\r")
#: Words of digits, lower-case ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not (chr(c).isdigit() or "a" <= chr(c) <= "z")))
#: Lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        out = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        out[0] = 1
        known = np.multiply.accumulate(out)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


class RollingHash:
    """Polynomial hashes of any range of a sequence, from prefix sums."""

    def __init__(self, symbols: np.ndarray):
        self.prefix = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * powers(_BASE, len(symbols)), out=self.prefix[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * powers(_INVERSE, len(self.prefix))[start])

    def windows(self, size: int) -> np.ndarray:
        """Hash of each window of ``size`` symbols; fewer symbols than that give none."""
        n = max(0, len(self.prefix) - size)
        return mix((self.prefix[size:] - self.prefix[:n]) * powers(_INVERSE, n))


@dataclass
class Texts:
    """A slice of documents: their rows in the batch, bytes and offsets (one more than rows)."""

    rows: range
    data: np.ndarray
    offsets: np.ndarray

    def words(self, inside: np.ndarray, lower: bool = False) -> Words:
        """Words are runs of bytes for which ``inside`` holds; ``lower`` lower-cases A-Z first."""
        data = LOWER[self.data] if lower else self.data
        word = inside[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[self.offsets] = True
        before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
        before[1:], after[:-1] = word[:-1], word[1:]
        start = np.flatnonzero(word & (~before | edge[:-1]))
        end = np.flatnonzero(word & (~after | edge[1:])) + 1
        return Words(data, start, end, np.searchsorted(start, self.offsets))


@dataclass
class Words:
    """Byte bounds of the words of a slice; ``offsets`` bounds each document's words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return RollingHash(_SYMBOLS[self.data]).ranges(self.start, self.end)

    def document(self) -> np.ndarray:
        """Row of each word's document within the slice."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Start of each window of ``size`` items that lies within one document."""
    inside = np.ones(offsets[-1], dtype=bool)
    for back in range(1, size):  # the last size - 1 items of a document start no window
        at = offsets[1:] - back
        inside[at[at >= offsets[:-1]]] = False
    return np.flatnonzero(inside)


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each window of ``size`` values, from running minima of blocks."""
    n = len(values)
    blocks = np.full(-(-n // size) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, size)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[: n - size + 1], after[size - 1 : n])


def byte_hash(data: np.ndarray) -> RollingHash:
    return RollingHash(_SYMBOLS[data])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of about ``limit`` bytes; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(range(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
