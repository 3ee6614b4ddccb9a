"""Texts of an Arrow batch as one byte array, with word spans and rolling hashes over all of them at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def byte_class(members: bytes, inverted: bool = False) -> np.ndarray:
    """Lookup table over the 256 byte values: true for ``members`` (or for all others)."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return ~table if inverted else table


NOT_SPACE = byte_class(WHITE_SPACE, inverted=True)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts back to back as bytes, and the offsets at which each begins and ends. Null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def pieces(batch, column: str, limit: int = PIECE_BYTES) -> Iterator:
    """Cut a batch into runs of whole rows holding about ``limit`` bytes of text, so working memory stays bounded."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False) \
        if not isinstance(batch, pa.Table) else pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    ends = np.cumsum(sizes)
    row, done = 0, 0
    while row < len(sizes):
        stop = max(row + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(row, stop - row)
        row, done = stop, int(ends[stop - 1])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)], dtype=np.uint64)
                        for base in (_BASE, pow(_BASE, -1, 2**64)))
    return _powers


class Rolling:
    """Hashes of any run ``[start, end)`` of a sequence of 64-bit values, from one pass of prefix sums."""

    def __init__(self, values: np.ndarray):
        up, self.down = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` values."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n]) if n else np.zeros(0, np.uint64)


def rolling_bytes(data: np.ndarray) -> Rolling:
    return Rolling(_BYTE_VALUES[data])


class Words:
    """Words of all texts of a batch: byte spans, the first word of each text, and a 64-bit hash of each word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE):
        word = inside[data]
        before, after = np.empty_like(word), np.empty_like(word)
        before[1:], after[:-1] = word[:-1], word[1:]
        full = offsets[:-1] < offsets[1:]
        before[offsets[:-1][full]] = False
        after[offsets[1:][full] - 1] = False
        self.start = np.flatnonzero(word & ~before)
        self.end = np.flatnonzero(word & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)
        self.hash = rolling_bytes(data).of(self.start, self.end)

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.count)), self.count)
