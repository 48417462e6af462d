"""Words and word windows of Arrow text columns as numpy arrays.

A text column is handled in pieces of about one megabyte, so the arrays stay small however large a batch is; a
longer text is a piece of its own.  Every word gets a 64-bit hash of its bytes, and every run of words a hash of
its words, both from running sums, so the cost does not depend on the length of a word or window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# everything in ASCII but digits and lower-case letters
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n - 1 of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = n + n // 8
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class RunHasher:
    """Hashes of any runs ``values[start:end]`` of one array."""

    def __init__(self, values: np.ndarray):
        up, self._down = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + length)


@dataclass
class Words:
    """The words of ``n_rows`` texts in order: byte range, row and hash of each."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    n_rows: int
    of_bytes: RunHasher

    @property
    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.n_rows)

    @property
    def row_start(self) -> np.ndarray:
        """Index of each row's first word, with the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.per_row)])

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words inside one row."""
        first = np.arange(max(0, len(self.row) - n + 1))
        first = first[self.row[first] == self.row[first + n - 1]]
        return first, RunHasher(self.hash)(first, first + n)


def numbered_columns(docs: DataFrame, text_col: str) -> tuple[DataFrame, str]:
    """``docs`` with columns ``0``, ``1``, ..., which no new column clashes with, and the name of the text column."""
    return docs.toDF(*map(str, range(len(docs.columns)))), str(docs.columns.index(text_col))


def with_texts(column: pa.Array, new: dict[int, str]) -> pa.Array:
    """``column`` with other texts in the rows of ``new``, which are in ascending order."""
    if not new:
        return column
    changed = np.zeros(len(column), bool)
    changed[list(new)] = True
    return pc.replace_with_mask(column, pa.array(changed), pa.array(list(new.values()), column.type))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and where each begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(column):
        return raw[:0], np.zeros(1, np.int64)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes, or of one row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
             lower: bool = True) -> Words:
    """Words of the texts at ``offsets`` in ``data``: runs of bytes that are no separators."""
    base = offsets[0]
    data, offsets = data[base:offsets[-1]], offsets - base
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # a text's end also ends its last word
    cut = offsets[1:-1][inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]]
    begins[cut] = ends[cut] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    row = np.searchsorted(offsets, start, side="right") - 1
    hasher = RunHasher(_BYTE_VALUES[data])
    return Words(data, start, end, row, hasher(start, end), len(offsets) - 1, hasher)


def words_in_pieces(column, separators: np.ndarray = WHITE_SPACE, lower: bool = True,
                    limit: int = PIECE_BYTES) -> Iterator[tuple[int, Words]]:
    """``(first row, words)`` of each piece of a text column."""
    data, offsets = text_bytes(column)
    for first, last in pieces(offsets, limit):
        yield first, words_of(data, offsets[first:last + 1], separators, lower)
    del data, offsets, column
    pa.default_memory_pool().release_unused()  # workers live on, and would keep the memory of their largest batch
