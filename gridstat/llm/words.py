"""Vectorised words and word-sequence hashes of Arrow text batches.

A word is a maximal run of characters other than the ASCII white space
``\\x20`` and ``\\x09-\\x0D``.  Words and sequences of words are compared by
64-bit hashes computed for a whole batch at once: a polynomial over random
byte values, evaluated for every word from one running sum, then mixed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10      # small enough for the arrays over it to stay in the CPU's cache

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for factor in (_BASE, _BASE_INVERSE):
            t = np.full(size, factor, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = tuple(tables)
    return _powers


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span, independent of where it lies."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """The words of some documents, in order."""

    rows: slice           # the documents' rows in their batch
    data: np.ndarray      # UTF-8 bytes of all texts
    starts: np.ndarray    # byte where each word starts
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray    # one hash per word
    first: np.ndarray     # first word of each document, and the number of words

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``n`` words inside one document."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= n)
        return at, span_hashes(self.hashes, at, at + n)

    def document_of(self, at: np.ndarray) -> np.ndarray:
        """Index, within these documents, of the document that holds each word."""
        return np.searchsorted(self.first, at, "right") - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data, offsets


def split_words(column: pa.Array, fold_case: bool = False):
    """Yield :class:`Words` of a text column, a bounded number of bytes at a time.

    A slice holds whole documents: as many as fit ``SLICE_BYTES``, or one
    longer document.  ``fold_case`` makes A-Z equal to a-z in the hashes.
    """
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield _words(data, offsets, row, stop, fold_case)
        row = stop


def _words(data, offsets, row, stop, fold_case) -> Words:
    base = offsets[row]
    data, edges = data[base: offsets[stop]], offsets[row: stop + 1] - base
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[edges] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    return Words(slice(row, stop), data, starts, ends, span_hashes(values, starts, ends),
                 np.searchsorted(starts, edges))
