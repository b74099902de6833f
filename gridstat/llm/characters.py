"""Code points of Arrow text batches, folded for matching and modelling."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from gridstat.llm.words import SLICE_BYTES, text_bytes

SPACE = 32


@functools.cache
def folded_letters() -> np.ndarray:
    """For each code point: its lower-case letter as 16 bits, or a space if it is no letter.

    Letters beyond the first 65,536 code points share 4,096 private values.
    """
    table = np.full(0x110000, SPACE, np.uint16)
    for c in range(0x110000):
        char = chr(c)
        if char.isalpha():
            low = char.lower()
            c = ord(low) if len(low) == 1 else c
            table[ord(char)] = c if c < 0x10000 else 0xE000 | (c & 0xFFF)
    return table


def split_characters(column: pa.Array):
    """Yield (rows, code points, edges) of a text column, a bounded number of bytes at a time.

    Row ``i`` of a slice has the code points between ``edges[i]`` and
    ``edges[i + 1]``.  A slice holds whole texts.
    """
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        part = data[offsets[row]: offsets[stop]]
        before = np.zeros(len(part) + 1, np.int64)
        np.cumsum((part & 0xC0) != 0x80, out=before[1:])
        points = np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        yield slice(row, stop), points, before[offsets[row: stop + 1] - offsets[row]]
        row = stop


def squeeze(chars: np.ndarray, edges: np.ndarray, lead: int = 1):
    """Keep one space of each run of spaces, with edges moved accordingly.

    ``chars`` must hold each text with at least one space around it, so that
    no run of letters crosses an edge.  Returns (chars, edges, kept positions).
    """
    space = chars == SPACE
    keep = np.ones(len(chars), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[edges[:-1][edges[:-1] < len(chars)]] = True
    at = np.flatnonzero(keep)
    return chars[at], np.searchsorted(at, edges), at


def padded(chars: np.ndarray, edges: np.ndarray, pad: int = 1):
    """Put ``pad`` spaces before each text; returns (chars, edges)."""
    n = len(edges) - 1
    out = np.full(len(chars) + pad * n, SPACE, chars.dtype)
    shift = np.repeat(np.arange(1, n + 1) * pad, np.diff(edges))
    out[np.arange(len(chars)) + shift] = chars
    return out, edges + np.arange(n + 1) * pad
