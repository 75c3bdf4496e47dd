"""Vectorised text primitives for code that runs inside Spark tasks.

Everything here works on one Arrow string column at a time and looks at whole texts.  A word is a
run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are processed in slices of about so many bytes, which bounds a task's working memory.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    if base not in kept or len(kept[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        kept[base] = np.multiply.accumulate(steps)
    return kept[base]


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the start of each value in them (nulls are empty)."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, starts, data = column.buffers()
    if not len(column) or starts is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(starts, np.int64 if wide else np.int32)
    starts = starts[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Parts of the column of about `SLICE_BYTES` each (one value at least), with their first row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, starts = string_bytes(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(starts, starts[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, column.slice(row, end - row)
        row = end


@dataclass
class Words:
    """The words of several texts, one after the other."""

    data: np.ndarray  #: all bytes, A-Z lower-cased if asked for
    begin: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word, and the number of words at the end

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that depends on its bytes only."""
        if not len(self.begin):
            return np.zeros(0, np.uint64)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(self.data * _powers(_BASE, len(self.data))[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.begin]) * _powers(_INVERSE, len(self.data))[self.begin])


def words(column: pa.Array, lower: bool = True, space: np.ndarray = IS_SPACE) -> Words:
    """The words of each text; `space` tells for each byte whether it separates words."""
    data, starts = string_bytes(column)
    space = space[data]
    if lower:
        data = LOWER[data]
    opens = ~space
    opens[1:] &= space[:-1]
    closes = ~space
    closes[:-1] &= space[1:]
    inner = starts[(starts > 0) & (starts < len(data))]
    opens[inner] = ~space[inner]
    closes[inner - 1] = ~space[inner - 1]
    begin = np.flatnonzero(opens)
    return Words(data, begin, np.flatnonzero(closes) + 1, np.searchsorted(begin, starts))


def shingles(tokens: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` tokens within a text, and each text's first run.

    A text with fewer tokens has one run of all of them; one without tokens has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    at = np.repeat(first[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    size = np.repeat(np.minimum(counts, width), runs)
    short = np.flatnonzero(size < width)
    tokens = np.concatenate([tokens, np.zeros(width, np.uint64)])
    out = size.astype(np.uint64)
    for k in range(width):
        token = tokens[at + k]
        token[short[size[short] <= k]] = 0
        out *= np.uint64(_BASE)
        out += token
    return mix(out), offsets
