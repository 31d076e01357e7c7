"""Whole texts as numpy arrays: words, rolling hashes and content-chosen anchors.

Tasks receive Arrow batches.  ``text_slices`` cuts a batch into runs of whole
texts of about a megabyte, so the arrays derived from a slice (several 64-bit
numbers per byte) stay small however many texts a batch has.  A single text is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LOW = np.uint64(0xFFFFFFFF)
HIGH = np.uint64(0xFFFFFFFF00000000)

#: White space between words: blank and the control characters 9 to 13.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking number per byte value; the second table reads A-Z as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(log_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(1 << log_length, base, dtype=np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


class RollingHash:
    """64-bit hashes of any spans of a sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers, self.inverse = _powers(max(21, int(n + 1).bit_length()))
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers[:n], dtype=np.uint64, out=self.prefix[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window that starts at each place, cut at the end."""
        n = len(self.prefix) - 1
        end = np.minimum(np.arange(length, n + length), n)
        return mix((self.prefix[end] - self.prefix[:n]) * self.inverse[:n])


@dataclass
class TextSlice:
    """Consecutive rows of a batch: their bytes and where each text begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a slice: byte range and hash of each, first word per text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of a column in slices of about ``limit`` bytes; null reads as empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def words_of(part: TextSlice, fold_case: bool = False) -> Words:
    """Maximal runs of bytes that are not white space; a text's end ends a word."""
    n = len(part.data)
    solid = ~SPACE[part.data]
    fresh = np.zeros(n + 1, dtype=bool)
    fresh[part.offsets] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | fresh[1:n]
    closes[:-1] &= ~solid[1:] | fresh[1:n]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = (FOLDED_VALUES if fold_case else BYTE_VALUES)[part.data]
    return Words(start, end, RollingHash(values).spans(start, end), np.searchsorted(start, part.offsets))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


@dataclass
class Blocks:
    """Runs of window starts that share one anchor, per text of a slice."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def anchor_blocks(rolling: RollingHash, offsets: np.ndarray, window: int, gram: int) -> Blocks:
    """Group the windows of each text by the gram with the least hash in them.

    The choice depends on a window's content alone, so equal windows have equal
    anchors wherever they stand.  ``first`` and ``last`` are the starts of the
    first and last window of a block, ``content`` hashes all that they cover.
    """
    n = int(offsets[-1])
    none = np.zeros(0, dtype=np.int64)
    if n < window:
        return Blocks(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    grams = rolling.windows(gram)
    least = sliding_min((grams & HIGH) | np.arange(n, dtype=np.uint64), window - gram + 1) & LOW
    least = least[: n - window + 1]
    room = np.repeat(offsets[1:], np.diff(offsets))[: n - window + 1]
    starts = np.flatnonzero(np.arange(n - window + 1) + window <= room)
    least = least[starts]
    cut = np.ones(len(starts), dtype=bool)
    cut[1:] = (np.diff(starts) != 1) | (least[1:] != least[:-1])
    head = np.flatnonzero(cut)
    first, last = starts[head], starts[np.append(head[1:], len(starts)) - 1] if len(head) else none
    text = np.searchsorted(offsets, first, side="right") - 1
    return Blocks(text, first, last, grams[least[head].astype(np.int64)], rolling.spans(first, last + window))


def covered(length: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in at least one of the ranges."""
    depth = np.zeros(length + 1, dtype=np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed numbers that Spark stores."""
    return pa.array(x.view(np.int64))
