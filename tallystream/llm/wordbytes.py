"""Vectorised word splitting and hashing over the UTF-8 bytes of Arrow text columns.

Word classes used by the operators are unions of ASCII classes plus all
non-ASCII characters, so words can be cut on bytes without decoding: every
byte of a multi-byte character is >= 0x80.  All functions work on one chunk of
whole texts at a time, so memory is bounded by the chunk size or by the
longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# White space is U+0020 and U+0009 to U+000D; everything else belongs to a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# ASCII digits and letters, and every byte of a non-ASCII character.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[str, np.ndarray] = {}


def _powers(base: np.uint64, name: str, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; the table is kept and grown."""
    table = _POWERS.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _POWERS[name] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit of a 64-bit hash over all bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@dataclass
class Chunk:
    """Whole texts ``first`` to ``last`` (exclusive) of a batch, as one byte array."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray  # of each text in data, and the end

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``limit`` bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a chunk in order: byte ranges, hashes, and the word range of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i] to bounds[i + 1]


def words(chunk: Chunk, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` in each text, with a 64-bit hash of each word.

    ``lower`` hashes A-Z as a-z; other characters are never changed.
    """
    data, offsets = chunk.data, chunk.offsets
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    starts = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    # A text's edge also ends a word.
    edges = np.unique(offsets)
    begin, finish = edges[edges < n], edges[edges > 0] - 1
    starts[begin] = inside[begin + 1]
    stops[finish] = inside[finish + 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    values = np.where(word_bytes, _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES, np.uint64(0))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * _powers(_BASE, "up", n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, "down", n + 1)[start])
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (empty if there are fewer words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        total = total * _WORD_STEP + hashes[j:j + n]
    return mix(total)
