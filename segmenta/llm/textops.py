"""Words of UTF-8 text as NumPy arrays, for functions that run inside Spark tasks.

An Arrow string column already holds all texts of a batch in one byte buffer.
The helpers here find and hash every word of that buffer with a few array
operations, so no Python object is made per word.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # texts are taken together up to this size; a longer text stands alone

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

PUNCTUATION = SPACES.copy()
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_STEPS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    """Powers of an odd base modulo 2**64, for exponents 0 to n - 1."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64, out=steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``codes[start:end]`` for each range, the same wherever the range lies."""
    # The tables are made anew each time: kept ones would pile up in workers that run many tasks.
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes) + 1)[:-1], dtype=np.uint64, out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts (null: empty)."""
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        kind = np.int64
    else:
        kind = np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of bounded size: first row, bytes, and offsets of its texts."""
    data, offsets = text_buffer(column)
    row = 0
    while row < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(offsets) - 1)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


@dataclass
class Words:
    """``hashes[bounds[d]:bounds[d + 1]]`` are the words of text d; starts and ends are byte positions."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def folded_codes(data: np.ndarray) -> np.ndarray:
    """A code for each byte, the same for A-Z as for a-z."""
    return _FOLDED_CODES[data]


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True, gaps: np.ndarray = SPACES) -> Words:
    """Runs of bytes outside ``gaps`` (white space: U+0020, U+0009 to U+000D); ``fold_case`` lower-cases A-Z."""
    inked = ~gaps[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    before = np.concatenate(([False], inked[:-1])) if len(data) else inked
    after = np.concatenate((inked[1:], [False])) if len(data) else inked
    starts = np.flatnonzero(inked & (~before | edges[:-1]))
    ends = np.flatnonzero(inked & (~after | edges[1:])) + 1
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
    return Words(range_hashes(codes, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the n + 1 bounds of each text's runs.

    A text with fewer words has one run, its whole sequence; a text without
    words has none.
    """
    n = len(words.hashes)
    first, last = words.bounds[:-1], words.bounds[1:]
    ends = np.repeat(last, last - first)
    at = np.arange(n)
    starts = at[(at + width <= ends) | ((at == np.repeat(first, last - first)) & (ends - at < width))]
    ends = ends[starts]
    runs = np.zeros(len(starts), dtype=np.uint64)
    for j in range(width):
        inside = starts + j < ends
        runs += np.where(inside, words.hashes[np.minimum(starts + j, n - 1)], np.uint64(0)) * _STEPS[j]
    return mix(runs), np.searchsorted(starts, words.bounds)
