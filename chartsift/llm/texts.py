"""Whole Arrow text columns as arrays of word and shingle hashes.

The functions work on all texts of a batch at once, with a few numpy passes
over its bytes, so that a task never loops over single words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text hashed together; bounds the temporary arrays to about ten times as much.
SLICE_BYTES = 2 << 20

_RADIX = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_RADIX, -1, 1 << 64)


def _word_bytes() -> np.ndarray:
    """Each byte lower-cased if part of a word (ASCII letters and digits, all of UTF-8's longer characters), else 0."""
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        if byte >= 128 or chr(byte).isalnum():
            table[byte] = ord(chr(byte).lower()) if byte < 128 else byte
    return table


WORD_BYTES = _word_bytes()
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(n, base, np.uint64)
        known[:1] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each range [start, end) of values, the same wherever the range stands."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(_RADIX, len(values)), dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def text_slices(column: pa.Array, size: int = SLICE_BYTES, rows: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, their UTF-8 bytes, each text's bounds in these bytes); null texts are empty.

    A slice has about ``size`` bytes, more only if one text has, and at most ``rows`` texts.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        end = min(end, first + (rows or end))
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def word_ranges(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some texts begin and end, given which of their bytes belong to a word."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    begins[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
    ends[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each text's bounds in these hashes."""
    folded = WORD_BYTES[data]
    begins, ends = word_ranges(folded != 0, bounds)
    return range_hashes(BYTE_VALUES[folded], begins, ends), np.searchsorted(begins, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, repeats included, and each text's bounds in them.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(n)])
    starts = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], n)
    return range_hashes(words, starts, np.minimum(starts + width, np.repeat(bounds[1:], n))), out


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A stable fold number from the id alone: the CRC-32 of its text modulo ``folds``."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds
