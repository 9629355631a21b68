"""Words of Arrow text columns as numpy arrays.

Operators that look at every word work on the UTF-8 bytes of a slice of texts
at once instead of on Python strings. A word is a maximal run of bytes of one
class; its hash comes from prefix sums of a polynomial over the bytes, so
finding and hashing all words costs a few vector operations per byte.

The character classes used here hold whole characters only (every byte of a
multi-byte character is 0x80 or above), so byte runs equal character runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. A longer text makes a slice of its own.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(pattern_ranges: list[tuple[int, int]]) -> np.ndarray:
    """A 256-entry table that is 1 for the bytes of the given inclusive ranges."""
    table = np.zeros(256, np.uint8)
    for low, high in pattern_ranges:
        table[low:high + 1] = 1
    return table


#: Letters, digits and everything outside ASCII.
WORD = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
#: Everything but ASCII white space.
NON_SPACE = 1 - byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: A-Z map to a-z, other bytes to themselves.
LOWER = np.where((np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
AS_IS = np.arange(256, dtype=np.uint8)


@dataclass
class Slice:
    """Texts ``first`` to ``last`` (exclusive) of a batch; text i is data[starts[i]:starts[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray


@dataclass
class Words:
    """Byte spans and hashes of words; those of text i are offsets[i] to offsets[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``limit`` bytes; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
        yield Slice(first, last, data[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
        first = last


@lru_cache(maxsize=2)
def _power_table(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(size: int, base: int) -> np.ndarray:
    return _power_table(max(SLICE_BYTES * 2, 1 << int(size).bit_length()), base)[:size]


@lru_cache(maxsize=8)
def _byte_values(fold: bytes) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)[np.frombuffer(fold, np.uint8)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each span, after mapping each byte by ``fold``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold.tobytes())[data] * _powers(len(data), _BASE), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(len(data) + 1, _BASE_INVERSE)[start])


def runs(part: Slice, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of one non-zero class within one text."""
    kind = classes[part.data]
    change = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[part.starts] = True
    edges = np.flatnonzero(change)
    held = kind[edges[:-1]] != 0
    return edges[:-1][held], edges[1:][held]


def words(part: Slice, classes: np.ndarray = WORD, fold: np.ndarray = LOWER) -> Words:
    """All words of a slice."""
    start, end = runs(part, classes)
    return Words(start, end, span_hashes(part.data, start, end, fold), np.searchsorted(start, part.starts))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each n consecutive words; entry i starts at word i. May span texts."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:k + size]
    return mix(total)


def literal_hashes(texts: list[str]) -> np.ndarray:
    """Hashes of whole strings, equal to those of the same lower-cased words in a text."""
    raw = [t.encode() for t in texts]
    ends = np.cumsum([len(t) for t in raw], dtype=np.int64)
    return span_hashes(np.frombuffer(b"".join(raw), np.uint8), np.r_[0, ends[:-1]].astype(np.int64), ends)


def total_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values[offsets[i]:offsets[i + 1]] for each i; 0 where empty. Works on rows of matrices too."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(offsets) > 0)
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=out.dtype)
    return out
