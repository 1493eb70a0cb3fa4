"""Word and n-gram hashes of whole text columns, computed on Arrow buffers with numpy.

A column of texts is one UTF-8 byte buffer with row offsets. Words are found
and hashed over the buffer at once, a few nanoseconds per byte, instead of
string by string. Separators are ASCII, so a character is never cut in two.

Every function treats a null text as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are worked on in chunks of about this many bytes of text, so that the arrays
# beside the text stay near 100 MB. A longer single text forms a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table over byte values that is true outside the given inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


# Words are runs of anything but the six ASCII white-space characters.
BLANK_SEPARATED = byte_class([(0x20, 0x20), (0x09, 0x0D)])
# Words are runs of a-z, 0-9 and all non-ASCII characters; apply to lower-cased bytes.
LOWER_ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * _STEP
    return values ^ (values >> np.uint64(29))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < length:
        size = max(length, CHUNK_BYTES + 1)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if size > 8 * CHUNK_BYTES:  # for one very long text: not kept
            return tables[0], tables[1]
        _powers, _inverse_powers = tables
    return _powers, _inverse_powers


@dataclass
class TextChunk:
    """Consecutive rows of a text column: rows first_row up to first_row + len(offsets) - 1."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a chunk, in order; row r owns words row_first[r] up to row_first[r + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.row_first)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row_first) - 1), self.counts())


def text_chunks(column: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut a text column into chunks of whole rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        begin = offsets[first]
        yield TextChunk(first, data[begin : offsets[last]], offsets[first : last + 1] - begin)
        first = last


def find_words(chunk: TextChunk, word_bytes: np.ndarray = BLANK_SEPARATED) -> Words:
    """Find and hash the words of a chunk; equal words have equal hashes everywhere."""
    n = len(chunk.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[chunk.data]
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    borders = np.unique(chunk.offsets)
    joined = borders[inside[borders] & inside[borders + 1]]  # one row ends and the next starts within a run
    begins[joined] = True
    finishes[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    powers, inverse_powers = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((chunk.data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse_powers[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, chunk.offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n neighbours; run i starts at element i. Rows are not told apart."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(hashes) - n + 1
    total = hashes[:size].copy()
    for k in range(1, n):
        total *= _BASE
        total += hashes[k : k + size]
    return mix(total)


def within_row(row_first: np.ndarray, n: int, size: int) -> np.ndarray:
    """True for the runs of n neighbours, of size in all, that lie within one row."""
    keep = np.ones(size + n, bool)
    for k in range(1, n):
        at = row_first[1:] - k
        keep[at[at >= 0]] = False
    # A row shorter than n also loses the runs that start in it, by the marks of its end.
    return keep[:size]


def row_sums(values: np.ndarray, row_first: np.ndarray) -> np.ndarray:
    """Sums of the values of each row."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return np.diff(total[row_first])
