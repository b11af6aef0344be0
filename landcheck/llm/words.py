"""Words of whole text batches as numpy arrays: positions, hashes and hashes of consecutive words.

The functions work on an Arrow column's byte buffer, so a batch of documents costs a few array passes and no Python
object per word. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true outside the given inclusive byte ranges."""
    table = np.ones(256, bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


#: Words are what stands between blanks, tabs and line ends.
BLANK_SEPARATED = byte_table((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    data: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    bounds: np.ndarray  # the first word of each text, and the number of words
    hashes: np.ndarray

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse modulo 2**64, 2**bits of each."""
    return tuple(
        np.concatenate(([np.uint64(1)], np.cumprod(np.full((1 << bits) - 1, b % 2**64, np.uint64), dtype=np.uint64)))
        for b in (_BASE, pow(_BASE, -1, 2**64))
    )


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash values[start:end] of each span; equal contents give equal hashes wherever they stand."""
    up, down = _powers(max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, word_bytes: np.ndarray = BLANK_SEPARATED, lower: bool = False) -> Words:
    """Split every text of a column into words of the bytes flagged in word_bytes; lower folds A-Z."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    filled = np.flatnonzero(np.diff(offsets))
    first, last = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    first[offsets[:-1][filled]] = True
    last[offsets[1:][filled] - 1] = True
    here = inside[1:-1]
    starts = np.flatnonzero(here & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(here & (~inside[2:] | last[:-1])) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), span_hashes(_BYTES[data], starts, ends))


def gram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `size` consecutive words that lies in one text."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.flatnonzero(np.arange(n) + size <= np.repeat(words.bounds[1:], np.diff(words.bounds)))
    return starts, span_hashes(words.hashes, starts, starts + size)


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


class Lexicon:
    """Remembers one row of numbers for each distinct word, so that a worker computes it once and not in every text.

    It holds at most about `limit` words and then starts anew, which costs time but changes no result.
    """

    def __init__(self, width: int, kind: type = np.float32, limit: int = 1_500_000):
        self.width, self.kind, self.limit = width, kind, limit
        self.clear()

    def clear(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros((0, self.width), self.kind)

    def look_up(self, hashes: np.ndarray, compute) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the distinct hashes and each word's place among them; compute(i) gives rows for the words at i."""
        if len(self.keys) > self.limit:
            self.clear()
        distinct, first, places = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        rows = np.empty((len(distinct), self.width), self.kind)
        rows[known] = self.rows[at[known]]
        if not known.all():
            new = ~known
            rows[new] = compute(first[new])
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.rows = np.insert(self.rows, at[new], rows[new], axis=0)
        return rows, places


def gather_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copy the spans of an array behind each other; also returns where each starts, and the end."""
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    return data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)], bounds


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the words' values within each text."""
    sums = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
