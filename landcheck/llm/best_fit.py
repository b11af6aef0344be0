"""Pack tokenised documents into training sequences by bounded-space online best fit.

Pieces arrive one by one and are placed at once, for good. Each goes into the open sequence in which it leaves the least
room. A bitset holds one bit for each amount of free space that some open sequence has, so that sequence is found by two
operations on bits. When a piece fits nowhere and all places for open sequences are taken, the fullest one closes first. Each
Spark task packs its own documents, so nothing is shuffled and memory doesn't depend on their number.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from landcheck.llm.words import BLANK_SEPARATED, Lexicon, gather_spans, small_batches, span_hashes, text_bytes

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
END_ID = 0
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32())] + [(x, pa.int64()) for x in ("start", "length", "ids_crc32", "sequence_id", "offset")])


_LETTERS, _MARKS = np.zeros(256, bool), np.zeros(256, bool)
_LETTERS[list(range(65, 91)) + list(range(97, 123))] = True
_MARKS[list(b".,;:!?")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordTokens:
    """Token ids of whole texts; each distinct word is encoded once.

    This holds for tokenizers that ignore case, drop white space, and never merge across it or from a letter to a full stop,
    comma, colon or the like. Words are cut in these places.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known = Lexicon(2, np.int64, 800_000)
        self.pool, self.used = np.zeros(1 << 20, np.uint32), 0
        self.salt = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)

    def _encode(self, texts: list[str]) -> np.ndarray:
        """Encode words and keep their ids; returns where in the pool each word's ids start, and how many there are."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        if not len(sizes):
            return np.zeros((0, 2), np.int64)
        ends = self.used + np.cumsum(sizes)
        while ends[-1] > len(self.pool):
            self.pool = np.concatenate((self.pool, np.zeros_like(self.pool)))
        self.pool[self.used : ends[-1]] = np.fromiter((i for x in found for i in x), np.uint32, ends[-1] - self.used)
        self.used = int(ends[-1])
        return np.stack((ends - sizes, sizes), axis=1)

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        data, offsets = text_bytes(column)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(column)
        data = _LOWER[data]
        visible, edge = np.append(BLANK_SEPARATED[data], False), np.zeros(len(data) + 1, bool)
        edge[1:-1] = _LETTERS[data[:-1]] & _MARKS[data[1:]]
        edge[offsets] = True
        before = np.append(False, visible[:-1])
        starts, ends = np.flatnonzero(visible & (edge | ~before)), np.flatnonzero(before & (edge | ~visible))
        if len(self.known.keys) > self.known.limit:
            self.known.clear()
            self.used = 0
        spans, places = self.known.look_up(
            span_hashes(self.salt[data], starts, ends), lambda i: self._encode([data[a:b].tobytes().decode() for a, b in zip(starts[i], ends[i])])
        )
        spans = spans[places]
        ids, bounds = gather_spans(self.pool, spans[:, 0], spans.sum(axis=1))
        at = bounds[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(at[:-1], at[1:])]


_encoders: dict[str, WordTokens] = {}


def encoder_of(path: str) -> WordTokens:
    """The encoder of this worker process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordTokens(path)
    return _encoders[path]


class OpenSequences:
    """At most `limit` sequences of `size` tokens that can still take pieces."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.spaces = 0  # bit n is set if a sequence with n free places is open
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.open = self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset of a piece of 1 to `size` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.size, self.started
            self.started += 1
        if space > length:
            self.by_space[space - length].append(sequence)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return sequence, self.size - space

    def _take(self, space: int) -> int:
        """Remove one sequence with this free space from the open ones."""
        same = self.by_space[space]
        sequence = same.pop()
        if not same:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence


def pack(docs: DataFrame, tokenizer: str, tokens: int = 2048, open_sequences: int = 1024) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of at most `tokens` ids; one row per piece.

    A document's ids are those of its text and one end id; null text counts as empty. Only a document with more than `tokens`
    ids is cut, into pieces of that size and a rest. The pieces of each small batch arrive longest first, which leaves about
    a tenth of the padding that the table's own order leaves. Repeated rows are packed each by itself, an empty table gives
    no rows, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences = encoder_of(tokenizer), OpenSequences(tokens, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches):
            pieces = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), tokens)):
                    part = ids[start : start + tokens]
                    pieces.append((doc, piece, start, len(part), zlib.crc32(part)))
            pieces.sort(key=lambda x: -x[3])
            rows = [(*x, first + sequence, offset) for x in pieces for sequence, offset in [sequences.place(x[3])]]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
