"""Pack tokenised documents into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of documents) and tokens that bear loss. A sequence takes
the waiting piece whose demand has the largest dot product with the room that is left, as long as one fits whole; then a
longer piece is cut to fill the rest. Each Spark task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from landcheck.llm.words import Lexicon, gather_spans, small_batches, span_hashes, text_bytes

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
END_ID = 1
#: Pieces that wait to be placed; a sequence chooses among so many.
WAITING = 128


class Tokens:
    """Token ids of whole texts; each distinct stretch between blanks is encoded once.

    The tokenizer never merges across a single blank or line end between two visible characters, so texts are cut before
    those. Stretches at a text's start or end may lack such a neighbour and are encoded by themselves.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self.known, self.pool, self.used = Lexicon(2, np.int64, 800_000), np.zeros(1 << 20, np.uint16 if len(self.sizes) < 65536 else np.uint32), 0
        self.salt = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)

    def _keep(self, ids: np.ndarray) -> int:
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate((self.pool, np.zeros_like(self.pool)))
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        data, offsets = text_bytes(column)
        if not len(data):
            return [np.zeros(0, self.pool.dtype)] * len(column)
        visible = (data > 0x20) & (data < 0x7F)
        lead = (data >= 0xC3) & (data <= 0xDF)  # of two-byte characters without any blank among them
        solid = visible.copy()
        solid[1:] |= lead[:-1]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = ((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) & solid[:-2] & (visible | lead)[2:]
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        cut[edges - 1] = cut[edges] = False  # neighbours of another text don't count
        cut[offsets] = True
        cut[len(data)] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        alone = np.zeros(len(data) + 1, bool)
        alone[offsets] = True
        alone = alone[starts] | alone[ends]
        if len(self.known.keys) > self.known.limit:
            self.known.clear()
            self.used = 0

        def compute(i: np.ndarray) -> np.ndarray:
            found = np.empty((len(i), 2), np.int64)
            inner = np.flatnonzero(~alone[i])
            for part in np.array_split(inner, max(1, len(inner) // 4096)):
                if len(part):
                    joined, bounds = gather_spans(data, starts[i[part]], ends[i[part]])
                    ids = np.array(self.tokenizer.encode_batch_fast([joined.tobytes().decode()], add_special_tokens=False)[0].ids)
                    at = np.searchsorted(np.cumsum(self.sizes[ids]), bounds, "right")
                    found[part, 0], found[part, 1] = self._keep(ids) + at[:-1], np.diff(at)
            outer = np.flatnonzero(alone[i])
            texts = [data[starts[k] : ends[k]].tobytes().decode() for k in i[outer]]
            for k, x in zip(outer, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                found[k] = self._keep(np.array(x.ids, self.pool.dtype)), len(x.ids)
            return found

        rows, places = self.known.look_up(span_hashes(self.salt[data], starts, ends), compute)
        rows = rows[places]
        ids, bounds = gather_spans(self.pool, rows[:, 0], rows.sum(axis=1))
        at = bounds[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(at[:-1], at[1:])]


_tokens: dict[str, Tokens] = {}


def tokens_of(path: str) -> Tokens:
    """The encoder of this worker process for a tokenizer file."""
    if path not in _tokens:
        _tokens[path] = Tokens(path)
    return _tokens[path]


class Packer:
    """Fills sequences from waiting documents; yields rows (document, start, stop, sequence, offset)."""

    def __init__(self, tokens: int, segments: int, losses: int):
        self.limits = np.array([tokens, segments, losses], float)
        self.left = np.zeros((0, 2), np.int64)  # of each waiting document: next token, end
        self.loss_from = np.zeros(0, np.int64)
        self.docs: list = []
        self.sequence = 0

    def add(self, doc, length: int, loss_from: int = 0) -> Iterator[tuple]:
        start, size = 0, int(self.limits[0])
        while length - start >= size <= self.limits[2]:  # as long as it fills sequences alone
            yield doc, start, start + size, self.sequence, 0
            start += size
            self.sequence += 1
        if start == length:
            return
        self.docs.append(doc)
        self.left = np.concatenate((self.left, [[start, length]]))
        self.loss_from = np.append(self.loss_from, loss_from)
        while len(self.docs) > WAITING:
            yield from self.fill(int(self.limits[0]))

    def finish(self) -> Iterator[tuple]:
        """Place what is left; the last sequences have lengths that are powers of two and so need no padding."""
        while len(self.docs):
            rest = int((self.left[:, 1] - self.left[:, 0]).sum())
            yield from self.fill(min(int(self.limits[0]), 1 << (rest.bit_length() - 1)))

    def fill(self, tokens: int) -> Iterator[tuple]:
        room = np.array([tokens, *self.limits[1:]])
        start, end = self.left.T
        demand = np.stack((end - start, np.ones(len(start)), np.maximum(0, end - np.maximum(start, self.loss_from)))).astype(float)
        gone, offset = np.zeros(len(start), bool), 0
        while room[0] >= 1 and room[1] >= 1 and not gone.all():
            fits = (demand[0] <= room[0]) & (demand[2] <= room[2]) & ~gone
            k = int(np.argmax((room / self.limits**2 @ demand + 1) * fits))
            if fits[k]:
                size = int(demand[0, k])
            else:
                k = int(np.argmax(demand[0]))
                free = max(0, int(min(self.loss_from[k], self.left[k, 1]) - self.left[k, 0]))
                size = int(min(demand[0, k], room[0], free + room[2]))
                if size < 1:
                    break
            first = int(self.left[k, 0])
            yield self.docs[k], first, first + size, self.sequence, offset
            offset += size
            lost = max(0, first + size - max(first, int(self.loss_from[k])))
            room -= (size, 1, lost)
            self.left[k, 0] += size
            demand[:, k] -= (size, 0, lost)
            gone[k] = self.left[k, 0] >= self.left[k, 1]
        self.sequence += 1
        if gone.any():
            self.docs = [x for x, out in zip(self.docs, gone) if not out]
            self.left, self.loss_from = self.left[~gone], self.loss_from[~gone]


def pack(
    docs: DataFrame, tokenizer: str, tokens: int = 2048, segments: int = 512, losses: int | None = None, loss_from: Column | None = None
) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences; one row per piece.

    A document's ids are those of its text and one end id; null text counts as empty. `loss_from` gives the number of
    leading tokens that bear no loss, such as a prompt (default 0); at most `losses` tokens of a sequence bear loss.
    Repeated rows are packed each by itself, an empty table gives no rows, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = tokens_of(tokenizer), Packer(tokens, segments, tokens if losses is None else losses)
        first = TaskContext.get().partitionId() << 40
        schema = pa.schema([(x.split()[0], pa.int64()) for x in PIECES.split(", ")])
        rows: list[tuple] = []

        def row(piece: tuple) -> tuple:
            (doc, ids), start, stop, sequence, offset = piece
            return doc, start, stop - start, zlib.crc32(ids[start:stop].astype("<u4").tobytes()), len(ids), first + sequence, offset

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 7, schema=schema)

        for part in small_batches(batches):
            found = encoder.encode(part.column("text"))
            for doc, ids, free in zip(part.column("doc_id").to_pylist(), found, part.column("loss_from").to_pylist()):
                ids = np.append(ids, ids.dtype.type(END_ID))
                rows += map(row, packer.add((doc, ids), len(ids), free or 0))
            yield batch()
            rows.clear()
        rows += map(row, packer.finish())
        yield batch()

    start = F.lit(0) if loss_from is None else loss_from
    return docs.select(F.col("doc_id").cast("long"), "text", start.cast("long").alias("loss_from")).mapInArrow(run, PIECES)
