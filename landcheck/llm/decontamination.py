"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

The patterns are the windows of consecutive benchmark words. A shift table, indexed by a hash of the last two words in
view, says how far the search may jump without missing a pattern. Where it may not jump, patterns with the same last and
first words are fetched from a bucket and compared word by word. Many places of a text batch are searched side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from landcheck.llm.words import ALPHANUMERIC, Words, find_words, mix, small_batches

#: Words of patterns that are searched at once; a larger benchmark is searched for in several parts.
PATTERN_WORDS = 4_000_000
_SLOTS = np.uint64((1 << 20) - 1)
_STRETCH = 256


class Patterns:
    """Shift table and buckets for patterns of one length (rows of word hashes), each of one item."""

    def __init__(self, rows: np.ndarray, items: np.ndarray):
        self.length = rows.shape[1]
        self.block = min(2, self.length)
        keys = self.bucket(rows[:, : self.block], rows[:, -self.block :])
        order = np.argsort(keys, kind="stable")
        self.keys, self.rows, self.items = keys[order], rows[order], items[order]
        self.shifts = np.full(int(_SLOTS) + 1, self.length - self.block + 1, np.int64)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shifts, self.hashed(rows[:, end - self.block : end]) & _SLOTS, self.length - end)

    @staticmethod
    def hashed(words: np.ndarray) -> np.ndarray:
        return mix(words[:, 0] * np.uint64(3) + words[:, -1])

    def bucket(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix(self.hashed(first) * np.uint64(5) + self.hashed(last))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word of each occurrence, and the place of its pattern."""
        if len(words.hashes) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        h = words.hashes
        before = np.append(h[:1], h[:-1]) if self.block == 2 else h
        jump = self.shifts[self.hashed(np.stack((before, h), axis=1)) & _SLOTS]
        # Each text's possible last words, cut into stretches that are searched side by side.
        first, stop = words.bounds[:-1] + self.length - 1, words.bounds[1:]
        parts = np.maximum(0, -(-(stop - first) // _STRETCH))
        text = np.repeat(np.arange(len(parts)), parts)
        at = first[text] + _STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
        to, halts = np.minimum(at + _STRETCH, stop[text]), []
        while len(at):
            step = jump[at]
            halts.append(at[step == 0])
            at = at + np.maximum(step, 1)
            at, to = at[at < to], to[at < to]
        start = (np.concatenate(halts) if halts else np.zeros(0, np.int64)) - self.length + 1
        block = np.arange(self.block)
        keys = self.bucket(h[start[:, None] + block], h[start[:, None] + block + self.length - self.block])
        lower, upper = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while (more := lower < upper).any():
            start, lower, upper = start[more], lower[more], upper[more]
            same = (h[start[:, None] + np.arange(self.length)] == self.rows[lower]).all(axis=1)
            found.append((start[same], lower[same]))
            lower = lower + 1
        return tuple(np.concatenate(x) for x in zip(*found))


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows (item, words) of every benchmark text; a shorter text is one window, an empty one none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, rows = find_words(batch.column("text"), ALPHANUMERIC, lower=True), []
            for item, a, b in zip(batch.column("item").to_pylist(), words.bounds[:-1], words.bounds[1:]):
                rows += [(item, words.hashes[k : min(k + size, b)].astype(np.int64).tolist()) for k in range(a, max(b - size + 1, min(a + 1, b)))]
            yield pa.RecordBatch.from_pydict(
                {"item": pa.array([x for x, _ in rows], pa.string()), "words": pa.array([x for _, x in rows], pa.list_(pa.int64()))}
            )

    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null")
    return texts.mapInArrow(run, "item string, words array<long>").distinct()


def _scan(docs: DataFrame, windows: list, schema: str) -> DataFrame:
    """Add the occurrences of some windows to each document's hit words and found items."""
    tables = []
    for length in sorted({len(x["words"]) for x in windows}):
        chosen = [x for x in windows if len(x["words"]) == length]
        tables.append((np.array([x["words"] for x in chosen], np.int64).view(np.uint64), np.array([x["item"] for x in chosen])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Patterns(*x) for x in tables]
        for batch in small_batches(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            cover, items = np.zeros(len(words.hashes) + 1, np.int64), {}
            for x in searches:
                start, pattern = x.search(words)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + x.length, -1)
                for text, item in {*zip((np.searchsorted(words.bounds, start, "right") - 1).tolist(), x.items[pattern].tolist())}:
                    items.setdefault(text, set()).add(item)
            hit, owner = np.flatnonzero(np.cumsum(cover[:-1]) > 0), words.bounds
            edges, hit_words, found = np.searchsorted(hit, owner), batch.column("hit_words").to_pylist(), batch.column("items").to_pylist()
            for k in np.flatnonzero(np.diff(edges)):
                hit_words[k] = sorted({*hit_words[k], *(hit[edges[k] : edges[k + 1]] - owner[k]).tolist()})
                found[k] = sorted({*found[k], *items[k]})
            new = {"n_words": pa.array(np.diff(owner), pa.int64()), "hit_words": pa.array(hit_words, pa.list_(pa.int64())), "items": pa.array(found, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict({x: new.get(x, batch.column(x)) for x in batch.schema.names})

    return docs.mapInArrow(run, schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Documents (all columns kept) with n_words, hit_words (indexes of words inside benchmark windows) and items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. A window has `size` words;
    an item with fewer is one window, and one without words is never found. Rows without an item_id are not searched for. Null text has no words. Columns of `docs`
    named like the new ones are replaced. An empty benchmark leaves every document without hits.
    """
    windows = _windows(benchmark, size).persist()
    parts = max(1, -(-windows.count() * size // PATTERN_WORDS))
    none = {"n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<long>"), "items": F.array().cast("array<string>")}
    out = docs.withColumns(none)
    for part in range(parts):  # one, unless the benchmark is very large
        chosen = windows.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).collect()
        out = _scan(out, chosen, out.schema)
    windows.unpersist()
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document: words, words hit, items found, a digest of their ids, and whether it is contaminated."""
    found = benchmark_hits(docs.select("doc_id", "text"), benchmark, size)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Keep the documents that hold no benchmark window, with their columns as they are."""
    found = benchmark_hits(docs.select(F.struct("*").alias("row"), "text"), benchmark, size)
    return found.where(F.size("hit_words") == 0).select("row.*")
