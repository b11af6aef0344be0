"""Draw the documents that are most like a target text collection, by importance resampling on hashed word n-grams.

Both collections are described by how often each bucket of hashed runs of one to three words occurs. A bucket that is more
frequent in the target adds to a document's weight. Each weight gets random noise from the document's id, and the highest
scores are drawn, which equals drawing without replacement in proportion to the weights.

A batch's texts are joined with a sentinel between them, so that one regex pass finds all words. Runs of words that reach over a
sentinel are masked out by a search in the sentinels' places. The hash of a run follows from those of its words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from landcheck.llm.words import small_batches
from landcheck.session import materialize

#: A byte that no UTF-8 text holds.
SENTINEL = b"\xff"
WORDS = re.compile(rb"\xff|[^\x00-\x2F\x3A-\x60\x7B-\x7F\xff]+")
LONGEST_RUN = 3


@lru_cache(maxsize=4096)
def _after(length: int) -> np.ndarray:
    """How a crc32 changes when `length` bytes follow: for each of its four bytes a table of what it adds."""
    bits = np.array([0xEDB88320] + [1 << n for n in range(31)], np.uint32)  # images of the 32 bits under one bit more
    power, images = 8 * length, np.uint32(1) << np.arange(32, dtype=np.uint32)
    while power:
        if power & 1:
            images = _image(bits, images)
        bits = _image(bits, bits)
        power >>= 1
    byte = np.arange(256, dtype=np.uint32)
    return np.stack([_image(images, byte << np.uint32(8 * k)) for k in range(4)])


def _image(images: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values under the linear map that the images of the 32 bits give."""
    chosen = (values[:, None] >> np.arange(32, dtype=np.uint32)) & np.uint32(1)
    return np.bitwise_xor.reduce(np.where(chosen == 1, images, np.uint32(0)), axis=1)


def _moved(crc: np.ndarray, tables: np.ndarray, at: np.ndarray | int) -> np.ndarray:
    """What each crc32 adds to that of a longer string; tables[at] belongs to the length of the rest."""
    low = np.uint32(255)
    parts = [tables[at, k, (crc >> np.uint32(8 * k)) & low] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def run_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text; and for runs of one, two and three words the text and the bucket of each run."""
    found = WORDS.findall(b"".join(x + SENTINEL for x in texts.fill_null("").cast(pa.large_binary()).to_pylist()).lower())
    crc = np.fromiter(map(crc32, found), np.uint32, len(found))
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    stops = np.flatnonzero((crc == np.uint32(crc32(SENTINEL))) & (sizes == 1))
    lengths, place = np.unique(sizes, return_inverse=True)
    tables, blank = np.stack([_after(int(n)) for n in lengths]) if len(lengths) else np.zeros((0, 4, 256), np.uint32), _after(1)[None]
    text = np.searchsorted(stops, np.arange(len(found)))  # a sentinel counts to the text before it
    runs, hashes = [], crc
    for size in range(1, LONGEST_RUN + 1):
        if size > 1:
            spaced = _moved(hashes[:-1], blank, 0) ^ np.uint32(crc32(b" "))
            hashes = _moved(spaced, tables, place[size - 1 :]) ^ crc[size - 1 :]
        last = np.arange(size - 1, len(found))
        inside = np.searchsorted(stops, last, "right") == text[: len(last)]
        runs.append((text[: len(last)][inside], (hashes[inside] % np.uint32(buckets)).astype(np.int64)))
    return np.diff(stops, prepend=-1) - 1, runs


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of words in all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in small_batches(batches):
            for _, found in run_buckets(batch.column("text"), buckets)[1]:
                counts += np.bincount(found, minlength=buckets)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(there, pa.int32()), "found": pa.array(counts[there], pa.int64())})

    counts = np.zeros(buckets, np.int64)
    for bucket, found in texts.select("text").mapInArrow(run, "bucket int, found long").groupBy("bucket").agg(F.sum("found")).collect():
        counts[bucket] = found
    return counts


def gains(here: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one run of each bucket adds to a weight: 1000 times the logarithm of the ratio of smoothed shares, rounded down."""
    size = len(here)
    all_here, all_target = int(here.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1) * all_here / ((s + 1) * all_target))) for s, t in zip(here.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """Each document's words, runs of words, and sum of gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_words, runs = run_buckets(batch.column("text"), len(gain))
            features, weight = np.zeros(len(n_words), np.int64), np.zeros(len(n_words), np.int64)
            for text, bucket in runs:
                edges = np.searchsorted(text, np.arange(len(n_words) + 1))
                features += np.diff(edges)
                weight += np.diff(np.append(0, np.cumsum(gain[bucket]))[edges])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_words, features, weight))], ["doc_id", "n_words", "n_features", "weight"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Number all rows from 1 in an order, without gathering them in one task: column `place`.

    The sorted rows are written once. Their places follow from the number of rows in the partitions before.
    """
    sorted_rows = rows.orderBy(*order).select("*", F.monotonically_increasing_id().alias("place"))
    written = materialize(sorted_rows, "ranked")
    part = F.shiftright("place", 33)
    before, sizes = 0, []
    for number, size in sorted(written.groupBy(part.alias("part")).count().collect()):
        sizes.append((number, before - (number << 33) + 1))
        before += size
    starts = rows.sparkSession.createDataFrame(sizes, "part long, shift long")
    return written.join(F.broadcast(starts), part == F.col("part")).withColumn("place", F.col("place") + F.col("shift")).drop("part", "shift")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = 10_000) -> DataFrame:
    """Score every document (doc_id, text) by its likeness to the target's texts and draw the highest.

    Returns doc_id, n_words, n_features (runs of one to three words), weight, score, and rank for those drawn: `percent` in a
    hundred of the documents with at least `min_words` words. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z in lower case. Null text has no words. Equal scores go to the smaller doc_id. Repeated rows count and are drawn each by
    itself, an empty table gives no rows, and other columns are ignored. With an empty target, rare runs weigh most.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296)))
    scored = materialize(weights(docs, gain).withColumn("score", F.col("weight") + noise), "scores")
    eligible = F.col("n_words") >= min_words
    wanted = scored.where(eligible).count() * percent // 100
    placed = ranked(scored, eligible.desc(), F.col("score").desc(), "doc_id")
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= wanted, F.col("place")).alias("rank"))
