"""Quality classification by learned subword embeddings.

A document is the mean of the vectors of its words, of the words' character n-grams and of its word pairs, all hashed into
one table of vectors; a softmax over that mean gives the class. Table and softmax are trained by stochastic gradient
descent in numpy. A pair of equal words counts as one feature whatever the word is, so that repetition can be learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from landcheck.llm.sampling import about
from landcheck.llm.words import _BYTES, Lexicon, Words, find_words, gather_spans, mix, small_batches, span_hashes, sums_by_text

BUCKETS = 1 << 17
GRAMS = (3, 4)
#: How often a pair of equal words counts.
REPETITION = 5


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _word_features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the chosen words and their character n-grams, and the place of each one's word in `chosen`."""
    data, bounds = gather_spans(words.data, words.starts[chosen], words.ends[chosen])
    owner = np.repeat(np.arange(len(chosen)), np.diff(bounds))
    buckets, owners = [_bucket(words.hashes[chosen])], [np.arange(len(chosen))]
    for size in GRAMS:
        at = np.flatnonzero(np.arange(len(data)) + size <= bounds[1:][owner])
        buckets.append(_bucket(span_hashes(_BYTES[data], at, at + size) + np.uint64(size)))
        owners.append(owner[at])
    return np.concatenate(buckets), np.concatenate(owners)


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of neighbouring words in a text, and the second word of each pair; equal words several times."""
    second = np.setdiff1d(np.arange(1, len(words.hashes)), words.bounds)
    second = np.repeat(second, np.where(words.hashes[second - 1] == words.hashes[second], REPETITION, 1))
    a, b = words.hashes[second - 1], words.hashes[second]
    return _bucket(np.where(a == b, np.uint64(1), mix(a * np.uint64(3) + b))), second


def _features(docs: DataFrame) -> DataFrame:
    """Each document's buckets and their shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = find_words(batch.column("text"))
            buckets, owners = _word_features(words, np.arange(len(words.hashes)))
            pairs, second = _pairs(words)
            text = words.owner()
            keys, counts = np.unique(np.concatenate((text[owners], text[second])) * BUCKETS + np.concatenate((buckets, pairs)), return_counts=True)
            edges = np.searchsorted(keys, np.arange(batch.num_rows + 1) * BUCKETS)
            shares = counts / np.maximum(1, np.repeat(np.add.reduceat(np.append(counts, 0), edges[:-1]) * (np.diff(edges) > 0), np.diff(edges)))
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"),
                "buckets": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys % BUCKETS, pa.int32())),
                "shares": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(shares, pa.float32())),
            })

    return docs.select("label", "text").mapInArrow(run, "label int, buckets array<int>, shares array<float>")


def learn_quality(labelled: DataFrame, sample_rows: int = 4000, size: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train on about `sample_rows` rows of (doc_id, text, label 0/1), both labels with the same weight.

    Returns each bucket's part in the log-odds of label 1 and the log-odds of an empty text: the mean and the softmax's
    weights are linear, so a bucket's vector acts through this one number.
    """
    rows = _features(about(labelled.where("label in (0, 1)"), sample_rows)).toArrow()
    labels = rows.column("label").to_numpy()
    columns = [[(c.values.to_numpy(), c.offsets.to_numpy()) for c in rows.column(name).chunks] for name in ("buckets", "shares")]
    docs = [(b[i:j], s[i:j]) for (b, at), (s, _) in zip(*columns) for i, j in zip(at[:-1], at[1:])]
    random = np.random.default_rng(seed)
    vectors, moved = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32), np.full(BUCKETS, 1e-8, np.float32)
    balance = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))
    weights, bias = random.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs if len(docs) else 0):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(len(docs)):
            buckets, shares = docs[k]
            mean = shares @ vectors[buckets]
            odds = mean @ weights + bias
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[labels[k]] -= 1
            wrong *= balance[labels[k]]
            pull = weights @ wrong
            moved[buckets] += shares**2 * (pull @ pull)
            vectors[buckets] -= step * (shares / np.sqrt(moved[buckets]))[:, None] * pull * 0.2
            weights -= 0.1 * step * np.outer(mean, wrong)
            bias -= 0.02 * step * wrong
    return vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.3) -> DataFrame:
    """Add score (0 to 1, the chance of label 1) and predicted (1 from the threshold on), judged by the whole text alone.

    Null and empty texts get the score of a document without features. Columns of these names are replaced.
    """
    parts, empty = model
    state: dict = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = state.setdefault("known", Lexicon(2))
        for batch in small_batches(batches):
            words = find_words(batch.column("text"))

            def compute(i: np.ndarray) -> np.ndarray:
                buckets, owners = _word_features(words, i)
                return np.stack((np.bincount(owners, parts[buckets], len(i)), np.bincount(owners, minlength=len(i))), axis=1)

            odds = np.full(batch.num_rows, empty)
            if len(words.hashes):
                rows, places = known.look_up(words.hashes, compute)
                values = rows[places]
                pairs, second = _pairs(words)
                values[:, 0] += np.bincount(second, parts[pairs], len(values))
                values[:, 1] += np.bincount(second, minlength=len(values))
                sums = sums_by_text(values, words.bounds)
                odds += sums[:, 0] / np.maximum(1, sums[:, 1])
            score = 1 / (1 + np.exp(-odds))
            new = {"score": pa.array(score, pa.float64()), "predicted": pa.array(score >= threshold).cast(pa.int32())}
            yield pa.RecordBatch.from_pydict({x: new.get(x, batch.column(x)) for x in batch.schema.names})

    out = docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    return out.mapInArrow(run, out.schema)
