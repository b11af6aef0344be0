"""Exchange of hashes between bundles of documents.

Documents are dealt into bundles by a hash of their id. A bundle sends its distinct keys, packed as arrays and dealt by key,
to tasks that see all bundles with the same key, and gets back what it needs to know about them. A key that a third of all
documents hold is sent once by each bundle, so no task gathers a group of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Documents of a bundle, on average.
BUNDLE_ROWS = 1000
PACKED = "shard int, bundle long, keys binary, docs binary"


def bundled(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, text, the bundle and further columns of every document."""
    bundles = max(1, docs.count() // BUNDLE_ROWS)
    return docs.select(F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(bundles)).alias("bundle"), *more)


def shards(docs: DataFrame) -> int:
    """Into how many parts keys are dealt; a few for each shuffle partition."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def extremes(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key the smallest and, if it differs, the largest document."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    last = np.append(first[1:], True)[: len(keys)]
    start = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
    chosen = first | (last & (docs != docs[start]))
    return keys[chosen], docs[chosen]


def packed(bundle: int, keys: np.ndarray, docs: np.ndarray, parts: int) -> pa.Table:
    """One row for each part that holds any of the keys."""
    part = (keys >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    part, keys, docs = part[order], keys[order], docs[order]
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, np.int64)
    pairs = list(zip(edges[:-1], edges[1:]))
    return pa.table({
        "shard": pa.array(part[edges[:-1]], pa.int32()),
        "bundle": pa.array(np.full(len(pairs), bundle), pa.int64()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in pairs], pa.binary()),
        "docs": pa.array([docs[a:b].tobytes() for a, b in pairs], pa.binary()),
    })


def joined(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The arrays of a packed column behind each other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


SCHEMA = pa.schema([("shard", pa.int32()), ("bundle", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary())])


def _by_key(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """All keys of a task in order, their values and bundles, and where each distinct key starts."""
    rows = pa.Table.from_batches(list(batches), SCHEMA)
    keys, values = joined(rows["keys"], np.uint64), joined(rows["docs"], np.int64)
    bundle = np.repeat(rows["bundle"].to_numpy(), [len(x) // 8 for x in rows["keys"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return keys, values[order], bundle[order], np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _answers(keys: np.ndarray, values: np.ndarray, bundle: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each bundle."""
    order = np.argsort(bundle, kind="stable")
    keys, values, bundle = keys[order], values[order], bundle[order]
    edges = np.flatnonzero(np.append(True, bundle[1:] != bundle[:-1])[: len(bundle)])
    for a, b in zip(edges, np.append(edges[1:], len(bundle))):
        yield from packed(int(bundle[a]), keys[a:b], values[a:b], 1).to_batches()


def shared_keys(sent: DataFrame) -> DataFrame:
    """Send back to each bundle those of its keys that several documents hold, with the smallest of these documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, bundle, group = _by_key(batches)
        if len(keys):
            low, high, size = np.minimum.reduceat(docs, group), np.maximum.reduceat(docs, group), np.diff(np.append(group, len(keys)))
            shared = np.repeat(low < high, size)
            yield from _answers(keys[shared], np.repeat(low, size)[shared], bundle[shared])

    return sent.repartition(parts_of(sent), "shard").mapInArrow(run, PACKED)


def apart(rows: pa.Table) -> pa.Table:
    """The same packed keys as a second kind, which `summed_keys` sums apart from the first."""
    return rows.set_column(0, "shard", pc.subtract(pa.scalar(-1, pa.int32()), rows["shard"]))


def summed_keys(sent: DataFrame) -> DataFrame:
    """Send back to each bundle the sums of its keys' values over all bundles.

    Keys of the first kind come back (shard 0) if other bundles hold them too. Each task adds a row for bundle -1 with its number of
    keys whose sum is positive, and the sum of all values. Keys of the second kind come back (shard 1) if their sum is positive, and
    each task adds all of them once for bundle -1 (shard 2).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), SCHEMA)
        second = pc.less(rows["shard"], 0)
        keys, counts, bundle, group = _by_key(rows.filter(pc.invert(second)).to_batches())
        if len(keys):
            total, size = np.add.reduceat(counts, group), np.diff(np.append(group, len(keys)))
            yield from packed(-1, np.array([(total > 0).sum()], np.uint64), np.array([total.sum()]), 1).to_batches()
            shared = np.repeat(size > 1, size)
            yield from _answers(keys[shared], np.repeat(total, size)[shared], bundle[shared])
        keys, counts, bundle, group = _by_key(rows.filter(second).to_batches())
        if len(keys):
            total, size = np.add.reduceat(counts, group), np.diff(np.append(group, len(keys)))
            yield from _marked(packed(-1, keys[group][total > 0], total[total > 0], 1).to_batches(), 2)
            known = np.repeat(total > 0, size)
            yield from _marked(_answers(keys[known], np.repeat(total, size)[known], bundle[known]), 1)

    return sent.repartition(parts_of(sent), "shard").mapInArrow(run, PACKED)


def _marked(batches: Iterable[pa.RecordBatch], shard: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(0, "shard", pa.array(np.full(batch.num_rows, shard), pa.int32()))


def parts_of(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, missing: int = -1) -> np.ndarray:
    """The value of each key, known keys being sorted."""
    if not len(known):
        return np.full(len(keys), missing, np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], missing)


def received(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A bundle's keys in order, and their documents."""
    keys, docs = joined(rows["keys"], np.uint64), joined(rows["docs"], np.int64)
    order = np.argsort(keys)
    return keys[order], docs[order]


def with_answers(docs: DataFrame, answers: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """use(documents, answers) for every bundle."""
    return docs.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(use, schema)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of `width` values from each place on; at the end, of those that are left."""
    low, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        low[:-step] = np.minimum(low[:-step], low[step:])
        have += step
    return low
