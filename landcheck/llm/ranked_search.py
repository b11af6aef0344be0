"""Rank all documents for each query text by term weights, with branch and bound on trees of documents.

Documents are first reduced to the terms that some query holds, and written in that form. A tree holds a batch of them: each
document is a path of its terms, from the most frequent on, so documents that begin alike share nodes. A node knows the highest
count of every term below it and the least length measure. This bounds what any document below can score for a query. The
search for a query goes down the most promising branch first and leaves out all branches that can't reach its best documents so
far. A task keeps the best documents of each query from tree to tree and passes only these on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from landcheck.llm.words import ALPHANUMERIC, find_words, small_batches
from landcheck.session import materialize

#: Characters of query texts that are searched for at once; more are searched for in several blocks.
BLOCK_CHARACTERS = 4_000_000
#: Documents that a branch is not divided for.
LEAF = 64
VECTORS = "doc_id long, n long, terms array<int>, counts array<long>"


class Queries(NamedTuple):
    terms: list[np.ndarray]  # of each query, as places in the vocabulary
    counts: list[np.ndarray]
    vocabulary: np.ndarray  # hashes of all terms, in order


def read_queries(texts: list[str | None]) -> Queries:
    words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    vocabulary, places = np.unique(words.hashes, return_inverse=True)
    pairs = [np.unique(places[a:b], return_counts=True) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    return Queries([x for x, _ in pairs], [x for _, x in pairs], vocabulary)


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and those of the vocabulary with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            at = np.minimum(np.searchsorted(vocabulary, words.hashes), max(0, len(vocabulary) - 1))
            known = vocabulary[at] == words.hashes if len(vocabulary) else np.zeros(len(at), bool)
            pairs, counts = np.unique(words.owner()[known] * max(1, len(vocabulary)) + at[known], return_counts=True)
            text, term = np.divmod(pairs, max(1, len(vocabulary)))
            offsets = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.bounds), pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, VECTORS)


def share(counts: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """The part of a term's weight that a document gets; it grows with the count and falls with the length measure."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * measure)


class Best:
    """The documents with the highest scores above 0, ties to smaller ids."""

    def __init__(self, wanted: int):
        self.wanted = wanted
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[good])
            first = np.lexsort((docs, -scores))[: self.wanted]
            self.scores, self.docs = scores[first], docs[first]
            if len(first) == self.wanted:
                self.least = max(1, int(self.scores[-1]))


class DocumentTree:
    """Documents as paths of terms; `terms` are numbered by falling frequency and stand in order within each document."""

    def __init__(self, docs: np.ndarray, measure: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        paths = terms.astype(">u4").tobytes()
        order = np.array(sorted(range(len(docs)), key=lambda i: paths[4 * starts[i] : 4 * starts[i + 1]]), np.int64)
        sizes = np.diff(starts)[order]
        self.starts = np.append(0, np.cumsum(sizes))
        entries = np.arange(self.starts[-1]) + np.repeat(starts[:-1][order] - self.starts[:-1], sizes)
        self.docs, measure, self.terms, counts = docs[order], measure[order], terms[entries], counts[entries]
        self.shares = share(counts, np.repeat(measure, sizes))
        self._grow()
        self._summarise(counts, measure)

    def _grow(self) -> None:
        """Divide documents by their next term as long as there are many; neighbouring small branches stay together."""
        self.spans, self.children = [(0, len(self.docs))], []
        depths, node = [0], 0
        while node < len(self.spans):
            (low, high), depth = self.spans[node], depths[node]
            edges = np.zeros(0, np.int64)
            while high - low > LEAF and not len(edges):
                at = self.starts[low:high] + depth
                going_on = at < self.starts[low + 1 : high + 1]
                if not going_on.any():
                    break
                following = np.where(going_on, self.terms[np.minimum(at, len(self.terms) - 1)], -1)
                edges = low + 1 + np.flatnonzero(np.diff(following))
                depth += 1
            first = len(self.spans)
            if len(edges):
                for edge, after in zip(edges.tolist(), [*edges[1:].tolist(), high]):
                    if after - low > LEAF:
                        self.spans.append((low, edge))
                        low = edge
                self.spans.append((low, high))
            depths += [depth] * (len(self.spans) - first)
            self.children.append((first, len(self.spans)))
            node += 1

    def _summarise(self, counts: np.ndarray, measure: np.ndarray) -> None:
        """For each node its terms, with the share that the highest count and the least measure below it would give."""
        found: list = [None] * len(self.spans)
        for node in range(len(self.spans) - 1, -1, -1):
            first, stop = self.children[node]
            if first < stop:
                terms, most, least = (np.concatenate([found[k][i] for k in range(first, stop)]) for i in range(3))
            else:
                low, high = self.spans[node]
                span = slice(self.starts[low], self.starts[high])
                terms, most, least = self.terms[span], counts[span], measure[low:high]
            order = np.argsort(terms, kind="stable")
            terms, most = terms[order], most[order]
            new = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
            found[node] = terms[new], np.maximum.reduceat(most, new), least.min(keepdims=True)
        self.node_starts = np.append(0, np.cumsum([len(x[0]) for x in found]))
        self.node_terms = np.concatenate([x[0] for x in found])
        self.node_shares = np.concatenate([share(most, least) for _, most, least in found])

    def search(self, weights: np.ndarray, best: Best) -> None:
        """Add the best documents under the given weight of every term."""
        waiting = [(0, best.least)]
        while waiting:
            node, bound = waiting.pop()
            if bound < best.least:
                continue
            first, stop = self.children[node]
            if first == stop:
                low, high = self.spans[node]
                a, b = self.starts[low], self.starts[high]
                best.add(np.add.reduceat(weights[self.terms[a:b]] * self.shares[a:b], self.starts[low:high] - a), self.docs[low:high])
                continue
            a, b = self.node_starts[first], self.node_starts[stop]
            bounds = np.add.reduceat(weights[self.node_terms[a:b]] * self.node_shares[a:b], self.node_starts[first:stop] - a)
            order = np.argsort(bounds)
            waiting += [(first + int(k), int(bounds[k])) for k in order if bounds[k] >= best.least]


def _search_block(docs: DataFrame, rows: list, results: int) -> DataFrame:
    """The best documents for some queries; a query is named by its place in `rows`."""
    queries = read_queries([x["text"] for x in rows])
    vectors = materialize(term_vectors(docs, queries.vocabulary), "vectors")
    filled, length = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for term, there in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = there
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * x + 1))) for x in holding.tolist()], np.int64)
    place = np.empty(len(holding), np.int64)
    place[np.argsort(-holding, kind="stable")] = np.arange(len(place))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, weights = [Best(results) for _ in queries.terms], np.zeros(len(place), np.int64)
        for batch in batches:
            starts = np.append(0, np.cumsum(batch.column("terms").value_lengths().to_numpy()))
            terms, counts = place[batch.column("terms").flatten().to_numpy()], batch.column("counts").flatten().to_numpy()
            order = np.lexsort((terms, np.repeat(np.arange(batch.num_rows), np.diff(starts))))
            measure = np.array([75 + 25 * n * filled // length for n in batch.column("n").to_pylist()], np.int64)
            tree = DocumentTree(batch.column("doc_id").to_numpy(), measure, starts, terms[order], counts[order])
            for found, query, times in zip(best, queries.terms, queries.counts):
                if len(query):
                    weights[place[query]] = weight[query] * times
                    tree.search(weights, found)
                    weights[place[query]] = 0
        for query, found in enumerate(best):
            columns = [pa.array(np.full(len(found.docs), query), pa.int32()), pa.array(found.docs), pa.array(found.scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    found = vectors.where("size(terms) > 0").mapInArrow(run, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)


def search(docs: DataFrame, queries: DataFrame, results: int = 20) -> DataFrame:
    """The `results` documents (doc_id, text) with the highest scores above 0 for each query (item_id, text).

    Returns item_id, rank from 1, doc_id and score; equal scores go to the smaller doc_id. Terms are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z in lower case, and are told apart by hashes of 64 bits. Null text has no terms, and
    a query without terms finds nothing. Repeated documents are found each by itself, and repeated queries get their own results.
    Documents without an id are left out altogether. Empty tables give no rows. Other columns are ignored.
    """
    spark, kind = docs.sparkSession, queries.schema["item_id"].dataType
    docs, queries = docs.where("doc_id is not null").select("doc_id", "text"), queries.select("item_id", "text")
    blocks = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS
    names = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item_id", kind)])
    parts = []
    for block in range(blocks):  # one, unless there are very many queries
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = spark.createDataFrame([(k, x["item_id"]) for k, x in enumerate(rows)], names)
        parts.append(_search_block(docs, rows, results).join(F.broadcast(items), "query"))
    return reduce(DataFrame.unionAll, parts).select("item_id", "rank", "doc_id", "score")
