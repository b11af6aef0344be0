"""Language identification by unigram models over subword pieces, summed over all segmentations of each word.

Every language has a probability for each piece of a public vocabulary. A word's probability is the sum over every way of
cutting it into pieces, which a forward pass over its bytes computes. The probabilities are learned by expectation
maximisation with the same pass and its reverse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from landcheck.llm.sampling import about_of_each
from landcheck.llm.words import _BYTES, Lexicon, find_words, gather_spans, small_batches, span_hashes, sums_by_text

UNDETERMINED = "und"
#: Bytes of a word that are scored together; longer words are scored in parts.
PART = 32


def read_pieces(model_file: str) -> list[bytes]:
    """The pieces of a SentencePiece vocabulary, a leading blank marking a word's start, and every single byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {
        model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }
    return sorted({x for x in pieces if b" " not in x[1:] and len(x) <= PART + 1} | {bytes([i]) for i in range(256)})


class Lattice:
    """All segmentations of some words: one edge for each piece at each place, from byte to byte."""

    def __init__(self, pieces: list[bytes]):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(x) for x in pieces])
        starts = ends - [len(x) for x in pieces]
        keys = span_hashes(_BYTES[data], starts, ends)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.lengths = sorted({len(x) for x in pieces})
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys & np.uint64((1 << 20) - 1)] = True

    def edges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Set the edges of the given spans, each read with a blank before it."""
        text, bounds = gather_spans(np.append(data, np.uint8(0x20)), starts, ends)
        n = len(starts)
        marked = np.full(len(text) + n, 0x20, np.uint8)
        word = np.repeat(np.arange(n), ends - starts)
        marked[np.arange(len(text)) + word + 1] = text
        first = bounds[:-1] + np.arange(n)
        self.first, self.last = first + np.arange(n), bounds[1:] + 2 * np.arange(n) + 1  # a word has one more node than bytes
        stop = np.repeat(bounds[1:] + np.arange(n) + 1, ends - starts + 1)
        owner = np.repeat(np.arange(n), ends - starts + 1)
        values, found = _BYTES[marked], []
        for size in self.lengths:
            at = np.flatnonzero(np.arange(len(marked)) + size <= stop)
            if not len(at):
                break
            keys = span_hashes(values, at, at + size)
            likely = self.maybe[keys & np.uint64((1 << 20) - 1)]
            at, keys = at[likely], keys[likely]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            real = self.keys[place] == keys
            at, place = at[real], place[real]
            found.append((at + owner[at], at + owner[at] + size, at - first[owner[at]], np.full(len(at), size), self.order[place]))
        self.source, self.target, depth, size, self.piece = (np.concatenate(x) for x in zip(*found))
        self.nodes = len(marked) + n
        self.forth = self._layers(depth + size, self.target)
        self.back = self._layers(-depth, self.source)

    @staticmethod
    def _layers(depth: np.ndarray, node: np.ndarray) -> list[tuple]:
        """Edges by the depth of the node they add to, those of a node together."""
        order = np.lexsort((node, depth))
        layers = []
        for edges in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            group = np.flatnonzero(np.diff(node[edges], prepend=-1))
            layers.append((edges, group, node[edges][group]))
        return layers

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of reaching each node; chances: pieces x models."""
        reach = np.zeros((self.nodes, chances.shape[1]))
        reach[self.first] = 1
        for edges, group, node in self.forth:
            reach[node] = np.add.reduceat(reach[self.source[edges]] * chances[self.piece[edges]], group)
        return reach

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in words that occur `counts` times (words x models)."""
        reach, rest = self.forward(chances), np.zeros((self.nodes, chances.shape[1]))
        rest[self.last] = counts / np.maximum(reach[self.last], 1e-300)
        for edges, group, node in self.back:
            rest[node] = np.add.reduceat(rest[self.target[edges]] * chances[self.piece[edges]], group)
        uses = reach[self.source] * rest[self.target] * chances[self.piece]
        return np.stack([np.bincount(self.piece, x, len(chances)) for x in uses.T], axis=1)


def _parts(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut long words into parts."""
    count = -(-(ends - starts) // PART)
    if not len(count) or count.max() == 1:
        return starts, ends, bounds
    before = np.concatenate(([0], np.cumsum(count)))
    new = np.repeat(starts, count) + PART * (np.arange(before[-1]) - np.repeat(before[:-1], count))
    return new, np.minimum(new + PART, np.repeat(ends, count)), before[bounds]


def _word_counts(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = find_words(batch.column("text"), lower=True)
            starts, ends, bounds = _parts(words.starts, words.ends, words.bounds)
            table = pa.table({
                "lang": batch.column("lang").take(pa.array(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))),
                "word": pa.array([words.data[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            })
            counts = table.group_by(["lang", "word"]).aggregate([([], "count_all")]).rename_columns(["lang", "word", "n"])
            yield from counts.combine_chunks().to_batches()

    return docs.select("lang", "text").mapInArrow(run, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame, pieces: list[bytes], sample_rows: int = 1000, rounds: int = 3) -> tuple[list[str], np.ndarray]:
    """The languages in `lang` and the pieces' probabilities in each, learned from about `sample_rows` documents of all languages."""
    rows = _word_counts(about_of_each(docs.where("lang is not null and text is not null"), sample_rows, "lang")).toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    if not languages:
        return [], np.zeros((len(pieces), 0))
    words = rows.column("word").combine_chunks().dictionary_encode()
    words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
    counts = np.zeros((len(words.dictionary), len(languages)))
    np.add.at(counts, (words.indices.to_numpy(), np.searchsorted(languages, rows.column("lang").to_pylist())), rows.column("n").to_numpy())
    sizes = np.array([len(x.as_py()) for x in words.dictionary])
    data, ends = np.frombuffer(b"".join(words.dictionary.to_pylist()), np.uint8), np.cumsum(sizes)
    lattice = Lattice(pieces)
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds):
        uses = np.full_like(chances, 0.01)
        for part in np.array_split(np.arange(len(ends)), len(ends) // 20_000 + 1):  # for bounded memory
            lattice.edges(data, (ends - sizes)[part], ends[part])
            uses += lattice.expected(chances, counts[part])
        chances = uses / uses.sum(axis=0)
    return languages, chances


def identify(docs: DataFrame, pieces: list[bytes], languages: list[str], chances: np.ndarray) -> DataFrame:
    """Add lang_pred and score (the language's share among all) to every document, judged by its whole text alone.

    Null texts and texts without a letter get `und` and 0, and so does everything if no language was learned. Equal
    scores go to the first language in alphabetical order. Columns of these names are replaced.
    """
    state: dict = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not state:
            state.update(lattice=Lattice(pieces), known=Lexicon(len(languages)))
        lattice = state["lattice"]
        for batch in small_batches(batches):
            words = find_words(batch.column("text"), lower=True)
            starts, ends, bounds = _parts(words.starts, words.ends, words.bounds)
            sums = np.zeros((batch.num_rows, len(languages)))
            if len(starts) and languages:

                def compute(i: np.ndarray) -> np.ndarray:
                    lattice.edges(words.data, starts[i], ends[i])
                    return np.log(lattice.forward(chances)[lattice.last])

                hashes = words.hashes if len(starts) == len(words.starts) else span_hashes(_BYTES[words.data], starts, ends)
                rows, places = state["known"].look_up(hashes, compute)
                sums = sums_by_text(rows[places], bounds)
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if languages:
                best = sums.argmax(axis=1)
                score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                names = np.where(letters, np.array(languages, object)[best], UNDETERMINED)
            else:
                names, score = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            new = {"lang_pred": pa.array(names, pa.string()), "score": pa.array(np.where(letters, score, 0.0))}
            yield pa.RecordBatch.from_pydict({x: new.get(x, batch.column(x)) for x in batch.schema.names if x != "text"})

    out = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)})
    return out.mapInArrow(run, out.drop("text").schema)
