"""Join documents whose sets of word shingles have a high Jaccard similarity, with signature trees.

Documents meet in cells: those with the same pair of least shingles under two random orders share one. With 28 such pairs,
two documents at the threshold of 0.75 miss each other with a chance of 1 in 10 billion, more similar ones hardly ever.
Within a cell, documents are leaves of a tree whose nodes hold the union of the documents' token bitmaps and the range of
their sizes. The tree is joined with itself from the top: a pair of nodes is dropped when its largest possible overlap is too
small, or when all its documents are known to be connected.

The first two pairs of orders connect most copies. Cells of the others are only searched if they still hold several
components, so that large groups of near copies are not compared over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from landcheck.llm import bundles
from landcheck.llm.graph import components
from landcheck.session import materialize, shared_dir, spread
from landcheck.llm.words import find_words, gather_spans, gram_hashes, mix, small_batches, span_hashes

PAIRS, FIRST_PAIRS = 28, 2
#: Documents of a cell that one task compares at once; larger cells are compared block by block.
BLOCK = 2048
FANOUT = 8
#: Bits that mark the ids of documents whose texts are needed.
BITS = 1 << 26
_ORDERS = np.random.default_rng(11).integers(0, 2**63, (2 * PAIRS, 2), dtype=np.uint64) | np.uint64(1)
CELLS = "shard int, cells binary, docs binary, sizes binary, sets binary"
LINKS = "a long, b long"
#: Marks rows that tell a bundle its documents' components.
LABELS = -1


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, in order, and where each text's begin."""
    words = find_words(column, lower=True)
    at, hashes = gram_hashes(words, size)
    owner, count = words.owner()[at], np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = span_hashes(words.hashes, words.bounds[short], words.bounds[short + 1]) + count[short].astype(np.uint64)
    if len(short):
        hashes, owner = np.concatenate((hashes, mix(whole))), np.concatenate((owner, short))
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(column) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def _cell_keys(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of non-empty sets, one column for each pair of orders."""
    least = lambda k: np.minimum.reduceat((sets ^ _ORDERS[k, 0]) * _ORDERS[k, 1], starts)
    return np.array([mix(mix(least(2 * k) + np.uint64(k)) + least(2 * k + 1)) for k in range(PAIRS)]).T


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """Each document's number of shingles, a hash of its set, and its keys for all pairs of orders; none for an empty set.

    Texts are read once for all searches, which need them again only for documents that meet others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets, bounds = shingle_sets(batch.column("text"), size)
            filled = np.flatnonzero(np.diff(bounds))
            keys = [b""] * batch.num_rows
            for k, own in zip(filled.tolist(), _cell_keys(sets, bounds[filled]) if len(filled) else ()):
                keys[k] = own.tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "bundle": batch.column("bundle"), "n_shingles": pa.array(np.diff(bounds), pa.int64()),
                "mark": pa.array(span_hashes(sets, bounds[:-1], bounds[1:]).view(np.int64)), "keys": pa.array(keys, pa.binary()),
            })

    return docs.mapInArrow(run, "doc_id long, bundle long, n_shingles long, mark long, keys binary")


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two non-empty sets in order have at least `percent` in a hundred of their union in common."""
    common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return 100 * common >= percent * (len(x) + len(y) - common)


class Tree:
    """Signature tree over the sets of one cell, joined with itself."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, percent: int):
        self.sizes = np.array([len(x) for x in sets])
        order = np.argsort(self.sizes, kind="stable")
        self.sets, self.sizes, self.labels, self.percent = [sets[k] for k in order], self.sizes[order], labels[order].copy(), percent
        self.order, n = order, len(sets)
        bits = 1 << max(8, int(4 * self.sizes[-1] - 1).bit_length())
        words, bit = np.zeros((n, bits // 64), np.uint64), np.concatenate(self.sets) & np.uint64(bits - 1)
        np.bitwise_or.at(words, (np.repeat(np.arange(n), self.sizes), (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
        # Shingles beyond one for each bit may overlap without showing in the bitmap.
        level = (words, self.sizes, self.sizes, self.sizes - np.bitwise_count(words).sum(axis=1), np.arange(n), np.arange(n) + 1)
        self.levels = [level]
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), FANOUT)
            last = np.minimum(at + FANOUT, len(level[0])) - 1
            level = (np.bitwise_or.reduceat(level[0], at), level[1][at], level[2][last], np.maximum.reduceat(level[3], at), level[4][at], level[5][last])
            self.levels.append(level)

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether nodes a and b may hold documents that are similar enough."""
        bitmaps, low, high, hidden, *_ = self.levels[level]
        overlap = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1) + np.minimum(hidden[a], hidden[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
        return overlap * (100 + self.percent) >= self.percent * (low[a] + low[b])

    def connected(self, level: int, a: int, b: int) -> bool:
        first, last = self.levels[level][4:]
        x, y = self.labels[first[a] : last[a]], self.labels[first[b] : last[b]]
        return bool((x == x[0]).all() and (y == x[0]).all())

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect all documents that similar pairs connect."""
        waiting = [(len(self.levels) - 1, 0, 0)]
        while waiting:
            level, a, b = waiting.pop()
            if self.connected(level, a, b):
                continue
            if level == 0:
                if similar(self.sets[a], self.sets[b], self.percent):
                    self.labels[self.labels == self.labels[b]] = self.labels[a]
                    yield self.order[a], self.order[b]
                continue
            below = len(self.levels[level - 1][0])
            x, y = (np.arange(FANOUT * k, min(FANOUT * k + FANOUT, below)) for k in (a, b))
            x, y = (z.ravel() for z in np.meshgrid(x, y, indexing="ij"))
            fit = (x <= y) if level > 1 else (x < y)
            x, y = x[fit], y[fit]
            fit = self.possible(level - 1, x, y)
            # Nodes with themselves come last here and so are joined first.
            waiting += sorted(((level - 1, i, j) for i, j in zip(x[fit].tolist(), y[fit].tolist())), key=lambda z: z[1] == z[2])


def _link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within the cells of one task."""
    rows = pa.Table.from_batches(list(batches))
    get = lambda name, kind: bundles.joined(rows[name], kind)
    found = [np.zeros((0, 2), np.int64)]
    cells, docs, sizes, data = get("cells", np.uint64), get("docs", np.int64).reshape(-1, 2), get("sizes", np.int64), get("sets", np.uint64)
    ends, order = np.cumsum(sizes), np.argsort(cells, kind="stable")
    edges = np.flatnonzero(np.diff(cells[order])) + 1
    for members in np.split(order, edges) if len(order) else ():
        if len(members) > 1 and len(set(docs[members, 1].tolist())) > 1:
            sets, ids = [data[ends[k] - sizes[k] : ends[k]] for k in members], docs[members, 0]
            # Two documents are all of their tree and need no bitmaps.
            pairs = [(0, 1)] * similar(*sets, percent) if len(sets) == 2 else list(Tree(sets, docs[members, 1], percent).links())
            pairs = np.array(pairs, np.int64).reshape(-1, 2)
            found.append(ids[pairs])
    a, b = np.concatenate(found).T
    yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})


def _labels(answers: pa.Table, ids: np.ndarray) -> np.ndarray:
    """The component of each document of a bundle; itself if none is known."""
    members, known = bundles.received(answers.filter(pc.equal(answers["shard"], LABELS)))
    found = bundles.look_up(ids.astype(np.uint64), members, np.arange(len(known)))
    return np.where(found < 0, ids, known[found] if len(known) else ids)


def _packed_labels(groups: DataFrame) -> DataFrame:
    """Components (doc_id, component_id, bundle) as one row for each bundle."""

    def run(rows: pa.Table) -> pa.Table:
        out = bundles.packed(rows["bundle"][0].as_py(), rows["doc_id"].to_numpy().view(np.uint64), rows["component_id"].to_numpy(), 1)
        return out.set_column(0, "shard", pa.array([LABELS] * out.num_rows, pa.int32()))

    return groups.groupBy("bundle").applyInArrow(run, bundles.PACKED)


def _about_those(docs: DataFrame, met: DataFrame) -> DataFrame:
    """The documents that packed rows name, and few others, so that most texts that meet no other aren't shuffled.

    One bit stands for all ids with the same hash; all bits together take 8 MB at most.
    """

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(np.unique(bundles.joined(batch.column("docs"), np.int64)[::2]))})

    bit = F.pmod(F.xxhash64("doc_id"), F.lit(BITS)) + 1
    place, bucket = F.bitmap_bit_position(bit), F.bitmap_bucket_number(bit).alias("bucket")
    bits = met.select("docs").mapInArrow(ids, "doc_id long").groupBy(bucket).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    chosen = docs.withColumn("bucket", bucket).join(F.broadcast(bits), "bucket")
    return chosen.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(docs.columns)


def _search(docs: DataFrame, signed: DataFrame, labels: DataFrame, size: int, percent: int, pairs: range) -> DataFrame:
    """Links found in the cells of some pairs of orders between documents that are not known to be connected."""
    parts = bundles.shards(docs)
    own = F.substring("keys", 8 * pairs.start + 1, 8 * len(pairs)).alias("keys")
    signed = signed.select("doc_id", "bundle", "n_shingles", "mark", own)

    def members(rows: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, components and keys of one document for each different set of a bundle."""
        ids, sizes, marks = (rows[x].to_numpy() for x in ("doc_id", "n_shingles", "mark"))
        order = np.lexsort((ids, sizes, marks))
        new = np.append(True, (np.diff(marks[order]) != 0) | (np.diff(sizes[order]) != 0))[: len(order)]
        chosen = order[new & (sizes[order] > 0)]
        keys = bundles.joined(rows["keys"].take(pa.array(chosen)), np.uint64).reshape(-1, len(pairs))
        return ids[chosen], _labels(answers, ids[chosen]), keys.T

    def send(rows: pa.Table, answers: pa.Table) -> pa.Table:
        ids, labels, keys = members(rows, answers)
        values = np.stack((labels, labels, mix(ids.astype(np.uint64)).view(np.int64), np.ones(len(ids), np.int64)), axis=1)
        return bundles.packed((rows if rows.num_rows else answers)["bundle"][0].as_py(), *_merged(keys.ravel(), np.tile(values, (len(keys), 1))), parts)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys that several components hold; those of the same documents get the same cell."""
        rows = pa.Table.from_batches(list(batches), bundles.SCHEMA)
        keys, values = bundles.joined(rows["keys"], np.uint64), bundles.joined(rows["docs"], np.int64).reshape(-1, 4)
        if len(keys):
            bundle = np.repeat(rows["bundle"].to_numpy(), [len(x) // 8 for x in rows["keys"].to_pylist()])
            found, total = _merged(keys, values)
            blocks = np.minimum(-(-total[:, 3] // BLOCK), 4095)
            cell = (mix(total[:, 2].view(np.uint64)) & ~np.uint64(4095)).view(np.int64) | blocks
            at = np.searchsorted(found, keys)
            mixed = (total[:, 0] < total[:, 1])[at]
            yield from bundles._answers(keys[mixed], cell[at][mixed], bundle[mixed])

    def meet(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """The cells in which documents of a bundle meet others, each with the document and its component."""
        known, cells = bundles.received(answers.filter(pc.not_equal(answers["shard"], LABELS)))
        if not len(known) or not rows.num_rows:
            return bundles.SCHEMA.empty_table()
        ids, labels, keys = members(rows, answers)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        doc = np.broadcast_to(np.arange(len(ids)), keys.shape)[hit]
        cell, doc = np.unique(np.stack((cells[at][hit].view(np.uint64), doc.astype(np.uint64))), axis=1)
        doc = doc.astype(np.int64)
        return bundles.packed(rows["bundle"][0].as_py(), cell, np.stack((ids[doc], labels[doc]), axis=1), 1)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        met, pair = bundles.joined(answers["keys"], np.uint64), bundles.joined(answers["docs"], np.int64).reshape(-1, 2)
        order = np.argsort(pair[:, 0], kind="stable")
        met, pair = met[order], pair[order]
        out: list[tuple] = []
        for batch in small_batches(rows.filter(pc.is_in(rows["doc_id"], pa.array(np.unique(pair[:, 0])))).to_batches()):
            sets, bounds = shingle_sets(batch.column("text"), size)
            new = batch.column("doc_id").to_numpy()
            low, high = (np.searchsorted(pair[:, 0], new, side) for side in ("left", "right"))
            place, _ = gather_spans(np.arange(len(pair)), low, high)
            doc, cell, labels = np.repeat(np.arange(len(new)), high - low), met[place], np.zeros(len(new), np.int64)
            labels[doc] = pair[place, 1]
            filled = np.diff(bounds)[doc] > 0
            doc, cell = doc[filled], cell[filled]
            blocks = (cell & np.uint64(4095)).astype(np.int64)
            # Each block of a large cell meets every other: a document goes to all pairs of blocks with its own.
            other = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            cell, doc, blocks = (np.repeat(x, blocks) for x in (cell, doc, blocks))
            own = (mix(new[doc].astype(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)
            cell = mix(cell + np.uint64(7) * mix((np.minimum(own, other) * 4096 + np.maximum(own, other)).astype(np.uint64)))
            shard = (cell >> np.uint64(33)).astype(np.int64) % parts
            for s in np.unique(shard).tolist():
                i = np.flatnonzero(shard == s)
                d = doc[i]
                out.append((s, cell[i].tobytes(), np.stack((new[d], labels[d]), 1).tobytes(), np.diff(bounds)[d].astype(np.int64).tobytes(), gather_spans(sets, bounds[d], bounds[d + 1])[0].tobytes()))
        names = [x.split()[0] for x in CELLS.split(", ")]
        return pa.table([pa.array([x[k] for x in out], pa.int32() if k == 0 else pa.binary()) for k in range(5)], names=names)

    sent = bundles.with_answers(signed, labels, send, bundles.PACKED).repartition(bundles.parts_of(docs), "shard")
    met = materialize(bundles.with_answers(signed, sent.mapInArrow(decide, bundles.PACKED).union(labels), meet, bundles.PACKED), "met")
    cells = bundles.with_answers(_about_those(docs, met), met, cut, CELLS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        return _link(batches, percent) if batches else iter(())

    return cells.repartition(bundles.parts_of(docs), "shard").mapInArrow(link, LINKS)


def _merged(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys; of their values the least, the greatest and two sums."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    group = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    if not len(group):
        return keys, values
    sums = np.add.reduceat(values[:, 2:], group)
    return keys[group], np.column_stack((np.minimum.reduceat(values[:, 0], group), np.maximum.reduceat(values[:, 1], group), sums))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Components of documents linked by 100 * intersection >= percent * union of their sets of `size`-word shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links. Words are read in lower case
    (A-Z). A text with fewer words is one shingle; one without words has an empty set and no links. Rows with the same
    doc_id are returned once each and belong together.
    """
    shared_dir(docs.sparkSession)
    rows = bundles.bundled(docs)
    none = docs.sparkSession.createDataFrame([], bundles.PACKED)
    signed = materialize(_signed(spread(rows), size), "signatures")
    copies = Window.partitionBy("bundle", "n_shingles", "mark")
    equal = signed.where("n_shingles > 0").select(F.col("doc_id").alias("a"), F.min("doc_id").over(copies).alias("b"))
    groups = components(equal.union(_search(rows, signed, none, size, percent, range(FIRST_PAIRS))))
    labels = _packed_labels(groups.join(rows.select("doc_id", "bundle"), "doc_id"))
    rest = _search(rows, signed, labels, size, percent, range(FIRST_PAIRS, PAIRS))
    groups = components(groups.toDF("a", "b").union(rest))
    return signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
