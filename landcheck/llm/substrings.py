"""Remove byte strings that already occur earlier in the corpus, found on Burrows-Wheeler transforms.

1. Each window of bytes has an anchor, the short string in it with the least hash. Equal windows have equal anchors, so only
   windows whose anchor occurs twice or more can repeat.
2. Stretches of such windows with one anchor go to the task of that anchor; equal stretches are sent once by each bundle.
3. A task joins its stretches into one text and orders its suffixes. From the intervals of suffixes with a common prefix,
   a breadth-first search extends the prefixes backwards and so finds the common prefixes of neighbours by increasing
   length. It stops at the minimum length: what it has not parted by then repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landcheck.llm import bundles
from landcheck.llm.words import _BYTES, gather_spans, mix, small_batches, span_hashes, text_bytes

ANCHOR = 24
NEVER = np.uint64(2**64 - 1)
#: Bytes by which suffixes are ordered before the search starts.
SEED = 8
#: Bytes of text whose suffixes are ordered at once.
BLOCK = 1 << 19
STRETCHES = "shard int, bundle long, anchors binary, sizes binary, docs binary, starts binary, places binary, data binary, from binary, to binary"


def _anchors(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and anchors of all windows, and the hash of the short string at each byte."""
    length, n = min(ANCHOR, size), len(data)
    end = np.repeat(offsets[1:], np.diff(offsets))
    at = np.flatnonzero(np.arange(n) + length <= end)
    dense = np.full(n, NEVER)
    dense[at] = span_hashes(_BYTES[data], at, at + length)
    starts = np.flatnonzero(np.arange(n) + size <= end)
    return starts, (bundles.sliding_min(dense, size - length + 1)[starts] if n else dense), dense


def _anchor_places(starts: np.ndarray, anchors: np.ndarray, dense: np.ndarray, width: int) -> np.ndarray:
    """Where the anchors of the windows stand, all places of equal ones included."""
    highest = np.full(len(dense), NEVER)  # inverted, for a sliding maximum over the windows that hold a place
    highest[starts] = ~anchors
    return np.flatnonzero((~bundles.sliding_min(highest[::-1], width)[::-1] == dense) & (dense != NEVER)) if len(dense) else starts


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotations of a text ordered by at least `depth` bytes, and the first SEED bytes of each place as a number."""
    n = len(text)
    ring = np.resize(text, n + SEED).astype(np.uint64)
    seeds = np.zeros(n, np.uint64)
    for k in range(SEED):
        seeds = (seeds << np.uint64(8)) | ring[k : k + n]
    order, known = np.argsort(seeds), SEED
    # A rank is the place in the order where a group of equal strings begins. Only groups of two or more are sorted again.
    new = np.append(True, seeds[order[1:]] != seeds[order[:-1]])[:n]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    places = np.arange(n)
    while known < depth:
        alone = new[places] & np.append(new[1:], True)[places]
        places = places[~alone]
        if not len(places):
            break
        at = order[places]
        keys = rank[at] * n + rank[(at + known) % n]
        turn = np.argsort(keys)
        at, keys = at[turn], keys[turn]
        order[places] = at
        new[places] = np.append(True, keys[1:] != keys[:-1])
        rank[at] = np.maximum.accumulate(np.where(new[places], places, 0))
        known *= 2
    return order, seeds


def repeats(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotations of a text in order, and whether each shares its first `size` bytes with the one before it.

    size must be SEED or more.
    """
    n = len(text)
    order, seeds = suffix_order(text, size + 1)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before, after = place[order - 1], place[(order + 1) % n]  # the transform's step back, and its reverse
    first, last_byte = text[order], text[order - 1]
    # Common prefixes shorter than SEED follow from the seeds; -1 is not known yet.
    differ = seeds[order][1:] ^ seeds[order][:-1]
    prefix = np.full(n + 1, -1, np.int16)
    prefix[0] = prefix[n] = 0
    for k in range(SEED):
        prefix[1:n][(prefix[1:n] < 0) & (differ >> np.uint64(8 * (SEED - 1 - k)) > 0)] = k
    edges = np.flatnonzero(prefix >= 0)
    new = prefix[edges[1:]] == SEED - 1
    new |= edges[1:] == n
    left, right = edges[:-1][new], edges[1:][new]
    for length in range(SEED, size):
        if not len(left):
            break
        # Every suffix in an interval, one byte longer to the left: intervals for each byte, in the same order.
        at, _ = gather_spans(np.arange(n), left, right)
        low, high = np.repeat(left, right - left), np.repeat(right, right - left)
        to, byte = before[at], last_byte[at]
        inside = lambda y, ok: ok & (first[y] == byte) & (after[y] >= low) & (after[y] < high)
        begins = np.sort(to[~inside(np.maximum(to - 1, 0), to > 0)])
        ends = np.sort(to[~inside(np.minimum(to + 1, n - 1), to < n - 1)]) + 1
        new = prefix[ends] < 0
        prefix[ends[new]] = length
        left, right = begins[new], ends[new]
    return order, prefix[:n] < 0


def _spans(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], covered.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _cover(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches that follow each other, computed for about BLOCK bytes at a time."""
    parts = np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts // BLOCK)) + 1)
    return np.concatenate([span_hashes(_BYTES[data[starts[i[0]] : ends[i[-1]]]], starts[i] - starts[i[0]], ends[i] - starts[i[0]]) for i in parts])


def _blocks(chosen: np.ndarray, anchors: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split stretches into blocks of about BLOCK bytes; those with the same anchor stay together."""
    chosen = chosen[np.argsort(anchors[chosen], kind="stable")]
    before = np.cumsum(sizes[chosen]) - sizes[chosen]
    first = np.append(True, np.diff(anchors[chosen]) > 0)[: len(chosen)]
    block = np.maximum.accumulate(np.where(first, before, 0)) // BLOCK
    return np.split(chosen, np.flatnonzero(np.diff(block)) + 1)


def _later_spans(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Spans of repeated strings in joined stretches, but for each string's earliest place: stretch, start and end in it."""
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(text)) - bounds[stretch]
    whole = offset + size <= sizes[stretch]
    when = (np.unique(docs, return_inverse=True)[1][stretch] << 32) + starts[stretch] + offset
    when[~whole] = np.iinfo(np.int64).max
    order, same = repeats(text, size)
    group = np.flatnonzero(~same)
    earliest = np.repeat(np.minimum.reduceat(when[order], group), np.diff(np.append(group, len(order))))
    later = order[whole[order] & (when[order] > earliest)]
    a, b = _spans(_cover(later, later + size, len(text)))
    cut = np.setdiff1d(bounds[1:-1], np.concatenate((a, b)))  # a span may run on into the next stretch
    cut = cut[np.searchsorted(a, cut, "right") > np.searchsorted(b, cut, "right")]
    a, b = np.sort(np.append(a, cut)), np.sort(np.append(b, cut))
    k = stretch[a]
    return k, a - bounds[k], b - bounds[k]


def _find(rows: pa.Table, size: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans in the stretches of one task, as places in their bundles."""
    get = lambda name, kind: bundles.joined(rows[name], kind)
    sizes, docs, starts, places, data = get("sizes", np.int64), get("docs", np.int64), get("starts", np.int64), get("places", np.int64), get("data", np.uint8)
    bundle = np.repeat(rows["bundle"].to_numpy(), [len(x) // 8 for x in rows["sizes"].to_pylist()])
    ends = np.cumsum(sizes)
    owners = [np.repeat(rows["bundle"].to_numpy(), [len(x) // 8 for x in rows["from"].to_pylist()])]
    low, high = [get("from", np.int64)], [get("to", np.int64)]
    if len(sizes):
        keys = mix(_stretch_hashes(data, ends - sizes, ends) + sizes.astype(np.uint64))
        order = np.lexsort((starts, docs, keys))
        copy = np.zeros(len(sizes), bool)
        copy[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        owners.append(bundle[copy]), low.append(places[copy]), high.append(places[copy] + sizes[copy])
        for kept in _blocks(np.flatnonzero(~copy), get("anchors", np.uint64), sizes):
            text, _ = gather_spans(data, (ends - sizes)[kept], ends[kept])
            k, a, b = _later_spans(text, sizes[kept], docs[kept], starts[kept], size)
            owners.append(bundle[kept][k]), low.append(places[kept][k] + a), high.append(places[kept][k] + b)
    owner, low, high = np.concatenate(owners), np.concatenate(low), np.concatenate(high)
    order = np.argsort(owner, kind="stable")
    owner, low, high = owner[order], low[order], high[order]
    edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)) if len(owner) else np.zeros(1, np.int64)
    for a, b in zip(edges[:-1], edges[1:]):
        yield from bundles.packed(int(owner[a]), low[a:b].view(np.uint64), high[a:b], 1).to_batches()


def without_repeats(docs: DataFrame, size: int = 100) -> DataFrame:
    """Remove every byte in a string of `size` bytes that also starts earlier: in a smaller doc_id, or before in its document.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and `kept` (the bytes left). Overlapping occurrences count,
    matches never cross documents, and strings are judged on the input. Null text is empty. Of rows with the same doc_id
    and text, all but one count as later.
    """
    docs, parts = bundles.bundled(docs), bundles.shards(docs)
    width = size - min(ANCHOR, size) + 1

    def ordered(rows: pa.Table) -> pa.Table:
        return rows.take(np.argsort(rows["doc_id"].to_numpy(), kind="stable")).combine_chunks()

    def send(rows: pa.Table) -> pa.Table:
        bundle, keys, places, base = rows["bundle"][0].as_py(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for batch in small_batches(rows.to_batches()):
            data, offsets = text_bytes(batch.column("text"))
            starts, anchors, dense = _anchors(data, offsets, size)
            at = _anchor_places(starts, anchors, dense, width)
            keys.append(dense[at])
            places.append(at + base + (bundle << 36))
            base += len(data)
        return bundles.packed(bundle, *bundles.extremes(np.concatenate(keys), np.concatenate(places)), parts)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known = bundles.received(answers)[0]
        found, base, bundle = [], 0, (rows if rows.num_rows else answers)["bundle"][0].as_py()
        for batch in small_batches(ordered(rows).to_batches()):
            data, offsets = text_bytes(batch.column("text"))
            starts, anchors, _ = _anchors(data, offsets, size)
            turn = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1))[: len(starts)])
            low, high = starts[turn], starts[np.append(turn[1:], len(starts))[: len(turn)] - 1] + size
            likely = bundles.look_up(anchors[turn], known, np.ones(len(known), np.int64)) > 0
            low, high, anchor = low[likely], high[likely], anchors[turn][likely]
            text = np.searchsorted(offsets, low, "right") - 1
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found.append((anchor, high - low, ids[text], low - offsets[text], low + base, span_hashes(_BYTES[data], low, high), gather_spans(data, low, high)[0]))
            base += len(data)
        anchor, sizes, ids, starts, places, hashes, data = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, k) for k in "Qqqqq" "QB")
        once = np.zeros(len(sizes), bool)
        once[np.unique(mix(hashes + sizes.astype(np.uint64)), return_index=True)[1]] = True
        ends, part = np.cumsum(sizes), (anchor >> np.uint64(33)).astype(np.int64) % parts
        out = []
        for shard in np.unique(part[once]).tolist():
            i = np.flatnonzero(once & (part == shard))
            out.append((shard, [x[i].tobytes() for x in (anchor, sizes, ids, starts, places)] + [gather_spans(data, (ends - sizes)[i], ends[i])[0].tobytes(), b"", b""]))
        if not once.all():  # copies within the bundle need no search
            out.append((bundle % parts, [b""] * 6 + [places[~once].tobytes(), (places + sizes)[~once].tobytes()]))
        names = [x.split()[0] for x in STRETCHES.split(", ")]
        columns = [pa.array([k for k, _ in out], pa.int32()), pa.array([bundle] * len(out), pa.int64())]
        return pa.table(columns + [pa.array([x[k] for _, x in out], pa.binary()) for k in range(8)], names=names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            yield from _find(pa.Table.from_batches(batches), size)

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = ordered(rows)
        data, offsets = text_bytes(rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string()))
        gone = _cover(bundles.joined(answers["keys"], np.int64), bundles.joined(answers["docs"], np.int64), len(data))
        begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
        edge = offsets[:-1][np.diff(offsets) > 0]
        begins[edge] = gone[edge]
        count = lambda flags: pa.array(np.append(0, np.cumsum(flags))[offsets[1:]] - np.append(0, np.cumsum(flags))[offsets[:-1]], pa.int64())
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.table({"doc_id": rows["doc_id"], "n_bytes": pa.array(np.diff(offsets), pa.int64()), "n_removed": count(gone), "n_spans": count(begins), "kept": pa.array(kept, pa.binary())})

    shared = bundles.shared_keys(docs.groupBy("bundle").applyInArrow(send, bundles.PACKED))
    stretches = bundles.with_answers(docs, shared, cut, STRETCHES)
    spans = stretches.repartition(bundles.parts_of(docs), "shard").mapInArrow(find, bundles.PACKED)
    return bundles.with_answers(docs, spans, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
