"""Remove passages of consecutive words that an earlier document already holds.

1. Each window of words has an anchor, the short run of words in it with the least hash. Equal windows have equal anchors,
   so only windows whose anchor occurs in several documents can repeat.
2. Those windows are hashed and compared across all documents, which confirms the recurring ones and their first document.
3. Each bundle of documents compiles the recurring passages that it holds into an Aho-Corasick automaton and streams all its
   documents through it. The automaton reads one character per word and finds blocks of half a window: every recurring
   window holds one of them whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landcheck.llm import bundles
from landcheck.llm.words import Words, find_words, gram_hashes, small_batches

ANCHOR = 10
NEVER = np.uint64(2**64 - 1)


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of each window."""
    length = min(ANCHOR, size)
    at, hashes = gram_hashes(words, length)
    dense = np.full(len(words.hashes), NEVER)
    dense[at] = hashes
    n = len(words.hashes)
    starts = np.flatnonzero(np.arange(n) + size <= np.repeat(words.bounds[1:], np.diff(words.bounds)))
    return starts, bundles.sliding_min(dense, size - length + 1)[starts] if n else dense


def _automaton(codes: np.ndarray, windows: np.ndarray, half: int):
    """Blocks of `half` words at regular places that lie in one of the windows."""
    import ahocorasick

    blocks = np.unique(-(-windows // half) * half)
    text, found = characters(codes), ahocorasick.Automaton()
    for at in blocks.tolist():
        found.add_word(text[at : at + half], half)
    found.make_automaton()
    return found, text


def characters(codes: np.ndarray) -> str:
    """One character per code; codes beyond a million may share one."""
    codes = codes % 1_000_000 + 1
    return (codes + (codes >= 0xD800) * 0x800).astype("<u4").tobytes().decode("utf-32-le")


def without_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every word in a run of `size` words that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and `kept`, the words left joined by blanks. Runs are judged on the input. Null
    text has no words. Rows with the same doc_id count as one document and are each returned; repeats within a document
    stay.
    """
    docs, parts = bundles.bundled(docs), bundles.shards(docs)
    half = max(1, size // 2)

    def send(rows: pa.Table) -> pa.Table:
        keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in small_batches(rows.to_batches()):
            words = find_words(batch.column("text"))
            starts, anchors = _anchors(words, size)
            owner = words.owner()[starts]
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]))[: len(anchors)]
            keys.append(anchors[new])
            ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False)[owner[new]])
        return bundles.packed(rows["bundle"][0].as_py(), *bundles.extremes(np.concatenate(keys), np.concatenate(ids)), parts)

    def confirm(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known, first = bundles.received(answers)
        keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in small_batches(rows.to_batches()):
            words = find_words(batch.column("text"))
            starts, anchors = _anchors(words, size)
            likely = bundles.look_up(anchors, known, np.ones(len(known), np.int64)) > 0
            keys.append(gram_hashes(words, size)[1][likely])
            ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False)[words.owner()[starts[likely]]])
        bundle = (rows if rows.num_rows else answers)["bundle"][0].as_py()
        return bundles.packed(bundle, *bundles.extremes(np.concatenate(keys), np.concatenate(ids)), parts)

    def locate(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known, first = bundles.received(answers)
        words = find_words(rows["text"].combine_chunks())
        starts, hashes = gram_hashes(words, size)
        ids = rows["doc_id"].to_numpy()
        gone = np.zeros(len(words.hashes) + 1, np.int64)
        if len(known):
            codes = np.unique(words.hashes, return_inverse=True)[1]
            recurring = np.flatnonzero(bundles.look_up(hashes, known, np.ones(len(known), np.int64)) > 0)
            phrases = starts[recurring[np.unique(hashes[recurring], return_index=True)[1]]]
            automaton, text = _automaton(codes, phrases, half)
            ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
            near = np.zeros(len(words.hashes) + 1, np.int64)  # windows that hold a block
            np.add.at(near, np.maximum(0, ends + 1 - size), 1)
            np.add.at(near, ends + 2 - half, -1)
            held = np.cumsum(near)[starts] > 0
            starts, hashes = starts[held], hashes[held]
            owner = ids[words.owner()[starts]]
            earlier = starts[bundles.look_up(hashes, known, first, np.iinfo(np.int64).max) < owner]
            np.add.at(gone, earlier, 1)
            np.add.at(gone, earlier + size, -1)
        gone = np.cumsum(gone)[:-1] > 0
        kept = []
        for k, text in enumerate(rows["text"].to_pylist()):
            part, drop = (text or "").encode().split(), gone[words.bounds[k] : words.bounds[k + 1]]
            kept.append(b" ".join([x for x, out in zip(part, drop.tolist()) if not out] if drop.any() else part).decode())
        removed = np.diff(np.append(0, np.cumsum(gone))[words.bounds])
        return pa.table({
            "doc_id": rows["doc_id"], "n_words": pa.array(np.diff(words.bounds), pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string()),
        })

    shared = bundles.shared_keys(docs.groupBy("bundle").applyInArrow(send, bundles.PACKED))
    recurring = bundles.shared_keys(bundles.with_answers(docs, shared, confirm, bundles.PACKED))
    return bundles.with_answers(docs, recurring, locate, "doc_id long, n_words long, n_removed long, kept string")
