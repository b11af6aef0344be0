"""Score texts with a causal self-attention model, beside the plain word frequencies of the training texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from landcheck.llm import attention, bundles
from landcheck.llm.packing import tokens_of
from landcheck.llm.sampling import about
from landcheck.llm.words import find_words, small_batches, sums_by_text
from landcheck.session import materialize, spread

#: The id around each text, the number of ids, and the key that counts the ends of texts among the words.
EDGE_ID, VOCABULARY, END = 50256, 50257, np.uint64(1)
#: A factor that spreads pairs of tokens over all keys, and its inverse modulo 2**64.
SPREAD, BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: Rows of the model's weights that are added up together.
PART_ROWS = 1024


def learn_model(docs: DataFrame, pairs: DataFrame, tokenizer: str, sample_rows: int = 1000, steps: int = 1500) -> attention.Model:
    """Train the attention on all documents, with A-Z in lower case.

    It starts with `steps` steps on about `sample_rows` documents. From there each task learns from every window of its share of all
    documents, and the mean of what they change is kept. Classes, shares and totals come from `pairs`, the packed counts of
    neighbouring tokens in all training documents.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        return (tokens_of(tokenizer).encode(pc.ascii_lower(x.column("text"))) for x in small_batches(batches))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in encoded(batches):
            yield pa.RecordBatch.from_pydict({"ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())})

    def sums(group: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = (bundles.joined(batch.column("keys"), np.uint64) * BACK).astype(np.int64)
                found = attention.grouped(*np.divmod(keys, VOCABULARY), bundles.joined(batch.column("docs"), np.int64), group)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["key", "n"])

        found = pairs.mapInArrow(add, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
        return found["key"].to_numpy(), found["n"].to_numpy()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changes = attention.learn_all(start, encoded(batches))
        if changes[:, -1].any():
            for part, at in enumerate(range(0, len(changes), PART_ROWS)):
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "changes": [changes[at : at + PART_ROWS].tobytes()]})

    def add_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for part, changes in zip(batch["part"].to_pylist(), batch["changes"].to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(changes, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()), "changes": pa.array([x.astype(np.float32).tobytes() for x in total.values()], pa.binary())})

    docs = docs.where("text is not null")
    rows = about(docs, sample_rows).select("text").mapInArrow(run, "ids binary").toArrow()
    model = attention.train([np.frombuffer(x, "<u4") for x in rows["ids"].to_pylist()], VOCABULARY, EDGE_ID, steps, sums=sums)
    start = model._replace(shares=None, pairs=None)
    changes = spread(docs.select("text")).mapInArrow(learn, "part int, changes binary").repartition(bundles.parts_of(docs), "part")
    found = changes.mapInArrow(add_changes, "part int, changes binary").toArrow().sort_by("part")
    return attention.changed(model, bundles.joined(found["changes"], np.float32).reshape(-1, attention.SIZE + 1)) if len(found) else model


def score_texts(docs: DataFrame, learn: str, tokenizer: str, sample_rows: int = 1000, steps: int = 1500) -> DataFrame:
    """Score every document; the flag column `learn` says which are training text.

    Returns doc_id, the flag, n_tokens (words and one end), n_known (tokens of the training text), train_tokens,
    base_score (log10 probability by smoothed token frequencies) and score (by the model). Null text is empty. The counts of
    words and of neighbouring subword tokens cover all training documents: each bundle sends its distinct ones once and gets back
    the sums. The attention's weights learn from all training documents too, after a start of `steps` steps on about `sample_rows`.
    """
    docs = bundles.bundled(docs.withColumn(learn, F.coalesce(learn, F.lit(False))), learn)
    parts = bundles.shards(docs)

    def counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Distinct words of a bundle and their counts in training documents."""
        keys, sums = [np.array([END])], [np.array([pc.sum(rows[learn]).as_py() or 0])]
        for batch in small_batches(rows.to_batches()):
            words = find_words(batch.column("text"), lower=True)
            used = batch.column(learn).to_numpy(zero_copy_only=False)[words.owner()]
            found, place = np.unique(words.hashes, return_inverse=True)
            keys.append(found), sums.append(np.bincount(place, used, len(found)).astype(np.int64))
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        return found, np.bincount(place, np.concatenate(sums), len(found)).astype(np.int64)

    def pair_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of neighbouring tokens of a bundle and their counts in training documents."""
        keys, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in small_batches(rows.to_batches()):
            ids = tokens_of(tokenizer).encode(pc.ascii_lower(batch.column("text")))
            for used in (True, False):
                found, count = attention.pair_counts([x for x, y in zip(ids, batch.column(learn).to_pylist()) if y == used], VOCABULARY, EDGE_ID)
                keys.append(found), sums.append(count * used)
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        return found.astype(np.uint64) * SPREAD, np.bincount(place, np.concatenate(sums), len(found)).astype(np.int64)

    def send(rows: pa.Table) -> pa.Table:
        bundle = rows["bundle"][0].as_py()
        return pa.concat_tables([bundles.packed(bundle, *counts(rows), parts), bundles.apart(bundles.packed(bundle, *pair_counts(rows), parts))])

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own, sums = counts(rows)
        shared, totals = bundles.received(answers.filter(pc.equal(answers["shard"], 0)))
        keys, together = bundles.received(answers.filter(pc.equal(answers["shard"], 1)))
        order = np.argsort(keys := (keys * BACK).astype(np.int64))
        filled = model._replace(pairs=model.pairs._replace(keys=keys[order], counts=together[order]))
        sums = np.where((total := bundles.look_up(own, shared, totals)) >= 0, total, sums)
        end, out = int(sums[np.searchsorted(own, END)]), []
        for batch in small_batches(rows.to_batches(), limit=1 << 20):
            words = find_words(batch.column("text"), lower=True)
            count = sums[np.searchsorted(own, words.hashes)]
            sides = sums_by_text(np.stack((count > 0, np.log10(count + 0.1)), axis=1), words.bounds) + (end > 0, np.log10(end + 0.1))
            ids = tokens_of(tokenizer).encode(pc.ascii_lower(batch.column("text")))
            out.append(pa.record_batch({
                "doc_id": batch.column("doc_id"), learn: batch.column(learn), "n_tokens": pa.array(np.diff(words.bounds) + 1, pa.int64()),
                "n_known": pa.array(np.rint(sides[:, 0]), pa.float64()).cast(pa.int64()), "base_score": pa.array(sides[:, 1]), "score": pa.array(attention.score(filled, ids)),
            }))
        return pa.Table.from_batches(out)

    answers = materialize(bundles.summed_keys(docs.groupBy("bundle").applyInArrow(send, bundles.PACKED)), "counts", "shard")
    model = learn_model(docs.where(F.col(learn)), answers.where("shard = 2"), tokenizer, sample_rows, steps)
    schema = f"doc_id long, `{learn}` boolean, n_tokens long, n_known long, base_score double, score double"
    scored = bundles.with_answers(docs, answers.where("bundle >= 0"), score, schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"types": bundles.joined(batch.column("keys"), np.int64), "tokens": bundles.joined(batch.column("docs"), np.int64)})

    sums = answers.where("bundle = -1 and shard = 0").mapInArrow(unpack, "types long, tokens long").agg(F.struct(*(F.coalesce(F.sum(x), F.lit(0).cast("long")).alias(x) for x in ("types", "tokens"))))
    sums = sums.scalar()
    base = F.col("base_score") - F.col("n_tokens") * F.log10(sums["tokens"] + 0.1 * (sums["types"] + 1))
    return scored.select("doc_id", learn, "n_tokens", "n_known", sums["tokens"].alias("train_tokens"), base.alias("base_score"), "score")
