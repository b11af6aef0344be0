"""Best-fit packing, importance resampling and ranked search against brute force on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from landcheck.llm import best_fit, ranked_search, resampling

# The columns `score`, `rank`, `piece` and `n` are named like columns of the results.
SCHEMA = "doc_id long, text string, score string, rank int, piece string, n double"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def made_up_texts() -> list:
    chance = random.Random(7)
    words = [f"{a}{b}" for a in ("ba", "De", "ñu", "ka9", "lo", "Mi", "ra", "su") for b in ("", "n", "t.", "ré", "-x", "'s")]
    texts = [" ".join(chance.choices(words, [1 / k for k in range(1, 49)], k=chance.choice((3, 25, 60, 200)))) for _ in range(300)]
    return [*texts, *texts[:90], *[texts[5]] * 80, None, "", "\n \t", "?!", "word", "z" * 70_000, "é ba " * 30_000, "n \x00 \x1c q", "<|endoftext|> ba"]


TEXTS = made_up_texts()
ROWS = [(k, text, "s", 1, None, 0.5) for k, text in enumerate(TEXTS)] + [(3, TEXTS[3], "again", None, None, None)]
QUERIES = [(1, "ba den ka9 ba"), (2, None), (3, "unheard of"), (4, TEXTS[7]), (5, ""), (None, "ñuré sun"), (1, "ba den ka9 ba"), (6, "é " * 9)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def queries(spark):
    return spark.createDataFrame([(*x, 1) for x in QUERIES], "item_id int, text string, rank int")


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_tight_packing(docs, none):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = best_fit.pack(docs, file).collect()
    whole = {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for k, text in enumerate(TEXTS)}
    want = Counter()
    for doc, *_ in ROWS:
        ids = whole[doc]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            want[doc, piece, start, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))] += 1
    assert Counter(tuple(x)[:5] for x in rows) == want
    filled = {}
    for row in sorted(rows, key=lambda x: (x.sequence_id, x.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 2048
    assert len(filled) <= sum(filled.values()) / 2048 + 4  # up to one sequence in each of three tasks ends half full
    assert best_fit.pack(none, file).count() == 0


def test_open_sequences():
    bins = best_fit.OpenSequences(10, 2)
    assert [bins.place(x) for x in (6, 7)] == [(0, 0), (1, 0)]
    assert bins.place(3) == (1, 7)  # the tighter of two that fit
    assert [bins.place(x) for x in (8, 5)] == [(2, 0), (3, 0)]  # the fullest open one, with 8, closes
    assert [bins.place(x) for x in (2, 4, 5)] == [(0, 6), (3, 5), (4, 0)]


def test_resampling(spark, docs, none, queries):
    def runs(text):
        words = words_of(text)
        return [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]

    def counts(texts):
        return Counter(zlib.crc32(x.encode()) % 10_000 for text in texts for x in runs(text))

    here, target = counts(x[1] for x in ROWS), counts(x[1] for x in QUERIES)
    s, t = sum(here.values()) + 10_000, sum(target.values()) + 10_000
    want = []
    for doc, text, *_ in ROWS:
        gains = [math.floor(1000 * math.log((target[b] + 1) * s / ((here[b] + 1) * t))) for b in (zlib.crc32(x.encode()) % 10_000 for x in runs(text))]
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = sum(gains) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append((doc, len(words_of(text)), len(gains), sum(gains), score))
    chosen = sorted((x for x in want if x[1] >= 20), key=lambda x: (-x[4], x[0]))
    chosen = chosen[: len(chosen) * 5 // 100]
    rows = [tuple(x) for x in resampling.resample(docs, queries).collect()]
    assert sorted(x[:5] for x in rows) == sorted(want)
    assert [x[:5] for x in sorted((x for x in rows if x[5]), key=lambda x: x[5])] == chosen
    assert sorted(x[5] for x in rows if x[5]) == list(range(1, len(chosen) + 1))
    assert resampling.resample(none, queries).count() == 0
    assert resampling.resample(docs, none).count() == len(ROWS)


def test_ranked_search(docs, none, queries):
    terms = [(doc, Counter(words_of(text))) for doc, text, *_ in ROWS]
    filled, length = sum(1 for _, x in terms if x), sum(x.total() for _, x in terms)
    want = []
    for item, text in QUERIES:
        scores = []
        weights = {x: math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(x in y for _, y in terms) + 1))) for x in words_of(text)}
        for doc, found in terms:
            m = 75 + 25 * found.total() * filled // length
            scores.append((-sum(weights[x] * (10**9 * found[x] // (1000 * found[x] + 12 * m)) for x in words_of(text)), doc))
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(x for x in scores if x[0])[:20], 1)]
    found = [tuple(x) for x in ranked_search.search(docs, queries).collect()]
    assert Counter(found) == Counter(want)
    assert ranked_search.search(none, queries).count() == 0
    assert ranked_search.search(docs, none.selectExpr("doc_id item_id", "text")).count() == 0


def test_ranked_search_in_blocks(docs, queries, monkeypatch):
    whole = Counter(map(tuple, ranked_search.search(docs, queries).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK_CHARACTERS", 300)
    assert Counter(map(tuple, ranked_search.search(docs, queries).collect())) == whole
