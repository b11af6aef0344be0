"""The corpus operators against brute force on small rows that the tests build."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landcheck.llm import decontamination, language, lines, packing, phrases, pseudonyms, quality, sampling, scoring, similarity, substrings

SCHEMA = "doc_id long, text string, source string, shard int"
WORD = r"[^\x20\x09-\x0D]+"
LONG = " ".join(f"w{i}" for i in range(300))
#: Made up for the tests: nulls, empty and very short texts, repeated words, copies, near copies, non-ASCII text.
ROWS = [
    (1, LONG, "a", 1),
    (2, LONG.replace("w7 ", "x "), "a", None),
    (3, None, None, 1),
    (4, "", "a", 1),
    (5, " \n\t ", "b", 1),
    (6, "ha " * 200, "b", 1),
    (7, LONG.upper(), "b", 1),
    (8, "één twee drie  vier\n\nvijf", "b", 1),
    (9, "short text", "b", 1),
    (10, "Short  text", "b", 1),
    (11, "prefix words " + " ".join(LONG.split()[100:180]) + " and an end", "b", 1),
    (12, "ha " * 150, "b", 1),
]


def text_of(row):
    return row[1] or ""


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_similar_documents(docs, none):
    sets = {}
    for row in ROWS:
        words = re.findall(WORD, lower(text_of(row)))
        sets[row[0]] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert similarity.similar_documents(none).count() == 0


def test_one_reading_of_the_texts_serves_all_searches(docs):
    rows = {r.doc_id: r for r in similarity._signed(docs.select("doc_id", "text", F.lit(0).cast("long").alias("bundle")), 5).collect()}
    assert rows[1].mark == rows[7].mark and rows[1]["keys"] == rows[7]["keys"]
    assert {len(r["keys"]) for r in rows.values() if r.n_shingles} == {8 * similarity.PAIRS}
    assert all(rows[i]["keys"] == b"" and not rows[i].n_shingles for i in (3, 4, 5))


def test_recurring_passages(docs, none):
    seen, want = {}, {}
    for row in ROWS:
        words, gone = re.findall(WORD, text_of(row)), set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), row[0]) < row[0]:
                gone |= {*range(k, k + 50)}
        want[row[0]] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in phrases.without_repeats(docs).collect()} == want
    assert phrases.without_repeats(none).count() == 0


def test_repeated_substrings(docs, none):
    seen, want = set(), {}
    for row in ROWS:
        data = text_of(row).encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[row[0]] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(x for x, out in zip(data, gone) if not out))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.without_repeats(docs).collect()} == want
    assert substrings.without_repeats(none).count() == 0


def test_benchmark_passages(spark, docs, none):
    items = [("b", " ".join(LONG.split()[110:130])), ("a", "SHORT text"), ("c", None), ("d", "..."), ("e", "never there " * 9), (None, "ha")]
    report = decontamination.contamination_report(docs, spark.createDataFrame(items, "item_id string, text string"))
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in report.collect():
        text = words.findall(lower(text_of(ROWS[row.doc_id - 1])))
        hit, found = set(), set()
        for item, body in items:
            pattern = words.findall(lower(body or "")) if item else []
            for window in [pattern[k : k + 10] for k in range(max(1, len(pattern) - 9))] if pattern else []:
                for k in range(len(text) - len(window) + 1):
                    if text[k : k + len(window)] == window:
                        hit |= {*range(k, k + len(window))}
                        found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(text), len(hit), len(found), digest, bool(hit))
    assert decontamination.without_benchmark(docs, spark.createDataFrame(items, "item_id string, text string")).columns == docs.columns
    assert decontamination.contamination_report(none, spark.createDataFrame([], "item_id string, text string")).count() == 0


def test_packing_keeps_every_token(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(docs, path, tokens=256, segments=4).collect()
    sizes = {r[0]: len(Tokenizer.from_file(path).encode(text_of(r), add_special_tokens=False).ids) + 1 for r in ROWS}
    assert Counter({r.doc_id: 0 for r in pieces}) + Counter(k for r in pieces for k in [r.doc_id] * r.length) == Counter(sizes)
    for sequence in {r.sequence_id for r in pieces}:
        own = sorted((r.offset, r.length) for r in pieces if r.sequence_id == sequence)
        assert len(own) <= 4 and sum(n for _, n in own) <= 256
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
    assert packing.pack(none, path).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers, dates and addresses here are made up for the test.
    rows = [(1, "pay 4111 1111 1111 1111 or 4111111111111111 by 2024-02-29"), (2, "4111111111111111 from 10.1.2.3, a.b@example.org"), (3, None), (4, "plain text 12 3.5")]
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    card = re.search(r"\d{16}", out[1].text)[0]
    assert card != "4111111111111111" and card in out[2].text and card == re.search(r"(\d{4} ){3}\d{4}", out[1].text)[0].replace(" ", "")
    assert sum(sum(divmod(int(d) * 2, 10)) if k % 2 == 0 else int(d) for k, d in enumerate(card)) % 10 == 0
    assert re.search(r"by \d{4}-\d\d-\d\d$", out[1].text) and "2024-02-29" not in out[1].text
    assert "10.1.2.3" not in out[2].text and "a.b@" not in out[2].text
    assert (out[3].text, out[4].text, out[4].n_replaced) == (None, rows[3][1], 0)


def test_line_measures_and_frequent_lines(spark, docs, none):
    for row in lines.line_quality(docs).collect():
        words = re.findall(WORD, text_of(ROWS[row.doc_id - 1]))
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
    own = [(k, f"Same Notice here\nown line number {k} with words", "h", k) for k in range(30)] + [(30, "same notice HERE ", "h", 1)]
    kept = {r.doc_id: r.text for r in lines.without_frequent_lines(spark.createDataFrame(own, SCHEMA)).collect()}
    assert kept == {k: f"own line number {k} with words" for k in range(30)}
    assert lines.line_quality(none).count() == 0


def test_learned_models_on_held_out_rows(spark):
    texts = {"x": "lorem ipsum dolor sit amet consectetur", "y": "zwart wit groen geel rood blauw"}
    word = lambda lang, k: texts[lang].split()[k % 6]
    rows = [(k, " ".join(word(lang, k * 7 + j * j) for j in range(20)), lang) for k in range(60) for lang in texts]
    table = spark.createDataFrame(rows + [(99, None, "x"), (98, "12 !", "y")], "doc_id long, text string, lang string")
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    names, chances = language.learn_languages(table.where("doc_id < 40"), pieces)
    found = language.identify(table, pieces, names, chances).where("doc_id >= 40").collect()
    assert all(r.lang_pred == ("und" if r.doc_id > 90 else r.lang) for r in found) and len(found) == 42
    model = quality.learn_quality(table.where("doc_id < 40").withColumn("label", (F.col("lang") == "x").cast("int")))
    assert all(r.predicted == (r.lang == "x") for r in quality.score_quality(table, model, 0.5).where("doc_id between 40 and 60").collect())


def test_scores_use_all_training_words(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.withColumn("learned", F.col("doc_id") % 2 == 0)
    found = {r.doc_id: r for r in scoring.score_texts(rows, "learned", path, steps=30).collect()}
    words = {r[0]: re.findall(WORD, lower(text_of(r))) for r in ROWS}
    seen = Counter(w for i, x in words.items() if i % 2 == 0 for w in [*x, None])
    for i, x in words.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(x) + 1, sum(seen[w] > 0 for w in [*x, None]), sum(seen.values()))
        assert found[i].score < 0


def test_scores_know_neighbours_outside_the_sample(spark):
    """Words that always stand together are likely together, though the attention is trained on hardly any document."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words = sorted(x[1:] for x in Tokenizer.from_file(path).get_vocab() if re.fullmatch("Ġ[a-z]{5,}", x))[:2000]
    pairs = list(zip(words[::2], words[1::2]))
    rows = [(k, " ".join(f"{a} {b}" for a, b in pairs[k % 20 :: 20]), True) for k in range(400)]
    together, apart = " ".join(f"{a} {b}" for a, b in pairs[:40]), " ".join(f"{a} {b}" for (a, _), (_, b) in zip(pairs[:40], pairs[1:41]))
    table = spark.createDataFrame(rows + [(2000, together, False), (2001, apart, False)], "doc_id long, text string, learned boolean")
    found = {r.doc_id: r.score for r in scoring.score_texts(table, "learned", path, sample_rows=2, steps=5).where("not learned").collect()}
    assert found[2000] > found[2001] + 20


def test_attention_learns_from_all_training_documents(spark):
    """Each of these words is frequent, so that only the attention can know which stand together; its start sees hardly any document."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words = sorted(x[1:] for x in Tokenizer.from_file(path).get_vocab() if re.fullmatch("Ġ[a-z]{5,}", x))[:100]
    pairs = [" ".join(x) for x in zip(words[::2], words[1::2])]
    rows = [(k, " ".join(pairs[(k * 7 + j * j * (k % 11 + 1)) % 50] for j in range(100)), True) for k in range(6000)]
    together, apart = " ".join(pairs), " ".join(f"{a} {b}" for a, b in zip(words[::2], words[3::2] + words[1:2]))
    table = spark.createDataFrame(rows + [(9000, together, False), (9001, apart, False)], "doc_id long, text string, learned boolean")
    found = {r.doc_id: r.score for r in scoring.score_texts(table, "learned", path, sample_rows=2, steps=5).where("not learned").collect()}
    assert found[9000] > found[9001] + 20


def test_samples_of_very_large_tables(spark):
    assert 800 < sampling.about(spark.range(2_000_000_000), 1000, "id").count() < 1200


def test_recurring_passage_in_neighbouring_rows(spark):
    text = " ".join(LONG.split()[:50])
    rows = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.n_removed for r in phrases.without_repeats(rows).collect()} == {1: 0, 2: 50}


def test_windows_with_nearly_equal_hashes_differ(spark):
    """The hashes of the first and the last three words agree in their upper 38 bits."""
    rows = spark.createDataFrame([(1, "w2297641 x y w2950367 x y")], "doc_id long, text string")
    assert lines.text_measures(rows).first().n_repeat_words == 0


def test_one_row_of_each_group_stays(spark, docs):
    rows = docs.where("doc_id in (1, 2, 8)")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, rows.union(rows), "").collect()) == [1, 8]


def test_rare_languages_are_learned(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("lorem ipsum dolor").alias("text"), F.when(F.col("id") == 7, "rare").when(F.col("id") % 100 == 1, "few").otherwise("x").alias("lang"))
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert language.learn_languages(rows, pieces, sample_rows=20)[0] == ["few", "rare", "x"]
    drawn = {r.lang: r["count"] for r in sampling.about_of_each(rows, 300, "lang").groupBy("lang").count().collect()}
    assert (drawn["rare"], drawn["few"]) == (1, 30) and 200 < drawn["x"] < 340


def test_invalid_numbers_stay_and_the_key_is_hidden(spark, capsys):
    # Made up: a number that fails the check digit, a time stamp and a valid card number.
    rows = [(1, "order 1234567890123456 at 20240229123046"), (2, "card 4111111111111111")]
    out = pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k3y of the test")
    found = {r.doc_id: (r.text, r.n_replaced) for r in out.collect()}
    assert found[1] == (rows[0][1], 0) and found[2][0] != rows[1][1] and found[2][1] == 1
    out.explain(True)
    assert "k3y" not in capsys.readouterr().out


def test_repeated_rows_of_a_document_make_no_line_frequent(spark):
    text = "\n".join(f"line {k} of a document that the table repeats" for k in range(10))
    rows = [(1, text, "h", k) for k in range(40)] + [(k, f"some other words {k}", "h", 1) for k in range(2, 40)]
    assert {r.n_removed for r in lines.line_quality(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}


def test_pipeline_stages_keep_clashing_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    names = {"score": F.lit("own"), "predicted": F.lit(None).cast("date"), "n_replaced": F.lit(-1), "row": F.lit(2.5), "hit_words": F.lit("x")}
    rows = spark.read.parquet(f"{folder}/documents.parquet").withColumns(names)
    for stage in (corpus_pipeline.good_documents, corpus_pipeline.without_benchmark, corpus_pipeline.without_personal_data):
        kept = stage(spark, rows, folder)
        assert kept.schema.names == rows.schema.names
        assert {tuple(r) for r in kept.select(*names).collect()} == {("own", None, -1, 2.5, "x")}
