"""Quality rules with cross-document line frequency, with built-in Spark functions only.

Boilerplate repeats: a line that stands in many documents of one host says little about any of them. Lines are compared
by a hash of their lower-case text without blanks around it. Those in more documents of their host than the limits allow
are removed, and documents that have lost most of their words are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from landcheck.llm.columns import bound

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more in the text.

    The windows' hashes are sorted together with their places, so that equal ones stand side by side.
    """

    def count(w: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.cast("long").alias("place")))
        same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
        twice = lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
        places = F.sort_array(F.transform(bound(F.sort_array(keys), twice), lambda x: x["place"]))
        return bound(places, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long")))), F.lit(0).cast("long"), lambda a, b: a + b))

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(count(words))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document: words, their characters, symbols, repeated lines and words in repeated windows; null text has none."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    return docs.withColumn("words", words(F.col("text"))).select(
        *[c for c in docs.columns if c != "text"],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
    )


def _line_key(host: Column, line: Column) -> Column:
    return F.xxhash64(host, F.lower(F.btrim(line, F.lit(" \t\r\x0b\f"))))


def frequent_lines(docs: DataFrame, host: str = "source", least: int = 20, share: float = 0.01) -> DataFrame:
    """Keys of lines that stand in more than `least` documents of a host and in more than `share` of all its documents.

    Rows without a host count as one host. Copies of a line within a document count once, and so do repeated rows of a document.
    """
    repeated = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    number = F.count_distinct(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) if repeated else F.count("*")
    hosts = docs.groupBy(F.xxhash64(host).alias("host")).agg(number.alias("docs"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    keys = docs.select("doc_id", F.xxhash64(host).alias("host"), F.explode(F.array_distinct(F.transform(lines, lambda x: _line_key(F.col(host), x)))).alias("key"))
    counts = keys.groupBy("host", "key").agg(number.alias("n")).where(F.col("n") > least)
    return counts.join(hosts, "host").where(F.col("n") > F.col("docs") * share).select("key")


def removed_lines(docs: DataFrame, host: str = "source", least: int = 20, share: float = 0.01) -> DataFrame:
    """Documents that hold frequent lines: doc_id, the lines' places in the text, and how many words they hold."""
    lines = docs.select("doc_id", host, F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.col("line").rlike(WORD))
    keyed = lines.select("doc_id", _line_key(F.col(host), F.col("line")).alias("key"), F.struct("place", F.size(words(F.col("line"))).alias("words")).alias("line"))
    found = keyed.join(frequent_lines(docs, host, least, share), "key").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    return found.select("doc_id", F.col("lines.place").alias("places"), total.alias("n_removed"))


def without_frequent_lines(docs: DataFrame, host: str = "source", least: int = 20, share: float = 0.01, depleted: float = 0.5) -> DataFrame:
    """Remove frequent lines from `text` and drop documents that keep less than the share `depleted` of their words.

    Documents without words or without frequent lines stay as they are, as do all other columns.
    """
    removed = removed_lines(docs, host, least, share).withColumnRenamed("doc_id", "removed_from")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(removed, F.col("doc_id") == F.col("removed_from"), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("places", i)), "\n")
    whole = F.col("places").isNull()
    rows = rows.where(whole | (F.size(words(F.col("text"))) * (1 - depleted) >= F.col("n_removed")))
    return rows.select(*(F.when(whole, F.col("text")).otherwise(left).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def line_quality(docs: DataFrame, host: str = "source", least: int = 20, share: float = 0.01, depleted: float = 0.5) -> DataFrame:
    """The measures of every document, the words it loses with frequent lines, and the verdict.

    base_failed: fewer than 50 words, or more than half of them in repeated windows. kept: not failed, and at least the
    share `depleted` of the words is left without frequent lines.
    """
    measures = text_measures(docs.select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = measures.withColumn("base_failed", failed).join(removed_lines(docs, host, least, share).drop("places"), "doc_id", "left")
    lost = F.coalesce("n_removed", F.lit(0).cast("long"))
    return rows.withColumns({"n_removed": lost, "kept": ~F.col("base_failed") & (lost <= F.col("n_words") * (1 - depleted))}).select(*measures.columns, "base_failed", "kept", "n_removed")
