"""Which rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(0)).cast("string").cast("binary")), F.lit(folds))


#: Hashes that choose rows lie below this, so that a share of one row in any table is more than nothing.
RANGE = 1 << 62


def _drawn(key: str) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(RANGE))


def about(rows: DataFrame, wanted: int, key: str = "doc_id") -> DataFrame:
    """About `wanted` rows, chosen by a hash of their key; all of them if there are no more."""
    there = rows.count()
    return rows if there <= wanted else rows.where(_drawn(key) < wanted * RANGE // there)


def about_of_each(rows: DataFrame, wanted: int, by: str, key: str = "doc_id") -> DataFrame:
    """About `wanted` rows, shared out evenly among the values of the text column `by` that is not null.

    A value with fewer rows than its share gives all of them, and leaves the rest to the others. Every value has a row at least.
    """
    sizes = rows.groupBy(by).agg(F.count("*").alias("there"), F.min(_drawn(key)).alias("least")).collect()
    limits, left = [], wanted
    for k, (value, there, least) in enumerate(sorted(sizes, key=lambda x: x["there"])):
        share = min(there, left // (len(sizes) - k))
        left -= share
        limits.append((value, max(share * RANGE // there, least + 1)))
    below = rows.sparkSession.createDataFrame(limits, f"`{by}` string, below long")
    return rows.join(F.broadcast(below), by).where(_drawn(key) < F.col("below")).select(rows.columns)
