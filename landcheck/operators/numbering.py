"""Numbering of the rows of a group without gathering the group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def numbered(rows: DataFrame, keys: list[str], block: Column, *order: str) -> DataFrame:
    """Add ``place``: each row's number, from 1, among the rows with equal ``keys``, by ``block`` and then ``order``.

    Rows are sorted within their block only; a second pass over the counts per block
    adds what came before.  ``rows`` is read twice, so it should be a written table.
    """
    rows = rows.withColumn("block_", block)
    earlier = Window.partitionBy(*keys).orderBy("block_").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys, "block_").agg(F.count(F.lit(1)).alias("rows_"))
    before = counts.select(*keys, "block_", F.coalesce(F.sum("rows_").over(earlier), F.lit(0)).alias("before_"))
    within = F.row_number().over(Window.partitionBy(*keys, "block_").orderBy(*order))
    return rows.join(before, [*keys, "block_"]).withColumn("place", F.col("before_") + within).drop("block_", "before_")
