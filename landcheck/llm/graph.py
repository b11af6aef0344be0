"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from landcheck.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of every document with a link (a, b); the id is the smallest document reachable.

    In turns, each document's larger neighbours and then its smaller ones are linked to its smallest neighbour, until
    every component is a star around its smallest document. Only counts and sums reach the driver.
    """
    shared_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = larger.where("a <> b").distinct()
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        smaller = stars.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        stars = smaller.where("a <> b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).union(stars.select("b", "b").distinct())
