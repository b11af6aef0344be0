"""Re-sent files: multiset differences and chains of re-sends.

A delivery may re-send an earlier one (``replaces_delivery_id``).  Differences
are computed on data-line texts as multisets.  Both files' lines are read in one
scan, tagged with the re-send they belong to, and counted per (re-send, text);
partial aggregation folds repeated lines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.session import shared_dir
from landcheck.sources.lines import data_lines
from landcheck.sources.tables import IntakeTables


def resend_pairs(deliveries: DataFrame) -> DataFrame:
    """``(delivery_id, replaces_delivery_id)`` where the replaced delivery exists."""
    known = deliveries.select(F.col("delivery_id").alias("replaces_delivery_id"))
    return (
        deliveries.where(F.col("replaces_delivery_id").isNotNull())
        .select("delivery_id", "replaces_delivery_id")
        .join(known, "replaces_delivery_id", "left_semi")
    )


def text_counts(rows: DataFrame, pairs: DataFrame, text: str = "line") -> DataFrame:
    """Per re-send and distinct text: copies in the new file and in the replaced one.

    ``rows`` holds ``delivery_id`` and a ``text`` column; ``pairs`` the re-sends.
    """
    roles = pairs.select(
        F.col("delivery_id").alias("member"),
        "delivery_id",
        "replaces_delivery_id",
        F.lit(1).alias("new"),
    ).unionByName(
        pairs.select(
            F.col("replaces_delivery_id").alias("member"),
            "delivery_id",
            "replaces_delivery_id",
            F.lit(0).alias("new"),
        )
    )
    tagged = rows.select(F.col("delivery_id").alias("member"), F.col(text).alias("text")).join(
        roles, "member"
    )
    return tagged.groupBy("delivery_id", "replaces_delivery_id", "text").agg(
        F.sum("new").alias("in_new"),
        F.sum(1 - F.col("new")).alias("in_old"),
    )


def dataset_diff(t: IntakeTables) -> DataFrame:
    """Texts whose copies differ between a re-send and what it replaces, by side."""
    counts = text_counts(data_lines(t.delivery_lines), resend_pairs(t.deliveries))
    diff = F.col("in_new") - F.col("in_old")
    return counts.where(diff != 0).select(
        "delivery_id",
        "replaces_delivery_id",
        F.when(diff > 0, F.lit("added")).otherwise(F.lit("removed")).alias("side"),
        F.col("text").alias("line"),
        F.abs(diff).cast("long").alias("copies"),
    )


def redelivery_diff_summary(t: IntakeTables) -> DataFrame:
    """Rows added, removed and kept by every re-send against what it replaces."""
    pairs = resend_pairs(t.deliveries)
    counts = text_counts(data_lines(t.delivery_lines), pairs)
    sums = counts.groupBy("delivery_id").agg(
        F.sum(F.greatest(F.col("in_new") - F.col("in_old"), F.lit(0))).alias("added_rows"),
        F.sum(F.greatest(F.col("in_old") - F.col("in_new"), F.lit(0))).alias("removed_rows"),
        F.sum(F.least("in_new", "in_old")).alias("kept_rows"),
    )
    out = pairs.join(sums, "delivery_id", "left")
    added = F.coalesce("added_rows", F.lit(0)).cast("long")
    removed = F.coalesce("removed_rows", F.lit(0)).cast("long")
    return out.select(
        "delivery_id",
        "replaces_delivery_id",
        added.alias("added_rows"),
        removed.alias("removed_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
        ((added == 0) & (removed == 0)).alias("identical"),
    )


def redelivery_chain_resolution(t: IntakeTables) -> DataFrame:
    """Original, depth and latest delivery of every re-send chain, any length.

    Links are followed by pointer jumping: each round joins the table of
    ``(delivery, ancestor, distance)`` with itself, doubling how far every
    pointer reaches, so a chain of length n resolves in about log2(n) rounds.
    A round that resolves nothing more leaves only walks that revisit a
    delivery; those get a null root and depth.  Each round is checkpointed to
    the shared checkpoint folder to keep the plan short.
    """
    spark = t.deliveries.sparkSession
    shared_dir(spark)
    d = t.deliveries.select("delivery_id", "replaces_delivery_id", "arrived_at")
    ids = d.select(F.col("delivery_id").alias("parent"))
    links = d.select(
        "delivery_id",
        F.col("replaces_delivery_id").alias("parent"),
    ).join(ids, "parent", "left_semi")
    nodes = d.select("delivery_id").join(links, "delivery_id", "left")
    has_parent = nodes.select(F.col("delivery_id").alias("anc"), F.col("parent").isNotNull().alias("anc_open"))
    state = nodes.select(
        "delivery_id",
        F.coalesce("parent", "delivery_id").alias("anc"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
    ).join(has_parent, "anc", "left").select(
        "delivery_id", "anc", "depth", (~F.col("anc_open")).alias("done")
    ).checkpoint()

    open_count = state.where(~F.col("done")).count()
    while open_count > 0:
        hop = state.select(
            F.col("delivery_id").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("depth").alias("depth2"),
            F.col("done").alias("done2"),
        )
        state = state.join(hop, "anc", "left").select(
            "delivery_id",
            F.when(F.col("done"), F.col("anc")).otherwise(F.col("anc2")).alias("anc"),
            F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("depth2")).alias("depth"),
            (F.col("done") | F.col("done2")).alias("done"),
        ).checkpoint()
        remaining = state.where(~F.col("done")).count()
        if remaining == open_count:
            break
        open_count = remaining

    resolved = state.select(
        "delivery_id",
        F.when(F.col("done"), F.col("anc")).alias("root_delivery_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
    )
    arrivals = d.select("delivery_id", "arrived_at")
    latest = (
        resolved.where(F.col("root_delivery_id").isNotNull())
        .join(arrivals, "delivery_id")
        .groupBy("root_delivery_id")
        .agg(F.max(F.struct("arrived_at", "delivery_id")).alias("w"))
        .select("root_delivery_id", F.col("w.delivery_id").alias("latest_delivery_id"))
    )
    return resolved.join(latest, "root_delivery_id", "left").select(
        "delivery_id", "root_delivery_id", "depth", "latest_delivery_id"
    )
