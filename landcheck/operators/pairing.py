"""Pairing data files with their tag files, and what is wrong with the tag files.

Pairing is by exact equality of the tag path a delivery names and the path a
tag file was captured under, never by the name a tag file declares (otherwise a
wrong declared name could never be detected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.sources.manifests import manifest_scan
from landcheck.sources.tables import IntakeTables


def _captures(manifests: DataFrame) -> DataFrame:
    return manifests.groupBy("tag_path").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("modified_at").alias("versions"),
    )


def delivery_pairing(t: IntakeTables) -> DataFrame:
    """One row per delivery (paired, no tag given, manifest missing) plus one per orphan manifest."""
    caps = _captures(t.manifests)
    d = t.deliveries.select("delivery_id", "tag_path")
    paired = d.join(caps, "tag_path", "left").select(
        "delivery_id",
        "tag_path",
        F.when(F.col("tag_path").isNull(), F.lit("no_tag_given"))
        .when(F.col("captures").isNull(), F.lit("manifest_missing"))
        .otherwise(F.lit("paired"))
        .alias("status"),
        F.coalesce("captures", F.lit(0)).cast("long").alias("captures"),
    )
    named = d.where(F.col("tag_path").isNotNull()).select("tag_path")
    orphans = caps.join(named, "tag_path", "left_anti").select(
        F.lit(None).cast("long").alias("delivery_id"),
        "tag_path",
        F.lit("orphan_manifest").alias("status"),
        F.col("captures").cast("long").alias("captures"),
    )
    return paired.unionByName(orphans)


def manifest_faults(t: IntakeTables) -> DataFrame:
    """The first fault of each pairing row: missing, orphaned, unreadable, rewritten or captured twice."""
    pairing = delivery_pairing(t)
    scan = manifest_scan(t.manifests).select("tag_path", "declared_name", "declared_count")
    versions = _captures(t.manifests).select("tag_path", "versions")
    j = pairing.join(scan, "tag_path", "left").join(versions, "tag_path", "left")
    fault = (
        F.when(F.col("status") != "paired", F.col("status"))
        .when(F.col("declared_name").isNull(), F.lit("no_pipe"))
        .when(F.col("declared_count").isNull(), F.lit("bad_count"))
        .when(F.col("versions") >= 2, F.lit("rewritten"))
        .when(F.col("captures") > F.col("versions"), F.lit("captured_twice"))
    )
    return j.select("delivery_id", "tag_path", fault.alias("fault"))
