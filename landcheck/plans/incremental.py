"""The file integrity verdict kept up to date as deliveries and manifests land.

State lives under one folder as numbered versions ``v=<n>``, each holding the
verdict table and the manifest snapshot it was judged against.  A version
counts only once its verdict table is fully written (Spark's ``_SUCCESS``
marker, written last), so a run stopped at any point is simply redone: nothing
is lost or duplicated.  A run judges only deliveries it has not judged yet and
deliveries whose tag file changed (newer ``modified_at`` or another capture),
then merges them into the previous table by ``delivery_id``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from landcheck.operators.verdict import delivery_verdict
from landcheck.session import materialize
from landcheck.sinks.files import committed_versions
from landcheck.sources.manifests import manifest_scan
from landcheck.sources.tables import IntakeTables


def run_incremental_verdict(t: IntakeTables, state_root: str) -> DataFrame:
    """One incremental run over the tables as they are now; returns the verdict table."""
    spark = t.deliveries.sparkSession
    versions = committed_versions(spark, state_root, "verdicts")
    snapshot = manifest_scan(t.manifests).select("tag_path", "modified_at", "captures")
    d = t.deliveries.select("delivery_id", "tag_path")
    if not versions:
        merged = delivery_verdict(t)
    else:
        last = f"{state_root}/v={versions[-1]}"
        old = spark.read.parquet(f"{last}/verdicts")
        old_tags = spark.read.parquet(f"{last}/manifests")
        new = d.join(old.select("delivery_id"), "delivery_id", "left_anti").select("delivery_id")
        changed = snapshot.join(
            old_tags, ["tag_path", "modified_at", "captures"], "left_anti"
        ).select("tag_path")
        rejudged = d.join(changed, "tag_path", "left_semi").select("delivery_id")
        affected = new.unionByName(rejudged).distinct()
        if affected.isEmpty():
            return old
        # Written once: the merge below and the line scan, which keeps lines of these deliveries only, both read it.
        affected = materialize(affected, "affected")
        fresh = delivery_verdict(replace(t, deliveries=t.deliveries.join(affected, "delivery_id", "left_semi")))
        merged = old.join(affected, "delivery_id", "left_anti").unionByName(fresh)
    target = f"{state_root}/v={versions[-1] + 1 if versions else 0}"
    snapshot.write.mode("overwrite").parquet(f"{target}/manifests")
    merged.write.mode("overwrite").parquet(f"{target}/verdicts")
    return spark.read.parquet(f"{target}/verdicts")
