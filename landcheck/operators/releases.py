"""What consumers get from each file: the last version that passed, and whether re-sends were of use."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.operators.checks import accepted_deliveries
from landcheck.operators.redelivery import redelivery_chain_resolution, resend_pairs
from landcheck.operators.rows import accepted_lines
from landcheck.operators.verdict import verdict_from_inputs, verdict_inputs
from landcheck.session import materialize
from landcheck.sinks.tables import write_table
from landcheck.sources.tables import IntakeTables


def release(t: IntakeTables, root: str) -> DataFrame:
    """Write the clean rows of each file's version in force, and sum up each feed's business dates.

    A file is a delivery with all its re-sends; its version in force is the last to
    arrive of those that pass every check.  Every run writes the whole table as a new
    version under ``root``, which counts once it is complete (see ``write_table``).
    Readers thus never meet a business date that is half replaced, and a rerun adds no
    rows.  Dirty rows of a version in force are held back and only counted.
    """
    inputs = materialize(verdict_inputs(t), "verdict_inputs")
    passing = verdict_from_inputs(inputs).where("return_code = 0").select("delivery_id")
    passing = passing.join(inputs.select("delivery_id", "dirty_rows"), "delivery_id")
    chains = redelivery_chain_resolution(t).where("root_delivery_id IS NOT NULL").select("delivery_id", "root_delivery_id")
    arrivals = t.deliveries.select("delivery_id", "arrived_at")
    roots = t.deliveries.select(F.col("delivery_id").alias("root_delivery_id"), "feed_id", "business_date")
    last = F.max(F.when(F.col("dirty_rows").isNotNull(), F.struct("arrived_at", "delivery_id", "dirty_rows"))).alias("last")
    files = chains.join(arrivals, "delivery_id").join(passing, "delivery_id", "left").groupBy("root_delivery_id").agg(last)
    files = materialize(
        files.join(roots, "root_delivery_id").select("feed_id", "business_date", F.col("last.delivery_id").alias("delivery_id"), "last.dirty_rows"), "files"
    )

    in_force = files.where("delivery_id IS NOT NULL")
    judged = accepted_lines(replace(t, deliveries=t.deliveries.join(in_force.select("delivery_id"), "delivery_id", "left_semi")))
    clean = judged.select(F.inline(F.when(~F.col("dirty"), F.array(F.struct("delivery_id", "line_no", "line")))))
    released = clean.join(in_force, "delivery_id").select("feed_id", "business_date", "delivery_id", "line_no", "line")
    rows = write_table(released, root).groupBy("feed_id", "business_date").agg(F.count(F.lit(1)).alias("released_rows"))
    dates = files.groupBy("feed_id", "business_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("delivery_id").isNull()).alias("held_files"),
        F.coalesce(F.sum("dirty_rows"), F.lit(0)).cast("long").alias("held_rows"),
    )
    return dates.join(rows, ["feed_id", "business_date"], "left").select(
        "feed_id", "business_date", "files", "held_files", F.coalesce("released_rows", F.lit(0)).cast("long").alias("released_rows"), "held_rows"
    )


def resend_effects(t: IntakeTables) -> DataFrame:
    """For each re-send: dirty rows of the replaced file that it repaired or left open, and rows that it broke.

    Both files' rows are counted per key.  A dirty row counts as repaired when its key
    has fewer dirty rows and more clean ones than before; keys with an empty part can't
    show that.  Rows that were merely dropped stay open.
    """
    accepted = accepted_deliveries(t).select("delivery_id")
    pairs = resend_pairs(t.deliveries).join(accepted, "delivery_id", "left_semi")
    pairs = materialize(pairs.join(accepted.withColumnRenamed("delivery_id", "replaces_delivery_id"), "replaces_delivery_id", "left_semi"), "resends")
    sides = pairs.select(
        "delivery_id", F.inline(F.array(*(F.struct(F.col(c).alias("file"), F.lit(sign).alias("sign")) for c, sign in (("replaces_delivery_id", -1), ("delivery_id", 1)))))
    )
    involved = t.deliveries.join(sides.select(F.col("file").alias("delivery_id")), "delivery_id", "left_semi")
    per_key = accepted_lines(replace(t, deliveries=involved)).groupBy(F.col("delivery_id").alias("file"), "key").agg(
        F.count_if("dirty").alias("dirty"), F.count_if(~F.col("dirty")).alias("clean")
    )
    rises = per_key.join(sides, "file").groupBy("delivery_id", "key").agg(
        F.sum(F.col("sign") * F.col("dirty")).alias("dirty"),
        F.sum(F.col("sign") * F.col("clean")).alias("clean"),
        F.sum(F.when(F.col("sign") < 0, F.col("dirty"))).alias("old"),
    )
    nothing = F.lit(0)
    repaired = F.least(F.greatest(-F.col("dirty"), nothing), F.greatest(F.col("clean"), nothing))
    effects = rises.groupBy("delivery_id").agg(
        F.sum(F.when(~F.exists("key", lambda k: k.isNull()), repaired)).alias("repaired"),
        F.sum("old").alias("old"),
        F.sum(F.greatest("dirty", nothing)).alias("broken"),
    )
    repaired, old, broken = (F.coalesce(c, nothing).cast("long") for c in ("repaired", "old", "broken"))
    return pairs.join(effects, "delivery_id", "left").select(
        "delivery_id", "replaces_delivery_id", repaired.alias("repaired_rows"), (old - repaired).alias("open_rows"), broken.alias("broken_rows")
    )
