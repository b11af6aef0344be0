"""How many of a delivery's keys came before, estimated from stored sketches.

Each delivery is read once, when it is new, and its keys are kept as a theta sketch of at
most 32 KB.  Sketches can be united and intersected, so later deliveries are compared
with earlier ones without reading any of their lines again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landcheck.operators.checks import accepted_deliveries
from landcheck.operators.keys import complete_key_rows
from landcheck.operators.rows import accepted_lines
from landcheck.session import materialize
from landcheck.sinks.files import committed_versions
from landcheck.sources.tables import IntakeTables


def stored_sketches(t: IntakeTables, root: str) -> DataFrame:
    """``(delivery_id, keys)`` of all deliveries under accepted contracts; adds those that ``root`` lacks.

    Every run adds a numbered version that holds only the new deliveries.  One that broke
    off doesn't count and is written again.  Deliveries without complete keys have null.
    """
    spark = t.deliveries.sparkSession
    versions = committed_versions(spark, root, "sketches")
    new = accepted_deliveries(t).select("delivery_id")
    if versions:
        new = new.join(spark.read.parquet(*(f"{root}/v={n}/sketches" for n in versions)), "delivery_id", "left_anti")
    new = materialize(new, "new_deliveries")
    if not versions or not new.isEmpty():
        lines = accepted_lines(replace(t, deliveries=t.deliveries.join(new, "delivery_id", "left_semi")))
        keys = complete_key_rows(lines, "delivery_id", "key").groupBy("delivery_id").agg(F.theta_sketch_agg(F.xxhash64("key")).alias("keys"))
        versions.append(versions[-1] + 1 if versions else 0)
        new.join(keys, "delivery_id", "left").write.mode("overwrite").parquet(f"{root}/v={versions[-1]}/sketches")
    return spark.read.parquet(*(f"{root}/v={n}/sketches" for n in versions))


def repeated_key_estimates(t: IntakeTables, root: str) -> DataFrame:
    """Per delivery with keys: about how many it has, and how many of them earlier deliveries brought.

    Earlier deliveries are those of the same feed and business date that arrived before.
    Counts are exact while all these deliveries together have at most 4096 distinct keys.
    Beyond that ``repeated_keys`` is off by about 2 % of all their keys, and a delivery
    that repeats only a few keys may show 0.
    """
    arrivals = t.deliveries.select("delivery_id", "feed_id", "business_date", "arrived_at")
    sketches = stored_sketches(t, root).where("keys IS NOT NULL").join(arrivals, "delivery_id")
    order = Window.partitionBy("feed_id", "business_date").orderBy("arrived_at", "delivery_id")
    earlier = F.theta_union_agg("keys").over(order.rowsBetween(Window.unboundedPreceding, -1))
    repeated = F.theta_sketch_estimate(F.theta_intersection("keys", "earlier"))
    return sketches.withColumn("earlier", earlier).select(
        "delivery_id",
        "feed_id",
        "business_date",
        F.theta_sketch_estimate("keys").alias("key_count"),
        F.coalesce(repeated, F.lit(0)).cast("long").alias("repeated_keys"),
    )
