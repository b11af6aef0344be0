"""What later deliveries and other contract versions say about a row or a file."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landcheck.operators.contracts import contract_check, contract_specs
from landcheck.operators.keys import complete_key_rows
from landcheck.operators.rows import accepted_lines, attach_contracts, evaluate_lines
from landcheck.operators.verdict import delivery_verdict
from landcheck.session import materialize
from landcheck.sources.lines import data_lines
from landcheck.sources.tables import IntakeTables


def contract_drift(t: IntakeTables) -> DataFrame:
    """For each delivery with malformed rows, the other contract version of its feed that fits best.

    Only lines of such deliveries are judged again, once per other valid version.  The
    best version leaves the fewest malformed lines; ties go to the later version.
    """
    versions = contract_check(t.contracts).where("valid").select("contract_id", "feed_id", "version")
    counts = accepted_lines(t).groupBy("delivery_id").agg(F.count_if("malformed").alias("malformed_rows"))
    broken = materialize(
        counts.where("malformed_rows > 0")
        .join(t.deliveries.select("delivery_id", "contract_id"), "delivery_id")
        .join(versions, "contract_id"),
        "broken_deliveries",
    )
    other = versions.select("feed_id", F.col("contract_id").alias("other_id"))
    trials = broken.join(other, "feed_id").where("other_id != contract_id")
    trials = trials.select("delivery_id", F.col("other_id").alias("contract_id"))
    judged = evaluate_lines(attach_contracts(data_lines(t.delivery_lines), trials, contract_specs(t.contracts)))
    tried = judged.groupBy("delivery_id", "contract_id").agg(F.count_if("malformed").alias("rows"))
    best = (
        tried.join(versions.select("contract_id", "version"), "contract_id")
        .groupBy("delivery_id")
        .agg(F.min(F.struct("rows", (-F.col("version")).alias("v"), (-F.col("contract_id")).alias("c"))).alias("best"))
    )
    return broken.join(best, "delivery_id", "left").select(
        "delivery_id",
        "contract_id",
        "version",
        "malformed_rows",
        (-F.col("best.c")).alias("closest_contract_id"),
        (-F.col("best.v")).alias("closest_version"),
        F.col("best.rows").alias("closest_malformed_rows"),
        F.coalesce(F.col("best.rows") == 0, F.lit(False)).alias("fits_other_version"),
    )


def key_changes(t: IntakeTables) -> DataFrame:
    """Each delivery in which a key's row differs from the delivery before it, with the changed columns.

    Only deliveries that pass every check count, so each holds a key once.  Values are
    compared by column name and typed value, also across contract versions; a column
    without a name is listed as null.
    """
    verdicts = delivery_verdict(t).where("return_code = 0").select("delivery_id")
    # Written once: only lines of passing deliveries are judged again.
    passing = materialize(t.deliveries.join(verdicts, "delivery_id", "left_semi"), "passing_deliveries")
    arrivals = passing.select("delivery_id", "feed_id", "arrived_at")
    typed = F.transform(
        "cells",
        lambda c: F.struct(
            F.coalesce(F.concat(F.lit("."), c["name"]), F.lit("")).alias("name"),  # no name is no map key
            F.coalesce(
                F.concat(F.lit("text "), c["string_value"]),
                F.concat(F.lit("integer "), c["int_value"].cast("string")),
                F.concat(F.lit("date "), c["date_value"].cast("string")),
            ),
        ),
    )
    judged = accepted_lines(replace(t, deliveries=passing)).select("delivery_id", "key", "line", F.map_from_entries(typed).alias("row"))
    rows = complete_key_rows(judged, "delivery_id", "key", "line", "row").join(arrivals, "delivery_id")
    order = Window.partitionBy("feed_id", "key").orderBy("arrived_at", "delivery_id")
    before = F.lag(F.struct("delivery_id", "line", "row")).over(order)
    pairs = rows.withColumn("before", before).where("before IS NOT NULL")
    old, new = F.col("before.row"), F.col("row")
    names = F.array_union(F.map_keys(old), F.map_keys(new))
    changed = F.array_sort(F.filter(names, lambda n: ~F.equal_null(F.try_element_at(old, n), F.try_element_at(new, n))))
    return pairs.select(
        "feed_id",
        "key",
        "delivery_id",
        F.col("before.delivery_id").alias("previous_delivery_id"),
        F.transform(changed, lambda n: F.when(n != "", F.substring(n, 2, 1 << 30))).alias("changed_columns"),
        F.col("before.line").alias("previous_line"),
        "line",
    ).where(F.size("changed_columns") > 0)


def quarantine_resolutions(t: IntakeTables) -> DataFrame:
    """For each dirty row, the first later delivery of its feed with a clean row of the same key.

    Clean rows are first reduced to one per delivery and key.  Going through a key's
    rows from the latest back, the last clean delivery seen is the next one to arrive.
    Rows whose key has a null part can never be resolved and skip that step.
    """
    arrivals = t.deliveries.select("delivery_id", "feed_id", "arrived_at")
    judged = accepted_lines(t).select("delivery_id", "line_no", "key", "dirty")
    rows = materialize(judged.join(arrivals, "delivery_id"), "judged_keys")
    complete = ~F.exists("key", lambda k: k.isNull())
    dirty = rows.where("dirty")
    clean = rows.where(~F.col("dirty") & complete).groupBy("feed_id", "key", "arrived_at", "delivery_id")
    clean = clean.agg(F.min("line_no").alias("line_no")).withColumn("dirty", F.lit(False))
    back = (
        Window.partitionBy("feed_id", "key")
        .orderBy(F.desc("arrived_at"), F.desc("delivery_id"), F.desc("dirty"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fix = F.last(F.when(~F.col("dirty"), F.struct("delivery_id", "line_no")), ignorenulls=True).over(back)
    resolved = dirty.where(complete).unionByName(clean).withColumn("fix", fix).where("dirty")
    open_rows = dirty.where(~complete).withColumn("fix", F.lit(None).cast("struct<delivery_id:bigint,line_no:int>"))
    return resolved.unionByName(open_rows).select(
        "delivery_id",
        "line_no",
        "feed_id",
        "key",
        F.col("fix.delivery_id").alias("resolved_by"),
        F.col("fix.line_no").alias("resolved_line_no"),
    )
