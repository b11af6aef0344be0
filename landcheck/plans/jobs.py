"""Jobs that chain operators and sinks: field validation and single-delivery runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.operators.checks import accepted_deliveries
from landcheck.operators.redelivery import resend_pairs, text_counts
from landcheck.operators.rows import checked_lines
from landcheck.operators.verdict import delivery_verdict
from landcheck.sinks.flagged import read_exported_rows, rendered_rows, write_deliveries
from landcheck.sources.tables import IntakeTables


def field_validation_job(t: IntakeTables, output_root: str) -> DataFrame:
    """Flag, write one CSV per delivery, read back and compare re-sends with what they replace.

    One row per delivery under an accepted contract: ``rows_written`` and
    ``dirty_rows`` from the written file, ``differing_rows`` the size of the
    multiset difference (both directions) between its written rows and those of
    the delivery it replaces, null when it replaces nothing judged.
    ``return_code`` is 1 when rows differ, else 0; dirty rows alone never fail.
    """
    spark = t.deliveries.sparkSession
    accepted = accepted_deliveries(t).select("delivery_id")
    write_deliveries(rendered_rows(t, checked_lines(t, accepted_only=True)), output_root)
    back = read_exported_rows(spark, output_root)
    pairs = resend_pairs(t.deliveries).join(accepted, "delivery_id", "left_semi").join(
        accepted.select(F.col("delivery_id").alias("replaces_delivery_id")),
        "replaces_delivery_id",
        "left_semi",
    )
    diffs = (
        text_counts(back, pairs, text="text")
        .groupBy("delivery_id")
        .agg(F.sum(F.abs(F.col("in_new") - F.col("in_old"))).alias("differing"))
    )
    compared = pairs.join(diffs, "delivery_id", "left").select(
        "delivery_id", F.coalesce("differing", F.lit(0)).cast("long").alias("differing_rows")
    )
    written = back.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows_written"), F.count_if(F.col("text").endswith(",1")).alias("dirty_rows")
    )
    out = accepted.join(written, "delivery_id", "left").join(compared, "delivery_id", "left")
    return out.select(
        "delivery_id",
        F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
        F.coalesce("dirty_rows", F.lit(0)).cast("long").alias("dirty_rows"),
        "differing_rows",
        F.when(F.col("differing_rows") > 0, F.lit(1)).otherwise(F.lit(0)).alias("return_code"),
    )


def restrict(t: IntakeTables, delivery_ids: list[int]) -> IntakeTables:
    """The tables cut down to some deliveries and the deliveries they replace.

    The id lists are literal, so the filters reach the Parquet scans.
    """
    wanted = t.deliveries.where(F.col("delivery_id").isin(delivery_ids))
    replaced = [
        r[0]
        for r in wanted.where(F.col("replaces_delivery_id").isNotNull())
        .select("replaces_delivery_id")
        .collect()
    ]
    ids = list(delivery_ids) + replaced
    return IntakeTables(
        feeds=t.feeds,
        contracts=t.contracts,
        deliveries=t.deliveries.where(F.col("delivery_id").isin(ids)),
        delivery_lines=t.delivery_lines.where(F.col("delivery_id").isin(ids)),
        manifests=t.manifests,
    )


def single_delivery_run(
    t: IntakeTables, output_root: str, delivery_ids: list[int] | None = None
) -> DataFrame:
    """File and field codes of each requested delivery (all when ``delivery_ids`` is None).

    ``file_code`` is the strict verdict; ``field_code`` the field validation
    code (null under a rejected contract); the flagged output is written under
    ``output_root``.  The codes are independent: a manifest naming another file
    gives file code 2 but leaves the field code alone.
    """
    if delivery_ids is not None:
        t = restrict(t, delivery_ids)
    verdict = delivery_verdict(t).select("delivery_id", F.col("return_code").alias("file_code"))
    fields = field_validation_job(t, output_root).select(
        "delivery_id", F.col("return_code").alias("field_code"), "dirty_rows"
    )
    out = verdict.join(fields, "delivery_id", "left")
    if delivery_ids is not None:
        out = out.where(F.col("delivery_id").isin(delivery_ids))
    return out.select(
        "delivery_id",
        F.col("file_code").cast("int").alias("file_code"),
        F.col("field_code").cast("int").alias("field_code"),
        "dirty_rows",
    )
