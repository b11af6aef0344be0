"""Primary-key operators: de-duplication, duplicate reports, overlaps between deliveries.

Key tuples are the typed values of the contract's key columns rendered as
strings (see ``landcheck.operators.rows``), so ``04-06-2026`` and ``4-06-2026``
are one date and null parts compare equal when grouping.  Every grouping is on
the delivery and key together, with map-side partial aggregation, so repeated
keys collapse before the shuffle and a very large delivery spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.operators.checks import accepted_deliveries
from landcheck.operators.contracts import contract_check
from landcheck.operators.rows import accepted_lines
from landcheck.session import materialize
from landcheck.sources.lines import data_lines
from landcheck.sources.tables import IntakeTables


def complete_key_rows(judged: DataFrame, *cols: str) -> DataFrame:
    """``cols`` of the rows whose key tuple has no null part.

    The rows are emitted by a generator instead of kept by ``where``: Spark
    pushes a filter on ``key`` below the projection that computes it, so every
    line would be judged twice; a generator reads the computed column once.
    """
    complete = ~F.exists("key", lambda k: k.isNull())
    return judged.select(F.inline(F.when(complete, F.array(F.struct(*cols)))))


def _by_delivery_key(judged: DataFrame) -> DataFrame:
    return judged.groupBy(F.struct("delivery_id", "key").alias("dk"))


def dedup_by_key(t: IntakeTables) -> DataFrame:
    """One line per delivery and key tuple: the first in file order, text exactly.

    Only keys and line numbers are aggregated.  The lines that repeat a key are few,
    and all others pass through without being shuffled or sorted.
    """
    keys = materialize(accepted_lines(t).select("delivery_id", "line_no", "key"), "line_keys")
    dk = F.struct("delivery_id", "key").alias("dk")
    repeated = keys.groupBy(dk).agg(F.min("line_no").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    later = keys.select(dk, "delivery_id", "line_no").join(repeated, "dk").where("line_no > first").select("delivery_id", "line_no")
    lines = data_lines(t.delivery_lines).join(accepted_deliveries(t).select("delivery_id"), "delivery_id", "left_semi")
    return lines.join(later, ["delivery_id", "line_no"], "left_anti").select("delivery_id", "line_no", "line")


def duplicate_key_report(t: IntakeTables) -> DataFrame:
    """Every key tuple held by two or more lines of a delivery, with copies and first line."""
    grouped = _by_delivery_key(accepted_lines(t)).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_no").alias("first_line_no"),
        # Numbers instead of texts, which would have to be sorted.
        (F.min(F.xxhash64("line")) == F.max(F.xxhash64("line"))).alias("identical"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("dk.delivery_id").alias("delivery_id"),
        F.col("dk.key").alias("key"),
        "copies",
        F.col("first_line_no").cast("int").alias("first_line_no"),
        "identical",
    )


def _complete_keys(t: IntakeTables) -> DataFrame:
    """Distinct key tuples without null parts per delivery, with feed and business date."""
    keys = complete_key_rows(accepted_lines(t), "delivery_id", "key").distinct()
    d = t.deliveries.select("delivery_id", "feed_id", "business_date")
    return keys.join(d, "delivery_id")


def cross_delivery_key_overlap(t: IntakeTables) -> DataFrame:
    """Pairs of deliveries of one feed and business date that share key tuples.

    Each key is first reduced to the sorted set of deliveries holding it, and
    keys are counted per distinct set; only then are the pairs inside each
    distinct set listed, weighted by that count.  Work therefore grows with the
    number of distinct sharing patterns, not with keys times pairs.

    The distinct keys feed two branches (sharing patterns and keys per
    delivery), so they are written once to the shared folder first: the lines
    are read and judged once, and a lost executor recomputes nothing upstream.
    """
    keys = materialize(_complete_keys(t), "delivery_keys")
    holders = (
        keys.groupBy("feed_id", "business_date", "key")
        .agg(F.array_sort(F.collect_set("delivery_id")).alias("holders"))
        .where(F.size("holders") >= 2)
    )
    patterns = holders.groupBy("feed_id", "business_date", "holders").agg(
        F.count(F.lit(1)).alias("keys")
    )
    # Two generators in a row, so that no row holds all pairs of a set.
    firsts = patterns.select("*", F.posexplode("holders").alias("i", "a"))
    shared = (
        firsts.select("feed_id", "business_date", "keys", "a", F.explode(F.slice("holders", F.col("i") + 2, F.size("holders"))).alias("b"))
        .groupBy("feed_id", "business_date", "a", "b")
        .agg(F.sum("keys").alias("shared_keys"))
    )
    per_delivery = keys.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n_keys"))
    ka = per_delivery.select(F.col("delivery_id").alias("a"), F.col("n_keys").alias("keys_a"))
    kb = per_delivery.select(F.col("delivery_id").alias("b"), F.col("n_keys").alias("keys_b"))
    return shared.join(ka, "a").join(kb, "b").select(
        "feed_id",
        "business_date",
        F.col("a").alias("delivery_id_a"),
        F.col("b").alias("delivery_id_b"),
        F.col("shared_keys").cast("long").alias("shared_keys"),
        "keys_a",
        "keys_b",
    )


def latest_rows_by_key(lines: DataFrame) -> DataFrame:
    """For each feed and complete key tuple, the line of the latest delivery.

    ``lines`` carries ``feed_id, key, delivery_id, line_no, line, arrived_at``;
    the latest is the greatest ``arrived_at``, ties going to the greater
    ``delivery_id``.  The choice is a max over a struct, so it is partially
    aggregated and idempotent: merging the result with itself changes nothing.
    """
    complete = complete_key_rows(lines, "feed_id", "key", "arrived_at", "delivery_id", "line_no", "line")
    best = complete.groupBy("feed_id", "key").agg(
        F.max(F.struct("arrived_at", "delivery_id", "line_no", "line")).alias("w")
    )
    return best.select(
        "feed_id",
        "key",
        F.col("w.delivery_id").alias("delivery_id"),
        F.col("w.line_no").alias("line_no"),
        F.col("w.line").alias("line"),
        F.col("w.arrived_at").alias("arrived_at"),
    )


def valid_contract_ids(t: IntakeTables) -> DataFrame:
    return contract_check(t.contracts).where("valid").select("contract_id")
