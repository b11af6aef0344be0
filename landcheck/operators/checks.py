"""File-level checks: record count, file name, primary key, malformed rows, shape.

Per-delivery figures come from one two-level aggregation over the judged lines.
The first level groups by delivery and key tuple (as one composite column, so
Spark hashes on the pair and a delivery with very many lines still spreads over
all tasks); map-side partial aggregation collapses repeated keys before the
shuffle.  The second level sums per delivery, again partially aggregated, so a
huge delivery sends one small row per task.

Codes: ``1`` record count, ``2`` file name, ``3`` primary key, ``4`` malformed
rows (or, leniently, wrong shape), ``0`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.operators.contracts import contract_check, contract_specs
from landcheck.operators.rows import accepted_lines
from landcheck.functions.csv_text import split_fields
from landcheck.sources.lines import data_lines
from landcheck.sources.manifests import manifest_scan
from landcheck.sources.tables import IntakeTables


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("long")


def line_counts(t: IntakeTables) -> DataFrame:
    """``(delivery_id, actual_count)`` for deliveries that have data lines."""
    return data_lines(t.delivery_lines).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("actual_count")
    )


def delivery_metrics(judged: DataFrame) -> DataFrame:
    """Per delivery with data lines: counts of lines, distinct keys, malformed and misshapen rows.

    Key-based figures are null when the delivery has no accepted contract.
    """
    per_key = judged.groupBy(F.struct("delivery_id", "key").alias("dk")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("accepted").cast("int")).alias("accepted"),
        F.sum(F.col("malformed").cast("int")).alias("malformed"),
        F.sum(F.col("dirty").cast("int")).alias("dirty"),
        F.count_if(F.col("shape") == "short").alias("short"),
        F.count_if(F.col("shape") == "long").alias("long"),
    )
    accepted = F.max("accepted") == 1
    return per_key.groupBy(F.col("dk.delivery_id").alias("delivery_id")).agg(
        F.sum("n").alias("actual_count"),
        F.when(accepted, F.count(F.lit(1))).alias("distinct_keys"),
        F.when(accepted, F.sum("malformed")).alias("malformed_rows"),
        F.when(accepted, F.sum("dirty")).alias("dirty_rows"),
        F.when(accepted, F.sum("short")).alias("short_rows"),
        F.when(accepted, F.sum("long")).alias("long_rows"),
    )


def accepted_deliveries(t: IntakeTables) -> DataFrame:
    """``delivery_id`` of every delivery whose contract passes the contract check."""
    valid = contract_check(t.contracts).where("valid").select("contract_id")
    return t.deliveries.select("delivery_id", "contract_id").join(valid, "contract_id", "left_semi")


def record_count_check(t: IntakeTables) -> DataFrame:
    """Data lines per delivery against the count its manifest declares; code 1 on mismatch."""
    declared = manifest_scan(t.manifests).select("tag_path", "declared_count")
    d = t.deliveries.select("delivery_id", "tag_path")
    out = d.join(line_counts(t), "delivery_id", "left").join(declared, "tag_path", "left")
    actual = _zero("actual_count")
    code = F.when(
        F.col("declared_count").isNull() | (F.col("declared_count") != actual), F.lit(1)
    ).otherwise(F.lit(0))
    return out.select(
        "delivery_id", actual.alias("actual_count"), "declared_count", code.alias("code")
    )


def file_name_check(t: IntakeTables) -> DataFrame:
    """Base name of each data file against the name its manifest declares; code 2 on any difference."""
    declared = manifest_scan(t.manifests).select("tag_path", "declared_name")
    d = t.deliveries.select("delivery_id", "tag_path", "data_path")
    out = d.join(declared, "tag_path", "left")
    actual = F.substring_index("data_path", "/", -1)
    code = F.when(
        F.col("declared_name").isNull() | (F.col("declared_name") != actual), F.lit(2)
    ).otherwise(F.lit(0))
    return out.select(
        "delivery_id", actual.alias("actual_name"), "declared_name", code.alias("code")
    )


def _per_accepted_delivery(t: IntakeTables, metrics: DataFrame) -> DataFrame:
    return accepted_deliveries(t).select("delivery_id").join(metrics, "delivery_id", "left")


def primary_key_check(t: IntakeTables) -> DataFrame:
    """Lines against distinct typed key tuples (null equal to null); code 3 when keys repeat."""
    m = _per_accepted_delivery(t, delivery_metrics(accepted_lines(t)))
    actual, keys = _zero("actual_count"), _zero("distinct_keys")
    return m.select(
        "delivery_id",
        actual.alias("actual_count"),
        keys.alias("distinct_keys"),
        F.when(keys < actual, F.lit(3)).otherwise(F.lit(0)).alias("code"),
    )


def malformed_row_check(t: IntakeTables) -> DataFrame:
    """Malformed lines per delivery; a single one gives code 4."""
    faults = accepted_lines(t).groupBy("delivery_id").agg(F.count_if("malformed").alias("malformed_rows"))
    m = _per_accepted_delivery(t, faults)
    bad = _zero("malformed_rows")
    return m.select(
        "delivery_id",
        bad.alias("malformed_rows"),
        F.when(bad > 0, F.lit(4)).otherwise(F.lit(0)).alias("code"),
    )


def column_shape_check(t: IntakeTables) -> DataFrame:
    """Lines with too few and too many fields per delivery; any gives code 4."""
    n_columns = contract_check(t.contracts).where("valid").select("contract_id", "n_columns")
    expected = t.deliveries.select("delivery_id", "contract_id").join(n_columns, "contract_id")
    widths = _width_counts(t).join(expected, "delivery_id")
    faults = widths.groupBy("delivery_id").agg(
        F.sum(F.when(F.col("n_fields") < F.col("n_columns"), F.col("lines"))).alias("short_rows"),
        F.sum(F.when(F.col("n_fields") > F.col("n_columns"), F.col("lines"))).alias("long_rows"),
    )
    m = _per_accepted_delivery(t, faults)
    short, long_ = _zero("short_rows"), _zero("long_rows")
    return m.select(
        "delivery_id",
        short.alias("short_rows"),
        long_.alias("long_rows"),
        F.when(short + long_ > 0, F.lit(4)).otherwise(F.lit(0)).alias("code"),
    )


def _width_counts(t: IntakeTables) -> DataFrame:
    """Lines per delivery and number of fields; lines are split but not judged."""
    return (
        data_lines(t.delivery_lines)
        .select("delivery_id", F.size(split_fields(F.col("line"))).cast("int").alias("n_fields"))
        .groupBy("delivery_id", "n_fields")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def field_count_profile(t: IntakeTables) -> DataFrame:
    """Histogram of field counts per delivery beside the contract's expected count."""
    n_cols = (
        contract_check(t.contracts).where("valid").select("contract_id", "n_columns")
    )
    d = t.deliveries.select("delivery_id", "contract_id").join(n_cols, "contract_id")
    return _width_counts(t).join(d, "delivery_id").select(
        "delivery_id", "n_fields", "lines", F.col("n_columns").alias("expected_fields")
    )


def approx_distinct_keys(t: IntakeTables, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct key tuples per delivery, as a cheap pre-screen.

    Each key tuple is hashed through its JSON text so null parts and their
    positions count.  Partial sketches merge across tasks, so a very large
    delivery costs one sketch per task.  ``suspect`` flags estimates below 95% of
    the line count; it is a hint, not a verdict.
    """
    judged = accepted_lines(t)
    est = judged.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("actual_count"),
        F.approx_count_distinct(F.to_json("key"), relative_sd).alias("estimate"),
    )
    out = accepted_deliveries(t).select("delivery_id").join(est, "delivery_id", "left")
    actual = _zero("actual_count")
    estimate = F.coalesce(F.col("estimate"), F.lit(0)).cast("double")
    return out.select(
        "delivery_id",
        actual.alias("actual_count"),
        estimate.alias("distinct_keys_estimate"),
        (estimate < F.lit(0.95) * actual).alias("suspect"),
    )


def header_check(t: IntakeTables) -> DataFrame:
    """Each delivery's header line against its contract's column names, position by position.

    Rows are bound to contract columns by position and the verdict never reads
    the header, so a sender who reorders or renames columns passes every check
    while the values land in the wrong columns.  This report finds them.
    ``status`` is ``match``, ``renamed`` (same count, some names differ),
    ``missing_columns``, ``extra_columns`` or ``no_header`` (the file has no line
    1 or it is empty); ``mismatches`` lists ``(position, expected, actual)`` for
    every differing position, with null for a position one side lacks.  Only
    header lines are read (``line_no = 1`` reaches the Parquet scan); should a
    file carry line 1 twice, the one with the lowest ``line_id`` counts.
    """
    specs = contract_specs(t.contracts).select(
        "contract_id", F.transform("cols", lambda c: c["name"]).alias("expected")
    )
    d = t.deliveries.select("delivery_id", "contract_id").join(specs, "contract_id")
    headers = (
        t.delivery_lines.where((F.col("line_no") == 1) & (F.col("line") != ""))
        .groupBy("delivery_id")
        .agg(F.min_by("line", "line_id").alias("header"))
        .select("delivery_id", split_fields(F.col("header")).alias("actual"))
    )
    joined = d.join(headers, "delivery_id", "left")
    width = F.greatest(F.size("expected"), F.coalesce(F.size("actual"), F.lit(0)))
    positions = F.sequence(F.lit(1), width)
    pairs = F.transform(
        positions,
        lambda p: F.struct(
            p.cast("int").alias("position"),
            F.get(F.col("expected"), p - 1).alias("expected"),
            F.get(F.col("actual"), p - 1).alias("actual"),
        ),
    )
    mismatches = F.filter(pairs, lambda x: ~F.equal_null(x["expected"], x["actual"]))
    n_expected, n_actual = F.size("expected"), F.size("actual")
    status = (
        F.when(F.col("actual").isNull(), F.lit("no_header"))
        .when(n_actual < n_expected, F.lit("missing_columns"))
        .when(n_actual > n_expected, F.lit("extra_columns"))
        .when(F.size(mismatches) > 0, F.lit("renamed"))
        .otherwise(F.lit("match"))
    )
    return joined.select(
        "delivery_id",
        "contract_id",
        n_expected.cast("int").alias("expected_columns"),
        F.when(F.col("actual").isNotNull(), n_actual).cast("int").alias("header_columns"),
        status.alias("status"),
        F.when(F.col("actual").isNotNull(), mismatches).otherwise(F.array()).alias("mismatches"),
    )
