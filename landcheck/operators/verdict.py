"""The file integrity verdict: each delivery's first failing check, with its metrics.

Checks run in the order record count (1), file name (2), primary key (3),
malformed rows (4); a delivery passing all gets 0.  All metrics are computed in
one pass and the code is a chained ``CASE``, so no check waits for another.  A
delivery whose contract is rejected keeps codes 1 and 2 but otherwise gets a null
code, since its rows cannot be judged.  A delivery with no lines, no tag path or
no manifest still gets its row, and one bad manifest never stops the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.operators.checks import delivery_metrics
from landcheck.operators.contracts import contract_check
from landcheck.operators.rows import checked_lines
from landcheck.sources.manifests import manifest_scan
from landcheck.sources.tables import IntakeTables

VERDICT_COLUMNS = [
    "delivery_id",
    "actual_name",
    "declared_name",
    "actual_count",
    "declared_count",
    "distinct_keys",
    "malformed_rows",
    "return_code",
]


def verdict_inputs(t: IntakeTables) -> DataFrame:
    """One row per delivery with every metric the verdicts need."""
    metrics = delivery_metrics(checked_lines(t))
    return verdict_inputs_from(t, metrics)


def verdict_inputs_from(t: IntakeTables, metrics: DataFrame) -> DataFrame:
    """Join per-delivery line metrics with manifests and contract validity."""
    declared = manifest_scan(t.manifests).select("tag_path", "declared_name", "declared_count")
    valid = contract_check(t.contracts).select("contract_id", "valid")
    d = t.deliveries.select("delivery_id", "contract_id", "data_path", "tag_path")
    joined = (
        d.join(metrics, "delivery_id", "left")
        .join(declared, "tag_path", "left")
        .join(valid, "contract_id", "left")
    )
    accepted = F.coalesce(F.col("valid"), F.lit(False))
    actual = F.coalesce(F.col("actual_count"), F.lit(0)).cast("long")
    return joined.select(
        "delivery_id",
        F.substring_index("data_path", "/", -1).alias("actual_name"),
        "declared_name",
        actual.alias("actual_count"),
        "declared_count",
        F.when(accepted, F.coalesce("distinct_keys", F.lit(0))).cast("long").alias("distinct_keys"),
        F.when(accepted, F.coalesce("malformed_rows", F.lit(0))).cast("long").alias("malformed_rows"),
        F.when(accepted, F.coalesce(F.col("short_rows") + F.col("long_rows"), F.lit(0)))
        .cast("long")
        .alias("shape_rows"),
        F.when(accepted, F.coalesce("dirty_rows", F.lit(0))).cast("long").alias("dirty_rows"),
        accepted.alias("accepted"),
    )


def _code(strict: bool) -> F.Column:
    count_bad = F.col("declared_count").isNull() | (F.col("declared_count") != F.col("actual_count"))
    name_bad = F.col("declared_name").isNull() | (F.col("declared_name") != F.col("actual_name"))
    rows_bad = (F.col("malformed_rows") > 0) if strict else (F.col("shape_rows") > 0)
    return (
        F.when(count_bad, F.lit(1))
        .when(name_bad, F.lit(2))
        .when(~F.col("accepted"), F.lit(None).cast("int"))
        .when(F.col("distinct_keys") < F.col("actual_count"), F.lit(3))
        .when(rows_bad, F.lit(4))
        .otherwise(F.lit(0))
    )


def verdict_from_inputs(inputs: DataFrame, strict: bool = True) -> DataFrame:
    cols = VERDICT_COLUMNS[:-1] + ([] if strict else ["shape_rows"])
    return inputs.select(*cols, _code(strict).cast("int").alias("return_code"))


def delivery_verdict(t: IntakeTables) -> DataFrame:
    """Strict verdict: code 4 for any malformed row (shape, integer or date fault)."""
    return verdict_from_inputs(verdict_inputs(t), strict=True)


def delivery_verdict_lenient(t: IntakeTables) -> DataFrame:
    """Lenient verdict: code 4 only for rows with a missing or additional column."""
    return verdict_from_inputs(verdict_inputs(t), strict=False)
