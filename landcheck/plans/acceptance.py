"""Compare flagged output with an expected dataset, for acceptance tests and migrations.

Both are folders of CSV files ``delivery_id=<id>/`` as ``export_deliveries`` writes them:

    python -m landcheck.plans.acceptance --actual /data/flagged --expected /data/expected

The exit status is 1 when any row differs, else 0.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landcheck.functions.csv_text import split_fields
from landcheck.operators.checks import accepted_deliveries
from landcheck.operators.rows import checked_lines
from landcheck.sinks.flagged import export_deliveries, read_exported_rows, rendered_rows
from landcheck.sources.tables import IntakeTables


def output_differences(spark: SparkSession, actual: str, expected: str) -> DataFrame:
    """Rows whose copies differ between two written outputs, per delivery.

    A row is its values, an empty one being null, and its dirty flag; order does
    not matter.  ``side`` is ``unexpected`` when the actual output has more
    copies and ``missing`` when the expected one has; ``copies`` says how many.
    """

    def texts(root: str, weight: int) -> DataFrame:
        return read_exported_rows(spark, root).withColumn("weight", F.lit(weight))

    # Equal texts are equal rows, so most cancel out before any is split.
    both = texts(actual, 1).unionByName(texts(expected, -1)).groupBy("delivery_id", "text").agg(F.sum("weight").alias("weight"))
    fields = both.where("weight <> 0").select("delivery_id", "weight", split_fields(F.col("text")).alias("fields"))
    rows = fields.select(
        "delivery_id",
        F.transform(F.slice("fields", 1, F.size("fields") - 1), lambda v: F.nullif(v, F.lit(""))).alias("values"),
        F.element_at("fields", -1).try_cast("int").alias("dirty_flag"),
        "weight",
    )
    counts = rows.groupBy("delivery_id", "values", "dirty_flag").agg(F.sum("weight").alias("more"))
    return counts.where("more <> 0").select(
        "delivery_id",
        F.when(F.col("more") > 0, F.lit("unexpected")).otherwise(F.lit("missing")).alias("side"),
        "values",
        "dirty_flag",
        F.abs("more").cast("long").alias("copies"),
    )


def check_output(t: IntakeTables, output: str, expected: str) -> DataFrame:
    """Write the flagged rows of all deliveries to ``output`` and list where they differ from ``expected``."""
    export_deliveries(rendered_rows(t, checked_lines(t, accepted_only=True)), accepted_deliveries(t), output)
    return output_differences(t.deliveries.sparkSession, output, expected)


def return_code(differences: DataFrame) -> int:
    return int(not differences.isEmpty())


def main() -> None:
    parser = argparse.ArgumentParser(description="Compare flagged output with an expected dataset.")
    for name in ("actual", "expected"):
        parser.add_argument(f"--{name}", required=True)
    spark = SparkSession.builder.appName("landcheck").getOrCreate()
    code = return_code(output_differences(spark, **vars(parser.parse_args())))
    spark.stop()
    sys.exit(code)


if __name__ == "__main__":
    main()
