"""The file integrity job on files as they landed: data files, tag files and JSON contracts.

``python -m landcheck.plans.landed --contract C --data D --tag T --output O`` checks one
delivered file.  It writes the flagged rows to ``O`` and exits with the file's code, or
with 5 when the contract is not valid.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landcheck.functions.csv_text import split_fields
from landcheck.operators.contracts import contract_check
from landcheck.operators.rows import accepted_lines
from landcheck.operators.verdict import delivery_verdict
from landcheck.session import materialize
from landcheck.sinks.files import path_exists
from landcheck.sinks.flagged import write_contract_csv
from landcheck.sinks.tables import write_table
from landcheck.sources.files import file_ends, file_lines, file_texts
from landcheck.sources.tables import IntakeTables

REJECTED_CONTRACT = 5


def landed_tables(names: DataFrame, lines: DataFrame, tags: DataFrame, contracts: DataFrame) -> IntakeTables:
    """Landed files as intake tables, so that every check runs on them.

    ``names``: (file_id, data_path); ``lines``: (file_id, line_no, line); ``tags`` and
    ``contracts``: (file_id, body).  Files with the same contract text share one contract.
    """
    shared = contracts.groupBy("body").agg(F.min("file_id").alias("contract_id"))
    used = contracts.join(shared, "body").select("file_id", "contract_id")
    deliveries = names.join(used, "file_id", "left").select(
        F.col("file_id").alias("delivery_id"), "contract_id", "data_path", F.col("file_id").cast("string").alias("tag_path")
    )
    return IntakeTables(
        feeds=None,
        contracts=shared.select("contract_id", "body", F.lit(None).alias("feed_id"), F.lit(None).alias("version")),
        deliveries=deliveries,
        delivery_lines=lines.withColumnRenamed("file_id", "delivery_id"),
        manifests=tags.select(F.col("file_id").cast("string").alias("tag_path"), "body", F.lit(0).alias("modified_at")),
    )


def landed_verdict(t: IntakeTables, ends: DataFrame, output: str) -> DataFrame:
    """Write and return the verdict of each landed file; ``ends``: (file_id, byte_size, ends_with_break).

    ``cut_off`` tells a transfer that broke off from a file with a short last row: the
    last line has too few fields and no line end.  It is null without a valid contract.
    A file without a row in ``ends`` is empty: Spark lists no empty files.
    """
    valid = contract_check(t.contracts).where("valid").select("contract_id", "n_columns")
    last = t.delivery_lines.groupBy("delivery_id").agg(F.max("line_no").alias("line_no"))
    last = t.delivery_lines.join(last, ["delivery_id", "line_no"]).select(
        "delivery_id",
        F.when((F.col("line_no") > 1) & (F.col("line") != ""), F.size(split_fields(F.col("line")))).alias("last_fields"),
    )
    short = ~F.col("ends_with_break") & (F.col("last_fields") < F.col("n_columns"))
    verdicts = (
        delivery_verdict(t)
        .join(t.deliveries.select("delivery_id", "contract_id"), "delivery_id")
        .join(valid, "contract_id", "left")
        .join(last, "delivery_id", "left")
        .withColumnRenamed("delivery_id", "file_id")
        .join(ends, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("byte_size", F.lit(0)).cast("long").alias("byte_size"),
            F.when(F.col("byte_size") > 0, F.col("ends_with_break")).otherwise(F.lit(False)).alias("ends_with_break"),
            F.when(F.col("n_columns").isNotNull(), F.coalesce(short, F.lit(False))).alias("cut_off"),
            "actual_count",
            "declared_count",
            "return_code",
        )
    )
    return write_table(verdicts, output)


def validate_file(spark: SparkSession, contract: str, data: str, tag: str, output: str) -> int:
    """Check one delivered file, write its flagged rows as CSV under ``output`` and return its code.

    Without a tag file, nothing declares the number of rows, so the code is 1.
    """
    one = F.lit(1).cast("long").alias("file_id")
    names = spark.createDataFrame([(1, data)], "file_id BIGINT, data_path STRING")
    lines = materialize(file_lines(spark, data).select(one, "line_no", "line"), "landed_lines")
    tags = file_texts(spark, tag).select(one, "body") if path_exists(spark, tag) else spark.createDataFrame([], "file_id BIGINT, body STRING")
    t = landed_tables(names, lines, tags, file_texts(spark, contract).select(one, "body"))
    write_contract_csv(t, accepted_lines(t), output)
    code = delivery_verdict(t).first()["return_code"]
    return REJECTED_CONTRACT if code is None else code


def main() -> None:
    parser = argparse.ArgumentParser(description="Check one delivered data file against its contract and tag file.")
    for name in ("contract", "data", "tag", "output"):
        parser.add_argument(f"--{name}", required=True)
    spark = SparkSession.builder.appName("landcheck").getOrCreate()
    code = validate_file(spark, **vars(parser.parse_args()))
    spark.stop()
    sys.exit(code)


if __name__ == "__main__":
    main()
