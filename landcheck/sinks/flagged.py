"""Writing flagged rows: one CSV file per delivery, or one CSV folder per contract.

Values are written exactly as delivered: null as an empty field, a value in
double quotes (inner quotes doubled) only when it holds a comma, a double quote
or a line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.functions.csv_text import csv_line
from landcheck.operators.contracts import contract_specs
from landcheck.operators.rows import flagged_rows
from landcheck.session import materialize
from landcheck.sinks.files import read_lines, run_concurrently
from landcheck.sources.tables import IntakeTables

HEADER_LINE_NO = 0


def rendered_rows(t: IntakeTables, judged: DataFrame) -> DataFrame:
    """``(delivery_id, line_no, text)``: a header row per accepted delivery and one row per data line.

    ``judged`` holds each line's values as CSV in ``text`` (see ``checked_lines``), or else its cells.
    """
    specs = contract_specs(t.contracts).select(
        "contract_id", F.transform("cols", lambda c: c["name"]).alias("names")
    )
    accepted = t.deliveries.select("delivery_id", "contract_id").join(specs, "contract_id")
    headers = accepted.select(
        "delivery_id",
        F.lit(HEADER_LINE_NO).alias("line_no"),
        F.concat(csv_line(F.col("names")), F.lit(",dirty_flag")).alias("text"),
    )
    values = F.col("text") if "text" in judged.columns else csv_line(F.transform("cells", lambda x: x["raw"]))
    flag = F.col("dirty").cast("int").cast("string")
    rows = judged.select("delivery_id", "line_no", F.concat(values, F.lit(","), flag).alias("text"))
    return headers.unionByName(rows)


def write_deliveries(rendered: DataFrame, root: str) -> None:
    """Write one CSV file per delivery under ``root/delivery_id=<id>/``, rows in line order.

    Rows are hash-partitioned by delivery and sorted by line number inside each
    task, so every delivery is written by exactly one task into exactly one
    file; a rerun replaces only the folders of the deliveries it writes.  One
    file per delivery means one writer per delivery: a delivery holding a large
    share of all rows is written by a single task (use ``write_contract_csv``
    when parallel parts are acceptable).  Opening files takes most of the time, so
    the number of tasks is fixed: Spark would join small ones into a few.
    """
    tasks = int(rendered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        rendered.repartition(tasks, "delivery_id")
        .sortWithinPartitions("delivery_id", "line_no")
        .select("delivery_id", "text")
    )
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery_id")
        .text(root)
    )


def export_deliveries(rendered: DataFrame, ids: DataFrame, root: str) -> DataFrame:
    """Write one CSV file per delivery (see ``write_deliveries``) and count what was written.

    Returns ``(delivery_id, file_count, rows_written)`` read back from the files,
    one row per ``delivery_id`` of ``ids``.
    """
    spark = rendered.sparkSession
    write_deliveries(rendered, root)
    # Every file has a header, so each shows up among the lines.
    files = read_lines(spark, root, "value STRING, delivery_id BIGINT").groupBy("delivery_id", "_metadata.file_path").count()
    written = files.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("file_count"), (F.sum("count") - 1).alias("rows_written"))
    return ids.select("delivery_id").join(written, "delivery_id", "left").select(
        "delivery_id",
        F.coalesce("file_count", F.lit(0)).cast("int").alias("file_count"),
        F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
    )


def read_exported_rows(spark, root: str) -> DataFrame:
    """Data rows of exported files as ``(delivery_id, text)``; headers end in ``dirty_flag``."""
    return (
        read_lines(spark, root, "value STRING, delivery_id BIGINT")
        .where(~F.col("value").endswith(",dirty_flag"))
        .select("delivery_id", F.col("value").alias("text"))
    )


def write_contract_csv(t: IntakeTables, judged: DataFrame, root: str) -> DataFrame:
    """Write flagged rows as CSV, one overwritten folder per contract under ``root/contract_id=<id>``.

    The header is ``delivery_id, line_no``, the contract's column names, then
    ``dirty_flag``, in every part file.  Rows and headers are written as text, so a
    contract may name columns as it likes: twice, like those added here, or not at all.
    Rows are staged once as Parquet partitioned by contract, so each contract's write
    reads only its own.  The loop runs over the accepted contracts that have
    deliveries, a list bounded by the contracts table, which does not grow with the
    data, and contracts are written several at a time.

    Returns ``(contract_id, rows_written)`` read back from the written folders; a
    contract whose files hold no data line gets a folder with the header and 0.
    """
    spark = judged.sparkSession
    rows = flagged_rows(judged, "contract_id")
    text = F.concat_ws(",", "delivery_id", "line_no", csv_line(F.col("values")), "dirty_flag")
    staged = materialize(rows.select("contract_id", text.alias("text")), "flagged", "contract_id")
    filled = {r["contract_id"] for r in staged.select("contract_id").distinct().collect()}

    own, last = F.array(F.lit("delivery_id"), F.lit("line_no")), F.array(F.lit("dirty_flag"))
    header = csv_line(F.concat(own, F.transform("cols", lambda c: c["name"]), last))
    specs = contract_specs(t.contracts).select("contract_id", header.alias("header"))
    plans = t.deliveries.select("contract_id").distinct().join(specs, "contract_id").collect()

    def write_one(contract_id, header):
        def run():
            if contract_id in filled:
                # Each task writes one file, which starts with the header.
                place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
                rows = staged.where(F.col("contract_id") == contract_id).select("text", place.alias("place"))
                first = F.when(F.col("place") == 0, F.array(F.lit(header), "text")).otherwise(F.array("text"))
                rows = rows.select(F.explode(first).alias("text"))
            else:
                rows = spark.createDataFrame([(header,)], "text STRING")
            rows.write.mode("overwrite").text(f"{root.rstrip('/')}/contract_id={contract_id}")

        return run

    run_concurrently([write_one(*plan) for plan in plans])
    if not plans:
        return spark.createDataFrame([], "contract_id BIGINT, rows_written BIGINT")
    back = spark.read.schema("value STRING, contract_id BIGINT").text(root, lineSep="\n")
    counts = back.groupBy("contract_id").agg(F.count_if(~F.col("value").startswith("delivery_id,")).alias("rows"))
    written = spark.createDataFrame([(plan["contract_id"],) for plan in plans], "contract_id BIGINT")
    return written.join(counts, "contract_id", "left").select(
        "contract_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows_written")
    )
