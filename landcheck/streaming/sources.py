"""Streaming reads of the intake tables and the per-batch state kept beside them.

A table is streamed from its folder with a file-name filter, so new Parquet
files landing beside the first are picked up as they arrive.  State written by
a micro-batch goes to ``<state>/<name>/batch_id=<n>`` with overwrite: when
Spark replays a batch after a failure it rewrites the same folder, so every row
lands exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landcheck.sinks.files import child_names, path_exists


def stream_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet data at ``path`` (a folder or one file)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not path_is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def path_is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def batch_path(state: str, name: str, batch_id: int) -> str:
    return f"{state}/{name}/batch_id={batch_id}"


def write_batch(df: DataFrame, state: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(state, name, batch_id))


def batch_ids(spark: SparkSession, state: str, name: str, below: int | None = None) -> list[int]:
    """Ids of fully written batches of ``name`` (optionally only those before ``below``)."""
    out = []
    for child in child_names(spark, f"{state}/{name}"):
        if child.startswith("batch_id=") and child[9:].isdigit():
            n = int(child[9:])
            if (below is None or n < below) and path_exists(spark, f"{state}/{name}/{child}/_SUCCESS"):
                out.append(n)
    return sorted(out)


def read_batches(spark: SparkSession, state: str, name: str, schema: str, upto: int | None = None) -> DataFrame:
    """Union of the written batches of ``name`` up to and including ``upto``."""
    ids = batch_ids(spark, state, name)
    if upto is not None:
        ids = [i for i in ids if i <= upto]
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [batch_path(state, name, i) for i in ids]
    return spark.read.schema(schema).parquet(*paths)


def latest_batch(spark: SparkSession, state: str, name: str, schema: str, below: int) -> DataFrame:
    """The most recent written batch of ``name`` before ``below`` (empty when none)."""
    ids = batch_ids(spark, state, name, below=below)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(state, name, ids[-1]))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; resumes from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def data_rows(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "delivery_id", "line_no", "line"
    )
