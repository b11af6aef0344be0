"""File listing helpers that go through Spark, so they work on any Hadoop filesystem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Lines of all text files under ``root`` as ``schema`` names them, with partition columns.

    Spark lists the folders in one task each by default, which takes longer than
    reading them when there is one for each of many thousand deliveries; here a
    task lists many.  The session's own setting holds again afterwards.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(schema).text(root, lineSep="\n")
    finally:
        spark.conf.set(setting, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def committed_versions(spark: SparkSession, root: str, table: str) -> list[int]:
    """Numbers ``n`` of the folders ``root/v=n`` whose ``table`` was written to its end, ascending."""
    numbers = [int(name[2:]) for name in child_names(spark, root) if name.startswith("v=") and name[2:].isdigit()]
    return sorted(n for n in numbers if path_exists(spark, f"{root}/v={n}/{table}/_SUCCESS"))


def count_lit() -> F.Column:
    return F.count(F.lit(1))


def run_concurrently(jobs, max_workers: int = 8) -> list:
    """Run the zero-argument callables in ``jobs`` on a bounded thread pool; results in order.

    Each callable submits its own Spark job, so small writes share the cluster
    instead of queueing one after another, while the bound keeps the number of
    concurrent jobs (and their shuffle and write buffers) fixed.
    """
    from concurrent.futures import ThreadPoolExecutor

    jobs = list(jobs)
    if not jobs:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(jobs))) as pool:
        return list(pool.map(lambda job: job(), jobs))
