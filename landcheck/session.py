"""Helpers that read the session's setup: parallelism and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer tasks than cores.

    A small table stored as one Parquet row group is read by a single task; the
    row checks that follow are CPU-heavy, so such input is spread first.  A large
    table already has many more splits than cores and passes through unchanged.
    ``df`` must only scan, filter and project: counting the partitions of a
    joined frame would run its shuffles.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a new folder in the warehouse, which all
    executors share too, is set as the checkpoint folder for the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/landcheck-{uuid.uuid4().hex}"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, source: str, name: str) -> str:
    """A stable folder for job ``name`` over the tables at ``source``, in the shared folder.

    Reruns over the same tables find their earlier output (so merges and
    incremental runs are idempotent), while other inputs never share it.
    """
    import hashlib
    import os

    tag = hashlib.sha1((source if "://" in source else os.path.abspath(source)).encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_dir(spark).rstrip("/"), "landcheck", tag, name])


def materialize(df: DataFrame, name: str, *partition_columns: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder of the shared folder and return it read back.

    Used where one intermediate result feeds several branches of a plan: it is
    computed once, read columnar by every branch, and a lost executor recovers
    from the written files instead of recomputing the lineage.
    """
    spark = df.sparkSession
    path = "/".join([shared_dir(spark).rstrip("/"), "landcheck", "staged", f"{name}-{uuid.uuid4().hex}"])
    df.write.partitionBy(*partition_columns).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
