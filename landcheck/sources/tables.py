"""Access to the intake tables stored as Parquet under one folder.

The folder holds ``feeds``, ``contracts``, ``deliveries``, ``delivery_lines`` and
``manifests`` as ``<name>.parquet``.  Readers return lazy DataFrames; callers
select the columns they need so that Parquet reads only those.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("feeds", "contracts", "deliveries", "delivery_lines", "manifests")


@dataclass(frozen=True)
class IntakeTables:
    """The five intake tables as DataFrames."""

    feeds: DataFrame
    contracts: DataFrame
    deliveries: DataFrame
    delivery_lines: DataFrame
    manifests: DataFrame


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str) -> IntakeTables:
    """Read the intake tables stored as Parquet in ``folder``."""
    return IntakeTables(**{n: read_table(spark, folder, n) for n in TABLE_NAMES})
