"""Deliveries whose numbers or dates are spread unlike those the feed sent before.

Each file's values are summed up once in a KLL sketch per column.  Sketches merge, so
what came before a delivery is the merged sketch of the feed's earlier files, and no
file is read again for the comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landcheck.operators.rows import accepted_lines
from landcheck.session import materialize
from landcheck.sources.tables import IntakeTables

# Shares read from a sketch of this size are off by about 0.003; two sketches and the
# steps below stay within 0.01 of the exact distance, half of what the report allows.
SKETCH_SIZE = 1000
STEPS = 1000


def _typed_values(t: IntakeTables) -> DataFrame:
    """Every integer and date in rows of the right shape; dates as days after the delivery's business date."""
    values = F.transform(
        "cells",
        lambda c: F.struct(
            c["name"].alias("column_name"),
            c["int_value"].isNotNull().alias("is_number"),
            F.coalesce(c["int_value"], F.unix_date(c["date_value"])).cast("long").alias("value"),
        ),
    )
    present = F.filter(values, lambda v: v["value"].isNotNull())
    found = accepted_lines(t).select("delivery_id", F.inline(F.when(F.col("shape").isNull(), present)))
    dates = t.deliveries.select("delivery_id", F.unix_date("business_date").alias("day"))
    shifted = F.when(F.col("is_number"), F.col("value")).otherwise(F.col("value") - F.col("day"))
    return found.join(dates, "delivery_id").select("delivery_id", "column_name", "is_number", shifted.alias("value"))


def _greatest_differences(quantiles: pd.Series, others: pd.Series) -> pd.Series:
    """The greatest difference between the shares of two distributions up to any value, from even steps of both."""

    def difference(a: np.ndarray, b: np.ndarray) -> float:
        # Shares change at values that occur, so the difference is greatest there or just before.
        places = np.concatenate((a, b, a - 1, b - 1))
        below = [np.maximum(np.searchsorted(x, places, "right") - 1, 0) for x in (a, b)]
        return float(np.abs(below[0] - below[1]).max()) / STEPS

    return pd.Series([difference(np.asarray(a), np.asarray(b)) for a, b in zip(quantiles, others)], dtype=float)


def value_drift(t: IntakeTables) -> DataFrame:
    """One row per delivery and INTEGER or DATE column with values now and before: how far they are apart.

    ``distance`` is the greatest difference between the shares of values up to any
    number (0 to 1), within 0.02.  ``shifted`` says that it exceeds 0.1 and what chance
    explains for so many values.  Earlier deliveries are those of the feed that arrived
    before, under any contract version with a column of the same name and type.
    """
    sketches = _typed_values(t).groupBy("delivery_id", "column_name", "is_number").agg(
        F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_bigint("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    arrivals = t.deliveries.select("delivery_id", "feed_id", "arrived_at")
    sketches = materialize(sketches.join(arrivals, "delivery_id"), "value_sketches")
    order = Window.partitionBy("feed_id", "column_name", "is_number").orderBy("arrived_at", "delivery_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    compared = sketches.select(
        "*", F.sum("value_count").over(earlier).alias("earlier_count"), F.kll_merge_agg_bigint("sketch").over(earlier).alias("before")
    ).where("earlier_count > 0")
    shares = F.array(*(F.lit(k / STEPS) for k in range(STEPS + 1)))
    quantiles = (F.kll_sketch_get_quantile_bigint(sketch, shares) for sketch in ("sketch", "before"))
    distance = compared.withColumn("distance", F.pandas_udf(_greatest_differences, "double")(*quantiles))
    chance = 2 * F.sqrt(1 / F.col("value_count") + 1 / F.col("earlier_count"))
    return distance.select(
        "delivery_id",
        "column_name",
        "value_count",
        "earlier_count",
        "distance",
        ((F.col("distance") > 0.1) & (F.col("distance") > chance)).alias("shifted"),
    )
