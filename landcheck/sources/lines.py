"""Delivered lines: the data lines of each file and their CSV fields.

Line 1 of every file is its header and empty lines are skipped everywhere, so a
data line is a ``delivery_lines`` row with ``line_no > 1`` and a non-empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.functions.csv_text import split_fields
from landcheck.session import spread


def data_lines(delivery_lines: DataFrame) -> DataFrame:
    """``(delivery_id, line_no, line)`` for every data line; both filters reach the Parquet scan.

    The narrowed lines are spread over all cores when the scan is too coarse to
    use them (see ``landcheck.session.spread``).
    """
    lines = delivery_lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "delivery_id", "line_no", "line"
    )
    return spread(lines)


def csv_field_split(delivery_lines: DataFrame) -> DataFrame:
    """One row per field of every data line, unquoted, with the line's field count."""
    split = data_lines(delivery_lines).select(
        "delivery_id", "line_no", split_fields(F.col("line")).alias("fields")
    )
    return split.select(
        "delivery_id",
        "line_no",
        F.size("fields").cast("int").alias("n_fields"),
        F.posexplode_outer("fields").alias("pos", "value"),
    ).select(
        "delivery_id",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        "value",
        "n_fields",
    )
