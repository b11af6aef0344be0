"""Tag files ("manifests"): declared file name and record count per tag path.

A tag file's first line reads ``<file name>|<record count>``.  A tag file may be
captured twice (identical rows) or written again later with another body; the
latest capture counts.  The first line ends at the first LF, with one trailing CR
removed.  Without a pipe, name and count are null.  The count is the text between
the first and second pipe (or the line end) when it is an optional sign and ASCII
digits within BIGINT range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def declaration(body: Column) -> Column:
    """STRUCT(name, count) that the text of a tag file declares."""
    first_line = F.regexp_replace(F.substring_index(body, "\n", 1), r"\r\z", "")
    has_pipe = F.instr(first_line, "|") > 0
    parts = F.split(first_line, r"\|", 3)
    count_text = F.get(parts, 1)
    count = F.when(F.regexp_like(count_text, F.lit(COUNT_PATTERN)), count_text.try_cast("long"))
    return F.struct(F.when(has_pipe, F.get(parts, 0)).alias("name"), F.when(has_pipe, count).alias("count"))


def manifest_scan(manifests: DataFrame) -> DataFrame:
    """One row per distinct tag path: declared name and count of its latest capture."""
    latest = manifests.groupBy("tag_path").agg(
        F.max_by("body", "modified_at").alias("body"),
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("captures"),
    )
    declared = declaration(F.col("body"))
    return latest.select(
        "tag_path",
        declared["name"].alias("declared_name"),
        declared["count"].alias("declared_count"),
        "modified_at",
        "captures",
    )
