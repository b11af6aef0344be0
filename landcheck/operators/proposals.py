"""Contract columns proposed from the contents of delivered files, for feeds whose contract is missing or broken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landcheck.functions.csv_text import split_fields
from landcheck.functions.values import date_groups, date_pattern, parse_date, parse_integer
from landcheck.operators.contracts import contract_columns
from landcheck.sources.lines import data_lines


def proposed_columns(delivery_lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per field of each file's header: name, type, fitting date formats, mandatory flag, possible key.

    Only data lines with as many fields as the header count; a file without a
    header or without such a line gets no row.  The date formats tried are those
    of accepted contracts, a list bounded by the contracts table.  Values are
    first counted per file and field, which spreads a large file over all tasks,
    so each distinct value is parsed once and no line is joined to its header.
    """
    formats = (
        contract_columns(contracts).where("date_format IS NOT NULL").select("date_format").distinct()
        .select("date_format", date_pattern(F.col("date_format")).alias("pattern"), date_groups(F.col("date_format")).alias("groups"))
        .collect()
    )
    formats.sort(key=lambda f: f["date_format"])

    split = data_lines(delivery_lines).select("delivery_id", split_fields(F.col("line")).alias("fields"))
    cells = split.select("delivery_id", F.size("fields").alias("n"), F.posexplode_outer("fields").alias("pos", "value"))
    value = F.col("value")
    empty = value == ""

    def fits(number: int) -> F.Column:
        groups = F.struct(*(F.lit(g).alias(name) for name, g in formats[number]["groups"].asDict().items()))
        return empty | parse_date(value, F.lit(formats[number]["pattern"]), groups).isNotNull()

    fields = (
        cells.groupBy("delivery_id", "n", "pos", "value").agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("delivery_id", "n", "pos").agg(
            F.bool_and(~empty).alias("mandatory"),
            F.bool_or(~empty).alias("filled"),
            (F.max("copies") == 1).alias("distinct"),
            F.bool_and(empty | parse_integer(value).isNotNull()).alias("integers"),
            *(F.bool_and(fits(i)).alias(f"format_{i}") for i in range(len(formats))),
        )
    )
    header = delivery_lines.where((F.col("line_no") == 1) & (F.col("line") != ""))
    header = header.select("delivery_id", split_fields(F.col("line")).alias("names")).select(
        "delivery_id", F.size("names").alias("n"), F.posexplode_outer("names").alias("pos", "column_name")
    )
    fitting = [F.when(F.col("filled") & F.col(f"format_{i}"), F.lit(f["date_format"])) for i, f in enumerate(formats)]
    found = F.array_compact(F.array(*fitting)) if formats else F.array().cast("array<string>")
    return header.join(fields.withColumn("date_formats", found), ["delivery_id", "n", "pos"]).select(
        "delivery_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        F.when(F.size("date_formats") > 0, F.lit("DATE"))
        .when(F.col("filled") & F.col("integers"), F.lit("INTEGER"))
        .otherwise(F.lit("STRING"))
        .alias("column_type"),
        "date_formats",
        "mandatory",
        (F.col("mandatory") & F.col("distinct")).alias("key_candidate"),
    )
