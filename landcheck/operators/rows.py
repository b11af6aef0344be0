"""Row-level validation: every data line judged against its delivery's contract.

``evaluate_lines`` is the heart of the library.  It attaches each data line to
its delivery's compiled contract and computes, in one projection with no
shuffle and no per-field explode, everything the row checks need:

* ``fields``: the unquoted CSV fields, ``n_fields`` their count;
* ``cells``: per contract column, the raw value (null when empty or absent), its
  typed value and the rule it breaks (``mandatory``, ``integer``, ``date``);
* ``shape``: ``short`` or ``long`` when the field count is wrong;
* ``violations``: every broken rule with column and value (a line with a shape
  fault has only its shape violation);
* ``malformed``: wrong shape, or a bad integer or date (what a CSV reader in
  permissive mode would mark corrupt);
* ``dirty``: malformed, or an empty mandatory value;
* ``key``: the typed primary-key tuple rendered as strings (STRING as delivered,
  INTEGER as plain decimal, DATE as yyyy-MM-dd, null parts null).

Lines whose delivery has no accepted contract keep ``accepted = false`` and null
checks, so counts of lines stay whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landcheck.functions.csv_text import csv_line, split_fields
from landcheck.functions.values import parse_date, parse_integer
from landcheck.operators.contracts import contract_specs
from landcheck.sources.lines import data_lines
from landcheck.sources.tables import IntakeTables

RULES = ["date", "integer", "mandatory", "shape"]


def _parsed_cell(c: Column, i: Column, fields: Column) -> Column:
    raw = F.nullif(F.get(fields, i), F.lit(""))
    return F.struct(
        c["name"].alias("name"),
        c["type"].alias("type"),
        c["mandatory"].alias("mandatory"),
        raw.alias("raw"),
        F.when(c["type"] == "INTEGER", parse_integer(raw)).alias("int_value"),
        F.when(
            (c["type"] == "DATE") & raw.isNotNull(), parse_date(raw, c["pattern"], c["groups"])
        ).alias("date_value"),
    )


def _judged_cell(x: Column, shape_ok: Column) -> Column:
    is_int = x["type"] == "INTEGER"
    is_date = x["type"] == "DATE"
    present = x["raw"].isNotNull()
    rule = F.when(
        shape_ok,
        F.when(x["mandatory"] & ~present, F.lit("mandatory"))
        .when(is_int & present & x["int_value"].isNull(), F.lit("integer"))
        .when(is_date & present & x["date_value"].isNull(), F.lit("date")),
    )
    key_text = (
        F.when(is_int, x["int_value"].cast("string"))
        .when(is_date, F.date_format(x["date_value"], "yyyy-MM-dd"))
        .otherwise(x["raw"])
    )
    return F.struct(
        x["name"].alias("name"),
        x["raw"].alias("raw"),
        F.when(x["type"] == "STRING", x["raw"]).alias("string_value"),
        x["int_value"].alias("int_value"),
        x["date_value"].alias("date_value"),
        rule.alias("rule"),
        key_text.alias("key_text"),
    )


# Deliveries broadcast to the line scan at most: with its hash table, a
# (delivery_id, contract_id) pair takes up to about 100 bytes, so the default
# bound is about 200 MB per executor.  Sessions can change it with
# ``landcheck.broadcastDeliveryRows``.
BROADCAST_DELIVERY_ROWS = 2_000_000


def delivery_contracts(deliveries: DataFrame) -> DataFrame:
    """``(delivery_id, contract_id)``, marked for broadcast when its row count is within the bound.

    The count is exact (Parquet answers it from file footers), so the broadcast
    size is proven before the plan relies on it.  Beyond the bound the lines are
    shuffle-joined on ``delivery_id``, and adaptive execution splits the
    partition of a delivery that holds an outsized share of the lines.
    """
    d = deliveries.select("delivery_id", "contract_id")
    spark = deliveries.sparkSession
    bound = int(spark.conf.get("landcheck.broadcastDeliveryRows", str(BROADCAST_DELIVERY_ROWS)))
    return F.broadcast(d) if d.count() <= bound else d


def attach_contracts(lines: DataFrame, deliveries: DataFrame, specs: DataFrame) -> DataFrame:
    """Lines of known deliveries with their delivery's compiled contract (null when rejected).

    The join to deliveries is on ``delivery_id`` (see ``delivery_contracts`` for
    when it is broadcast).  The compiled contracts come from a table that does
    not grow with the data, and Spark broadcasts them.
    """
    return lines.join(delivery_contracts(deliveries), "delivery_id").join(specs, "contract_id", "left")


def evaluate_lines(lines_with_specs: DataFrame, *carried: str) -> DataFrame:
    """Judge every line; see the module docstring for the columns produced.

    ``carried`` names further columns to pass through unchanged.
    """
    staged = lines_with_specs.select(
        *carried,
        "delivery_id",
        "line_no",
        "line",
        "contract_id",
        "n_columns",
        "cols",
        "key_index",
        split_fields(F.col("line")).alias("fields"),
    )
    accepted = F.col("n_columns").isNotNull()
    n_fields = F.size("fields")
    shape_ok = n_fields == F.col("n_columns")
    # Parsing and judging are two stages: expressions inside a lambda are not
    # shared, so the judging stage reads parsed values instead of re-parsing.
    parsed = staged.select(
        "*", F.transform("cols", lambda c, i: _parsed_cell(c, i, F.col("fields"))).alias("parsed")
    )
    cells = F.transform("parsed", lambda x: _judged_cell(x, shape_ok))
    with_cells = parsed.select(
        *carried,
        "delivery_id",
        "line_no",
        "line",
        "contract_id",
        accepted.alias("accepted"),
        "n_columns",
        "key_index",
        "fields",
        n_fields.cast("int").alias("n_fields"),
        F.when(accepted & (n_fields < F.col("n_columns")), F.lit("short"))
        .when(accepted & (n_fields > F.col("n_columns")), F.lit("long"))
        .alias("shape"),
        cells.alias("cells"),
    )
    field_faults = F.filter(
        F.transform(
            "cells",
            lambda x: F.struct(
                x["rule"].alias("rule"),
                x["name"].alias("column_name"),
                F.when(x["rule"] != "mandatory", x["raw"]).alias("raw_value"),
            ),
        ),
        lambda v: v["rule"].isNotNull(),
    )
    shape_fault = F.array(
        F.struct(
            F.lit("shape").alias("rule"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("raw_value"),
        )
    )
    violations = F.when(F.col("accepted"), F.when(F.col("shape").isNotNull(), shape_fault).otherwise(field_faults))
    type_fault = F.exists("cells", lambda x: F.coalesce(x["rule"].isin("integer", "date"), F.lit(False)))
    any_fault = F.exists("cells", lambda x: x["rule"].isNotNull())
    key = F.transform("key_index", lambda k: F.get(F.col("cells"), k)["key_text"])
    return with_cells.select(
        *carried,
        "delivery_id",
        "line_no",
        "line",
        "contract_id",
        "accepted",
        "n_columns",
        "n_fields",
        "fields",
        "shape",
        "cells",
        violations.alias("violations"),
        F.when(F.col("accepted"), F.col("shape").isNotNull() | type_fault).alias("malformed"),
        F.when(F.col("accepted"), F.col("shape").isNotNull() | any_fault).alias("dirty"),
        F.when(F.col("accepted"), key).alias("key"),
    )


def accepted_lines(t: IntakeTables) -> DataFrame:
    """Judged lines of deliveries under an accepted contract."""
    lines = data_lines(t.delivery_lines)
    joined = attach_contracts(lines, t.deliveries, contract_specs(t.contracts))
    return evaluate_lines(joined.where(F.col("n_columns").isNotNull()))


def checked_lines(t: IntakeTables, accepted_only: bool = False) -> DataFrame:
    """The flags, shape and key of every line as ``evaluate_lines`` gives them, and ``text``, its values as CSV.

    Most lines match their contract's ``clean`` pattern.  They break no rule and are
    their own CSV text, so only their key is parsed.  The others are judged cell by cell.
    """
    joined = attach_contracts(data_lines(t.delivery_lines), t.deliveries, contract_specs(t.contracts))
    if accepted_only:
        joined = joined.where(F.col("n_columns").isNotNull())
    # regexp_extract keeps the last compiled pattern; a data line is never empty.
    matches = F.call_function("regexp_extract", F.col("line"), F.col("clean"), F.lit(0)) != ""
    clean = F.col("is_clean")
    seen = joined.withColumn("is_clean", F.coalesce(matches, F.lit(False))).withColumn(
        "clean_fields", F.when(clean, F.split("line", ",", -1))
    )

    def key_part(k: Column) -> Column:
        return _judged_cell(_parsed_cell(F.get("cols", k), k, F.col("clean_fields")), F.lit(True))["key_text"]

    rest = seen.select(
        "delivery_id",
        "line_no",
        "contract_id",
        "n_columns",
        "key_index",
        "is_clean",
        F.when(clean, F.col("line")).alias("clean_line"),
        F.when(clean, F.transform("key_index", key_part)).alias("clean_key"),
        F.when(~clean, F.col("line")).alias("line"),
        F.when(~clean, F.col("cols")).alias("cols"),
    )
    judged = evaluate_lines(rest, "is_clean", "clean_line", "clean_key")
    return judged.select(
        "delivery_id",
        "line_no",
        "contract_id",
        "accepted",
        F.when(~clean, F.col("shape")).alias("shape"),
        F.when(clean, F.lit(False)).otherwise(F.col("malformed")).alias("malformed"),
        F.when(clean, F.lit(False)).otherwise(F.col("dirty")).alias("dirty"),
        F.when(clean, F.col("clean_key")).otherwise(F.col("key")).alias("key"),
        F.when(clean, F.col("clean_line")).otherwise(csv_line(F.transform("cells", lambda x: x["raw"]))).alias("text"),
    )


def _violation_rows(judged: DataFrame) -> DataFrame:
    return judged.select(
        "delivery_id", "line_no", F.inline(F.coalesce("violations", F.array()))
    )


def row_violations(t: IntakeTables) -> DataFrame:
    """Every rule broken by every data line: shape, mandatory, integer and date."""
    return _violation_rows(accepted_lines(t)).select(
        "delivery_id", "line_no", "rule", "column_name", "raw_value"
    )


def _rule_rows(t: IntakeTables, rule: str, with_value: bool) -> DataFrame:
    judged = accepted_lines(t)
    picked = judged.select(
        "delivery_id",
        "line_no",
        F.inline(F.filter("violations", lambda v: v["rule"] == rule)),
    )
    cols = ["delivery_id", "line_no", "column_name"] + (["raw_value"] if with_value else [])
    return picked.select(*cols)


def mandatory_check(t: IntakeTables) -> DataFrame:
    """Empty values in mandatory columns of correctly shaped lines."""
    return _rule_rows(t, "mandatory", with_value=False)


def integer_check(t: IntakeTables) -> DataFrame:
    """Non-empty INTEGER values that are not valid 32-bit integers, in correctly shaped lines."""
    return _rule_rows(t, "integer", with_value=True)


def date_format_check(t: IntakeTables) -> DataFrame:
    """Non-empty DATE values that do not match their column's format or name no real date."""
    return _rule_rows(t, "date", with_value=True)


def dirty_flag(t: IntakeTables) -> DataFrame:
    """1 for malformed lines (shape, integer or date fault), else 0; empty mandatory values give 0."""
    return accepted_lines(t).select(
        "delivery_id", "line_no", F.col("malformed").cast("int").alias("dirty_flag")
    )


def flagged_rows(judged: DataFrame, *carried: str) -> DataFrame:
    """Contract values exactly as delivered plus ``dirty_flag`` for any broken rule, after ``carried`` columns."""
    return judged.select(
        *carried,
        "delivery_id",
        "line_no",
        F.transform("cells", lambda x: x["raw"]).alias("values"),
        F.col("dirty").cast("int").alias("dirty_flag"),
    )


def contract_flag(t: IntakeTables) -> DataFrame:
    """One row per data line under an accepted contract with its values and dirty flag."""
    return flagged_rows(accepted_lines(t))


def csv_corrupt_records(t: IntakeTables) -> DataFrame:
    """The original text of every malformed data line."""
    judged = accepted_lines(t)
    return judged.select(
        "delivery_id",
        "line_no",
        F.inline(
            F.when(
                F.col("malformed"),
                F.array(F.struct(F.col("line").alias("corrupt_record"))),
            ).otherwise(F.array().cast("array<struct<corrupt_record:string>>"))
        ),
    )


def csv_typed_scan(t: IntakeTables) -> DataFrame:
    """One row per data line and contract column with raw and typed values."""
    judged = accepted_lines(t)
    return judged.select(
        "delivery_id", "line_no", F.posexplode_outer("cells").alias("pos", "c")
    ).select(
        "delivery_id",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.name").alias("column_name"),
        F.col("c.raw").alias("raw_value"),
        F.col("c.string_value").alias("string_value"),
        F.col("c.int_value").alias("int_value"),
        F.col("c.date_value").alias("date_value"),
    )


def quarantine_rows(judged: DataFrame) -> DataFrame:
    """Each line's target (``clean`` or ``quarantine``), sorted distinct rule names and text."""
    reasons = F.array_sort(F.array_distinct(F.transform("violations", lambda v: v["rule"])))
    return judged.select(
        "delivery_id",
        "line_no",
        F.when(F.col("dirty"), F.lit("quarantine")).otherwise(F.lit("clean")).alias("target"),
        reasons.alias("reasons"),
        "line",
    )


def row_preview(t: IntakeTables, n: int = 20) -> DataFrame:
    """The first ``n`` data lines of each delivery in file order, with their dirty flag.

    Lines are ranked before they are judged, so only the shown ones are judged.
    The rank filter lets Spark keep only the top ``n`` per delivery in each task
    before the shuffle, so a very large delivery sends at most ``n`` rows per task.
    """
    w = Window.partitionBy("delivery_id").orderBy("line_no")
    first = data_lines(t.delivery_lines).select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= n)
    joined = attach_contracts(first, t.deliveries, contract_specs(t.contracts))
    judged = evaluate_lines(joined.where(F.col("n_columns").isNotNull()), "rank")
    return judged.select("delivery_id", "rank", "line_no", "line", F.col("dirty").cast("int").alias("dirty_flag"))
