"""JSON contracts: validation, column lists and the compiled form used on rows.

A contract body is ``{"columns": [{"name", "type", "format", "mandatory"}, ...],
"primary_keys": [names]}``.  Bodies may start with a byte-order mark and carry
outer white space.  The checks, in the order that names a contract's error:

* ``json``: not an object with a ``columns`` array of objects and a
  ``primary_keys`` array of strings;
* ``conflict``: two entries share a name but differ in type, format or mandatory;
* ``type``: a type other than STRING, INTEGER or DATE (case-sensitive);
* ``format``: a DATE entry whose format is missing or uses other letters;
* ``key``: no primary key, or a key that names no column.

Entries identical in all four attributes count once; a missing ``mandatory``
means false.  The contracts table is small and does not grow with the data, so
everything here is one projection over it with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landcheck.functions.values import DATE_FORMAT_PATTERN, date_groups, date_pattern, sure_date_pattern

ENTRY_SCHEMA = "STRUCT<name: STRING, type: STRING, format: STRING, mandatory: BOOLEAN>"
TYPES = ["STRING", "INTEGER", "DATE"]

# Compact JSON text of an array holding only strings.
STRING_ARRAY_PATTERN = r'^\[(?:"(?:[^"\\]|\\.)*+"(?:,"(?:[^"\\]|\\.)*+")*+)?\]\z'


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _clean_body(body: Column) -> Column:
    """The body's JSON text, or null when the whole text is not exactly one JSON value.

    Spark's JSON functions stop at the end of the first value and accept single
    quotes.  So the text is parsed strictly as the first of two array elements.
    The second is the text's own hash, which the text cannot hold: it comes out
    second only when nothing follows the first value.
    """
    text = F.regexp_replace(F.regexp_replace(body, r"^\x{FEFF}", ""), r"^\s+|\s+$", "")
    mark = F.md5(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "ARRAY<STRING>", STRICT_JSON)
    return F.when((F.size(pair) == 2) & (F.get(pair, 1) == mark), F.get(pair, 0))


def parse_contracts(contracts: DataFrame) -> DataFrame:
    """Contracts with their parsed entries, keys and first error (null when valid)."""
    body = _clean_body(F.col("body"))
    cols_text = F.get_json_object(body, "$.columns")
    keys_text = F.get_json_object(body, "$.primary_keys")
    elems = F.from_json(cols_text, "ARRAY<STRING>")
    entries = F.transform(elems, lambda e: F.from_json(e, ENTRY_SCHEMA))

    parsed = contracts.select(
        "contract_id",
        "feed_id",
        "version",
        F.json_object_keys(body).isNotNull().alias("_is_object"),
        F.json_array_length(cols_text).isNotNull().alias("_cols_array"),
        F.coalesce(
            F.forall(elems, lambda e: F.json_object_keys(e).isNotNull()), F.lit(False)
        ).alias("_cols_objects"),
        F.coalesce(F.regexp_like(keys_text, F.lit(STRING_ARRAY_PATTERN)), F.lit(False)).alias(
            "_keys_strings"
        ),
        F.transform(
            entries,
            lambda e: F.struct(
                e["name"].alias("name"),
                e["type"].alias("type"),
                e["format"].alias("format"),
                F.coalesce(e["mandatory"], F.lit(False)).alias("mandatory"),
            ),
        ).alias("entries"),
        F.from_json(keys_text, "ARRAY<STRING>").alias("primary_keys"),
    )

    distinct_entries = F.array_distinct("entries")
    names = F.transform(distinct_entries, lambda e: e["name"])
    json_ok = F.col("_is_object") & F.col("_cols_array") & F.col("_cols_objects") & F.col(
        "_keys_strings"
    )
    conflict = F.size(distinct_entries) > F.size(F.array_distinct(names))
    bad_type = F.exists(
        "entries", lambda e: ~F.coalesce(e["type"].isin(TYPES), F.lit(False))
    )
    bad_format = F.exists(
        "entries",
        lambda e: (e["type"] == "DATE")
        & ~F.coalesce(F.regexp_like(e["format"], F.lit(DATE_FORMAT_PATTERN)), F.lit(False)),
    )
    bad_key = (F.size("primary_keys") == 0) | F.exists(
        "primary_keys", lambda k: ~F.coalesce(F.array_contains(names, k), F.lit(False))
    )
    error = (
        F.when(~json_ok, F.lit("json"))
        .when(conflict, F.lit("conflict"))
        .when(bad_type, F.lit("type"))
        .when(bad_format, F.lit("format"))
        .when(bad_key, F.lit("key"))
    )
    return parsed.select(
        "contract_id",
        "feed_id",
        "version",
        error.alias("error"),
        F.when(json_ok, distinct_entries).alias("columns"),
        F.when(json_ok, F.col("primary_keys")).alias("primary_keys"),
    )


def contract_check(contracts: DataFrame) -> DataFrame:
    """One row per contract: whether it is valid, its first error and its column count."""
    p = parse_contracts(contracts)
    valid = F.col("error").isNull()
    return p.select(
        "contract_id",
        "feed_id",
        "version",
        valid.alias("valid"),
        "error",
        F.when(valid, F.size("columns")).cast("int").alias("n_columns"),
    )


def contract_columns(contracts: DataFrame) -> DataFrame:
    """One row per column of each valid contract, in order, with its key position."""
    p = parse_contracts(contracts).where(F.col("error").isNull())
    cols = p.select(
        "contract_id", "primary_keys", F.posexplode("columns").alias("pos", "c")
    )
    key_position = F.array_position("primary_keys", F.col("c.name"))
    return cols.select(
        "contract_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.name").alias("column_name"),
        F.col("c.type").alias("column_type"),
        F.when(F.col("c.type") == "DATE", F.col("c.format")).alias("date_format"),
        F.col("c.mandatory").alias("mandatory"),
        F.when(key_position > 0, key_position).cast("int").alias("key_position"),
    )


def _clean_pattern(columns: Column) -> Column:
    """Java regex of lines without quotes that surely break no rule, or null when a date format allows none."""

    def value(c: Column) -> Column:
        found = (
            F.when(c["type"] == "INTEGER", F.lit("[+-]?1?[0-9]{1,9}"))
            .when(c["type"] == "DATE", sure_date_pattern(c["format"]))
            .otherwise(F.lit(r'[^,"\r\n]++'))
        )
        return F.concat(F.lit("(?:"), found, F.when(c["mandatory"], F.lit(")")).otherwise(F.lit(")?")))

    values = F.transform(columns, value)
    pattern = F.concat(F.lit("^"), F.array_join(values, ","), F.lit(r"\z"))
    return F.when(F.forall(values, lambda v: v.isNotNull()), pattern)


def contract_specs(contracts: DataFrame, any_key: bool = False) -> DataFrame:
    """The compiled form of each valid contract, one row per contract.

    With ``any_key``, contracts whose only fault is their primary key count as valid.

    ``cols`` holds, per column in position order, its name, type, mandatory flag
    and, for DATE columns, the compiled regex and capture-group numbers.
    ``key_index`` lists the 0-based positions of the key columns in key order.
    Lines that match the regex ``clean`` break no rule; others may or may not.
    """
    p = parse_contracts(contracts)
    p = p.where(F.col("error").isNull() | (F.lit(any_key) & (F.col("error") == "key")))
    names = F.transform("columns", lambda c: c["name"])
    compiled = F.transform(
        "columns",
        lambda c: F.struct(
            c["name"].alias("name"),
            c["type"].alias("type"),
            c["mandatory"].alias("mandatory"),
            F.when(c["type"] == "DATE", date_pattern(c["format"])).alias("pattern"),
            F.when(c["type"] == "DATE", date_groups(c["format"])).alias("groups"),
        ),
    )
    return p.select(
        "contract_id",
        F.size("columns").cast("int").alias("n_columns"),
        compiled.alias("cols"),
        F.transform("primary_keys", lambda k: (F.array_position(names, k) - 1).cast("int")).alias(
            "key_index"
        ),
        _clean_pattern(F.col("columns")).alias("clean"),
    )
