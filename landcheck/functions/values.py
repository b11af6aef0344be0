"""Typed parsing of delivered text: 32-bit integers and dates by contract format.

Integers are an optional sign followed by ASCII digits, within the 32-bit range.
Date formats are made of ``yyyy``, ``dd``, ``d``, ``MM``, ``M`` and literal
non-letter characters.  ``yyyy`` is four digits, ``d`` and ``M`` one or two;
``dd`` and ``MM`` are two digits but also accept one when neither neighbour in
the format is another letter field (``dd-MM-yyyy`` accepts ``4-6-1829`` while
``yyyyMMdd`` needs all eight digits).  A value must match the whole format and
name a real Gregorian date.

Each format is compiled once per contract column into a Java regex with one
capture group per letter field, plus the group numbers of year, month and day.
The per-row check is then a regex match and a calendar test, all built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# The letter fields a date format may use.
DATE_FIELDS = ["yyyy", "dd", "d", "MM", "M"]

# A usable date format: letter fields and non-letter characters only.
DATE_FORMAT_PATTERN = r"^(?:yyyy|dd|d|MM|M|[^\p{L}])+\z"

# A date format whose fields can be told apart without looking at the digits: single letters
# stand alone, and no digit, comma, quote or line break is part of the format.
SEPARATE_FIELDS_PATTERN = r'^(?:(?:yyyy|dd|MM)+(?![dMy])|[dM](?![dMy])|[^\p{L}0-9,"\r\n])+\z'

# Days, and the months that have all of them in every year.
DAYS_AND_MONTHS = [
    ("0?[1-9]|1[0-9]|2[0-8]", "0?[1-9]|1[0-2]"),
    ("29|30", "0?[13-9]|1[0-2]"),
    ("31", "0?[13578]|1[02]"),
]

# Tokens of a date format, longest letter field first.
DATE_TOKEN_PATTERN = r"(yyyy|dd|d|MM|M|[^\p{L}]|\p{L}+)"


def parse_integer(value: Column) -> Column:
    """INT value of ``value`` when it is a valid 32-bit integer, else null."""
    return F.when(F.regexp_like(value, F.lit(INTEGER_PATTERN)), value.try_cast("int"))


def _is_field(token: Column) -> Column:
    return token.isin(DATE_FIELDS)


def date_pattern(fmt: Column) -> Column:
    """Anchored Java regex for a date format, one capture group per letter field."""
    tokens = F.regexp_extract_all(fmt, F.lit(DATE_TOKEN_PATTERN), 1)

    def piece(token: Column, i: Column) -> Column:
        prev_tok = F.get(tokens, i - 1)
        next_tok = F.get(tokens, i + 1)
        squeezed = F.coalesce(_is_field(prev_tok), F.lit(False)) | F.coalesce(
            _is_field(next_tok), F.lit(False)
        )
        return (
            F.when(token == "yyyy", F.lit("([0-9]{4})"))
            .when(token.isin("dd", "MM") & squeezed, F.lit("([0-9]{2})"))
            .when(token.isin("dd", "MM", "d", "M"), F.lit("([0-9]{1,2})"))
            .otherwise(F.concat(F.lit(r"\Q"), token, F.lit(r"\E")))
        )

    body = F.array_join(F.transform(tokens, piece), "")
    return F.concat(F.lit("^"), body, F.lit(r"\z"))


def sure_date_pattern(fmt: Column) -> Column:
    """Java regex that only real dates of a format match, or null for formats where none can tell.

    Not every date matches: 29 February and years before 1000 do not.
    """
    tokens = F.regexp_extract_all(fmt, F.lit(DATE_TOKEN_PATTERN), 1)

    def form(day: str, month: str) -> Column:
        def piece(token: Column) -> Column:
            return (
                F.when(token == "yyyy", F.lit("[1-9][0-9]{3}"))
                .when(token == "dd", F.lit(f"(?:{day.replace('0?', '0')})"))
                .when(token == "MM", F.lit(f"(?:{month.replace('0?', '0')})"))
                .when(token == "d", F.lit(f"(?:{day})"))
                .when(token == "M", F.lit(f"(?:{month})"))
                .otherwise(F.concat(F.lit(r"\Q"), token, F.lit(r"\E")))
            )

        return F.array_join(F.transform(tokens, piece), "")

    forms = F.concat_ws("|", *(form(*pair) for pair in DAYS_AND_MONTHS))
    return F.when(F.regexp_like(fmt, F.lit(SEPARATE_FIELDS_PATTERN)), forms)


def date_groups(fmt: Column) -> Column:
    """STRUCT(year, month, day) of capture-group numbers for a format; 0 when absent."""
    tokens = F.regexp_extract_all(fmt, F.lit(DATE_TOKEN_PATTERN), 1)
    fields = F.filter(tokens, _is_field)

    def first_of(*names: str) -> Column:
        found = [F.array_position(fields, n) for n in names]
        return F.coalesce(*[F.nullif(f, F.lit(0)) for f in found], F.lit(0)).cast("int")

    return F.struct(
        first_of("yyyy").alias("year"),
        first_of("MM", "M").alias("month"),
        first_of("dd", "d").alias("day"),
    )


def date_digits(value: Column, pattern: Column, groups: Column) -> Column:
    """``value`` rewritten as ``y-m-d`` when it matches its compiled format, else null.

    Only ``regexp_extract`` and ``regexp_replace`` see the per-column pattern:
    both keep the last compiled pattern, so a run of lines under one contract
    compiles each format once per task.
    """
    matched = F.call_function("regexp_extract", value, pattern, F.lit(0)) != ""

    def ref(group: Column, default: str) -> Column:
        return F.when(group > 0, F.concat(F.lit("$"), group.cast("string"))).otherwise(F.lit(default))

    template = F.concat_ws(
        "-", ref(groups["year"], "1970"), ref(groups["month"], "1"), ref(groups["day"], "1")
    )
    return F.when(matched, F.call_function("regexp_replace", value, pattern, template))


def parse_date(value: Column, pattern: Column, groups: Column) -> Column:
    """DATE of ``value`` under a compiled format, or null when it does not match or is no real date.

    The matched digits are rewritten to ``y-m-d`` and parsed strictly, which
    rejects month 13, day 0 and 29 February outside leap years.
    """
    return F.try_to_date(date_digits(value, pattern, groups), "y-M-d")
