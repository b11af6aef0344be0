"""Splitting and writing CSV lines with built-in Spark expressions.

A data line splits at every comma outside a quoted span.  Double quotes pair up
left to right and each pair encloses a span; an unpaired quote runs to the end of
the line.  A field of at least two characters that starts and ends with a quote
loses both, and each doubled quote inside it becomes one.  Everything else,
white space and control characters included, is kept as delivered.

Some senders write a quote inside a span as ``\\"`` instead of doubling it.  With a
backslash as ``escape``, a backslash inside a span shields the next character, and
fields that lose their quotes turn ``\\"`` into ``"`` and ``\\\\`` into ``\\``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a leading comma: runs of plain characters, quoted spans, or an
# unpaired quote that swallows the rest of the line.  Possessive quantifiers keep
# the Java regex engine from backtracking or recursing on long values.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'
BACKSLASH_FIELD_PATTERN = r',((?:[^,"]++|"(?:[^"\\]++|\\[\s\S]?+)*+"?+)*+)'

# A text whose last quoted span is still open at its end.
OPEN_PATTERN = r'\A(?:[^"]++|"[^"]*+")*+"'
BACKSLASH_OPEN_PATTERN = r'\A(?:[^"]++|"(?:[^"\\]++|\\[\s\S])*+")*+"'

# Characters that force a written value into quotes.
NEEDS_QUOTES_PATTERN = r'[,"\r\n]'


def raw_fields(line: Column, escape: str = '"') -> Column:
    """Fields of ``line`` with their quotes still on, as ARRAY<STRING>."""
    pattern = FIELD_PATTERN if escape == '"' else BACKSLASH_FIELD_PATTERN
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(pattern), 1)


def opens_span(text: Column, escape: str = '"') -> Column:
    """Whether ``text``, which starts outside quoted spans, ends inside one."""
    return F.regexp_like(text, F.lit(OPEN_PATTERN if escape == '"' else BACKSLASH_OPEN_PATTERN))


def unquote(field: Column, escape: str = '"') -> Column:
    """Strip one pair of enclosing quotes and undo the escapes between them."""
    n = F.length(field)
    enclosed = (n >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substr(field, F.lit(2), n - 2)
    plain = F.replace(inner, F.lit('""'), F.lit('"')) if escape == '"' else F.regexp_replace(inner, r'\\(["\\])', "$1")
    return F.when(enclosed, plain).otherwise(field)


def split_fields(line: Column, escape: str = '"') -> Column:
    """The unquoted fields of a CSV line, as ARRAY<STRING>; empty fields are ''."""
    return F.transform(raw_fields(line, escape), lambda field: unquote(field, escape))


def csv_value(value: Column) -> Column:
    """Render one value for a CSV file: null as an empty field, quotes only when needed."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(
        F.regexp_like(value, F.lit(NEEDS_QUOTES_PATTERN)), quoted
    ).otherwise(value)


def csv_line(values: Column) -> Column:
    """Join an ARRAY<STRING> of values into one CSV line."""
    return F.array_join(F.transform(values, csv_value), ",")
