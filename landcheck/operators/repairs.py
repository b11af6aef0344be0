"""Intended values of rows that unquoted commas tore into too many fields.

A repair joins neighbouring fields again until there is one value for each column and
none breaks a rule.  The row rules run in Spark and say which fields can stand for
which column.  Only rows with too many fields reach the alignment in Python, whose
work for a row grows with its columns times its surplus fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landcheck.functions.csv_text import split_fields
from landcheck.functions.values import parse_date, parse_integer
from landcheck.operators.contracts import contract_specs
from landcheck.operators.rows import attach_contracts
from landcheck.sources.lines import data_lines
from landcheck.sources.tables import IntakeTables

REPAIRS = "delivery_id BIGINT, line_no INT, outcome STRING, values ARRAY<STRING>"


def _better(a: tuple | None, b: tuple | None) -> tuple | None:
    """The state with fewer spaces; of two with equally many, one that says there are several repairs."""
    if a is None or b is None or a[0] != b[0]:
        return min((x for x in (a, b) if x), key=lambda x: x[0], default=None)
    return a[0], 2, a[2]


def align(fields: list[str], optional: list[bool], commas: list[int | None], fits: list[list[bool] | None]) -> tuple[str, list | None]:
    """The best repair of one row, as an outcome and its values.

    ``optional`` says which columns may be empty.  ``commas[column]`` is the number of
    commas in each of its other values, or None for text, which may hold any.  For such
    a number, ``fits[column][surplus]`` says whether the value that starts ``surplus``
    fields after the column's own place keeps the column's rule.  The best repair has
    the fewest values that begin with a space.
    """
    # By the number of surplus fields used up so far: fewest spaces, how many repairs have them (2 for more), value starts.
    reached: list = [(0, 1, None)] + [None] * (len(fields) - len(optional))
    for column, most in enumerate(commas):
        following, joined = [None] * len(reached), None
        for used, state in enumerate(reached):
            field = fields[column + used]
            step = state and (state[0] + field.startswith(" "), state[1], (column + used, state[2]))
            if most is None:
                # Text either takes this field alone or began at an earlier one.
                following[used] = _better(joined, step if field or optional[column] else None)
                joined = _better(joined, step)
            elif field == "" and optional[column]:
                following[used] = _better(following[used], step)
            elif fits[column][used]:
                following[used + most] = _better(following[used + most], step)
        reached = following
    if reached[-1] is None:
        return "none", None
    if reached[-1][1] > 1:
        return "ambiguous", None
    starts, chain = [len(fields)], reached[-1][2]
    while chain:
        starts.append(chain[0])
        chain = chain[1]
    starts.reverse()
    return "repaired", [",".join(fields[a:b]) or None for a, b in zip(starts, starts[1:])]


def _commas(column: Column) -> Column:
    """Commas in each value of a column: none in a number, those of its format in a date, null for text."""
    return F.when(column["type"] == "INTEGER", 0).when(column["type"] == "DATE", F.regexp_count(column["pattern"], F.lit(r"\\Q,\\E")))


def repair_proposals(t: IntakeTables) -> DataFrame:
    """One row for each data line with more fields than its contract has columns.

    ``outcome`` is ``repaired`` if one repair alone is best, ``ambiguous`` if several are,
    and ``none`` if there is none.  ``values`` holds the repaired row, with null for empty
    values; joined by commas they give the line's fields again.
    """
    specs = contract_specs(t.contracts).select("contract_id", "n_columns", "cols")
    lines = attach_contracts(data_lines(t.delivery_lines), t.deliveries, specs).where("n_columns IS NOT NULL")
    torn = lines.withColumn("fields", split_fields(F.col("line"))).where(F.size("fields") > F.col("n_columns"))
    surplus = F.size("fields") - F.col("n_columns")
    used = F.sequence(F.lit(0), surplus)

    def fitting(c: Column, i: Column) -> Column:
        def number(k: Column) -> Column:
            return parse_integer(F.get("fields", i + k)).isNotNull()

        def date(k: Column) -> Column:
            value = F.array_join(F.slice("fields", i + k + 1, _commas(c) + 1), ",")
            return (k + _commas(c) <= surplus) & parse_date(value, c["pattern"], c["groups"]).isNotNull()

        return F.when(c["type"] == "INTEGER", F.transform(used, number)).when(c["type"] == "DATE", F.transform(used, date))

    asked = torn.select(
        "delivery_id",
        "line_no",
        "fields",
        F.transform("cols", lambda c: ~c["mandatory"]).alias("optional"),
        F.transform("cols", _commas).alias("commas"),
        F.transform("cols", fitting).alias("fits"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [align(*row.values()) for row in batch.drop_columns(["delivery_id", "line_no"]).to_pylist()]
            outcomes = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("delivery_id"), batch.column("line_no"), *outcomes], ["delivery_id", "line_no", "outcome", "values"])

    return asked.mapInArrow(run, REPAIRS)
