"""Repairs of torn rows against a trial of all ways to join fields (all rows are made up)."""

import random
from itertools import combinations

import pytest

from landcheck.operators.repairs import repair_proposals
from landcheck.sources.tables import read_tables
from tests.helpers import contract_body, write_folder

COLUMNS = [
    {"name": "Id", "type": "INTEGER", "mandatory": True},
    {"name": "Name", "type": "STRING", "mandatory": True},
    {"name": "Note", "type": "STRING"},
    {"name": "Day", "type": "DATE", "format": "d, M-yyyy"},
    {"name": "Qty", "type": "INTEGER"},
]


def _keeps_rules(column, value):
    if value == "":
        return not column.get("mandatory")
    if column["type"] == "INTEGER":
        return value.isdigit()
    return column["type"] == "STRING" or value in ("1, 4-2026", "3, 4-2026")


def _best(line):
    fields, ways = line.split(","), []
    for cuts in combinations(range(1, len(fields)), len(COLUMNS) - 1):
        values = [",".join(fields[a:b]) for a, b in zip((0, *cuts), (*cuts, len(fields)))]
        if all(map(_keeps_rules, COLUMNS, values)):
            ways.append((sum(v.startswith(" ") for v in values), values))
    best = [values for spaces, values in ways if spaces == min(ways)[0]]
    return ("repaired", [v or None for v in best[0]]) if len(best) == 1 else ("ambiguous" if best else "none", None)


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    chance = random.Random(9)
    lines = ["h", "1,Smith, John,x,3, 4-2026,5", "1,a,b,c,3, 4-2026,5", "1,a,3, 4-2026,5", "x,a,b,c,d,e,f,g", "", "1,a" + ", b" * 3000 + ",,3, 4-2026,"]
    lines += [",".join(chance.choices(["1", "", "a", " b", "3", " 4-2026"], k=chance.randrange(3, 12))) for _ in range(400)]
    lines += ["7," + ",".join(chance.choices(["n", " n", "", "n"], k=chance.randrange(2, 7))) + ",3, 4-2026," + chance.choice(["", "8"]) for _ in range(200)]
    folder = str(tmp_path_factory.mktemp("intake"))
    write_folder(spark, folder, [(1, contract_body(COLUMNS, ["Id"]))], [{"id": 1, "data": "/in/x.csv"}], {1: lines}, [("x", "x", 0)])
    rows = repair_proposals(read_tables(spark, folder)).collect()
    return lines, {r["line_no"]: (r["outcome"], r["values"]) for r in rows}


def test_repairs(repaired):
    lines, found = repaired
    want = {n: _best(line) for n, line in enumerate(lines, 1) if n > 1 and 5 < line.count(",") + 1 < 100}
    assert {n: x for n, x in found.items() if n != 7} == want
    assert found[2] == ("repaired", ["1", "Smith, John", "x", "3, 4-2026", "5"])
    assert found[3] == ("ambiguous", None) and found[5] == ("none", None) and 4 not in found
    assert {x for x, _ in found.values()} == {"repaired", "ambiguous", "none"}


def test_very_many_fields(repaired):
    lines, found = repaired
    outcome, values = found[7]
    assert outcome == "repaired" and ",".join(v or "" for v in values) == lines[6]
