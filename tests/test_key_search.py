"""Proposed keys against a trial of all column sets (all rows are made up)."""

import random
from itertools import combinations

from landcheck.operators.key_search import PACKED, _packed_values, proposed_keys
from landcheck.sources.tables import read_tables
from tests.helpers import contract_body, write_folder


def _columns(names, **types):
    return [{"name": n, "type": types.get(n, "STRING"), "format": "d-M-yyyy"} for n in names]


def test_smallest_keys_are_those_that_trying_all_sets_finds(spark, tmp_path):
    chance = random.Random(5)
    files = {
        # Only b, c and d together are a key, apart from e, whose values repeat in one file of a hundred lines.
        1: ["h", *(f"{'xy'[k % 2]},{k % 5},{k // 5 % 5},{k // 25},{k}" for k in range(100))],
        2: ["h", *(f"x,{k % 5},{k // 5 % 5},{k // 25},{k // 2 * 2 if k < 3 else k}" for k in range(100))],
        # Dates and numbers are compared as values.
        3: ["h", "1-2-2026,1", "01-02-2026,+1", "", "2-2-2026,2"],
        4: ["h", *(",".join(chance.choices("abcdef", k=6)) for _ in range(60))],
        5: ["h"],
        6: ["h", "a,b"] * 3,
    }
    contracts = {
        1: contract_body(_columns("abcde"), ["d", "b", "c", "b"]),
        2: contract_body(_columns(["day", "n"], day="DATE", n="INTEGER"), ["day"]),
        3: contract_body(_columns("abcdef"), ["no such column"]),
        4: contract_body(_columns("ab"), ["a"]),
        5: contract_body(_columns("ab", a="NUMBER"), ["a"]),
    }
    owners = {1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5}
    deliveries = [{"id": d, "contract": c, "data": "/in/x.csv"} for d, c in owners.items()]
    folder = str(tmp_path / "in")
    write_folder(spark, folder, list(contracts.items()), deliveries, files, [("x", "x", 0)])
    found = {(r["contract_id"], tuple(r["key_columns"])): (r["repeats"], r["declared"]) for r in proposed_keys(read_tables(spark, folder)).collect()}

    typed = {"1-2-2026": "d1", "01-02-2026": "d1", "+1": "1"}
    want = {}
    for contract, names, declared in ((1, "abcde", set("bcd")), (2, ["day", "n"], {"day"}), (3, "abcdef", None)):
        rows = [(d, *(typed.get(x, x) for x in line.split(","))) for d, c in owners.items() if c == contract for line in files[d][1:] if line]
        for size in range(1, len(names) + 1):
            for own in combinations(range(len(names)), size):
                repeats = len(rows) - len({(r[0], *(r[i + 1] for i in own)) for r in rows})
                columns = tuple(names[i] for i in own)
                if repeats * 100 <= len(rows) and not any(c == contract and set(k) <= set(columns) for c, k in want):
                    want[contract, columns] = (repeats, set(columns) == declared)
    assert found == want
    assert found[1, ("b", "c", "d")] == (0, True) and found[1, ("e",)] == (1, False)
    assert {len(k) for c, k in found if c == 3} == {4}
    assert not any(c == 2 for c, _ in found)


def test_files_too_large_to_pack_are_counted_alike(spark, tmp_path):
    files = {1: ["h", *(f"{k % 9},{k // 9},{k % 2}" for k in range(80))], 2: ["h", "1,1,1", "1,2,1"], 3: ["h", *(f"{k % 7},{k // 7}" for k in range(40))]}
    contracts = [(1, contract_body(_columns("abc"), ["a", "b"])), (2, contract_body(_columns("ab"), ["a"]))]
    deliveries = [{"id": d, "contract": c, "data": "/in/x.csv"} for d, c in {1: 1, 2: 1, 3: 2}.items()]
    folder = str(tmp_path / "in")
    write_folder(spark, folder, contracts, deliveries, files, [("x", "x", 0)])
    t = read_tables(spark, folder)
    found = [sorted(map(tuple, proposed_keys(t, packed_bytes=limit).collect())) for limit in (0, 200, 1 << 20)]
    assert found[0] == [(1, ["a", "b"], 0, True), (2, ["a", "b"], 0, False)]
    assert found[0] == found[1] == found[2]


def test_column_sets_of_packed_files_are_counted_without_a_shuffle(spark):
    codes = [bytes([0, 0, 1, 1]), bytes([0, 1, 0, 0])]
    counts = _packed_values(spark.createDataFrame([(1, 5, 4, codes), (2, 6, 4, codes)], PACKED), {1: [(0,), (0, 1)]})
    assert sorted(map(tuple, counts.collect())) == [(1, [0], 5, 2), (1, [0, 1], 5, 3)]
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
