"""The original program's verdict against Spark's own CSV reader on the same lines (all of them made up)."""

import pytest

from landcheck.operators.parity import DATE_POLICY, legacy_verdict
from landcheck.sources.tables import read_tables
from tests.helpers import contract_body, write_folder

SCHEMA = "a STRING, b STRING, c INT, d INT, e INT, f DATE, _corrupt_record STRING"
LINES = [
    "k1,x,1,2,3,01-02-2026",
    "k1,x,1,2,3,1-2-2026",
    "k2,x,1,2,3, 01-02-2026",
    "k3,x,1,2,3,+1-02-2026",
    "k4,x,1,2,3,2026",
    "k5,x,1,2,3,2026-02-01",
    "k6,x,1,2,3,31-14-2026",
    "k7,x,1,2,3,01-02-2026 later",
    "k8,x,1,2,3,01/02/2026",
    'k9,"x "",y"",",1,2,3,01-02-2026',
    'k10,"x\\",1,2,3,01-02-2026',
    '"k11\\",x",x,1,2,3,01-02-2026',
    "k12,x,+1,007, 3,01-02-2026",
    "k13,x,1.0,2,3,01-02-2026",
    "k14,x,2147483648,2,3,01-02-2026",
    "k15,x,1,2,3",
    "k16,x,1,2,3,01-02-2026,more",
    "k17,x,,,,",
    ",x,1,2,3,01-02-2026",
    '"",x,1,2,3,01-02-2026',
    '"",x,1,2,3,01-02-2026',
    ",,,,,",
    "   ",
    "\x01",
    "",
    '"open,x,1,2,3,01-02-2026',
    " k1,x,1,2,3,01-02-2026",
]


@pytest.fixture
def old_dates(spark):
    policy = spark.conf.get(DATE_POLICY)
    yield lambda on: spark.conf.set(DATE_POLICY, "LEGACY" if on else policy)
    spark.conf.set(DATE_POLICY, policy)


def test_metrics_equal_those_of_the_csv_reader(spark, tmp_path, old_dates):
    """One file for each line, and some of many lines, with blank lines before the header."""
    files = {n: ["h", text] for n, text in enumerate(LINES)}
    files |= {100: ["h", *LINES], 101: ["", "  ", "k1,x,1,2,3,4", *LINES], 102: ["h"], 103: [""], 104: LINES[:1]}
    folder = str(tmp_path / "intake")
    write_folder(spark, folder, [(1, contract_body([{"name": "Id", "type": "STRING"}], ["Id"]))], [{"id": n, "data": f"/in/{n}.csv"} for n in files], files, [])
    policy = spark.conf.get(DATE_POLICY)
    found = {r["delivery_id"]: (r["actual_count"], r["distinct_keys"], r["malformed_rows"]) for r in legacy_verdict(read_tables(spark, folder)).collect()}
    assert spark.conf.get(DATE_POLICY) == policy
    old_dates(True)
    expected = {}
    for n, lines in files.items():
        path = tmp_path / f"{n}.csv"
        path.write_text("".join(f"{line}\n" for line in lines))
        rows = spark.read.schema(SCHEMA).csv(str(path), header=True, dateFormat="dd-MM-yyyy", enforceSchema=True).collect()
        expected[n] = (len(rows), len({r["a"] for r in rows}), sum(r["_corrupt_record"] is not None for r in rows))
    assert found == expected


def test_return_codes(spark, tmp_path):
    row = "k{},x,1,2,3,01-02-2026"
    files = {n: ["h", row.format(1), row.format(2)] for n in range(1, 6)} | {6: ["h", row.format(1), row.format(1)], 7: ["h", "a,b"]}
    files[8] = ["h", *(row.format(n) for n in range(128))]
    tags = {1: "1.csv|2", 2: "2.csv|3", 3: "other.csv|2", 4: "", 6: "6.csv|2", 7: "7.csv|1", 8: "8.csv|128"}
    folder = str(tmp_path / "intake")
    deliveries = [{"id": n, "data": f"/in/{n}.csv", "tag": f"{n}"} for n in files]
    write_folder(spark, folder, [(1, contract_body([], []))], deliveries, files, [(f"{n}", body, 0) for n, body in tags.items()])
    found = {r["delivery_id"]: r["return_code"] for r in legacy_verdict(read_tables(spark, folder)).collect()}
    assert found == {1: 0, 2: 1, 3: 2, 4: None, 5: None, 6: 3, 7: 4, 8: 1}
