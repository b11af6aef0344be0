"""Proposed contract columns and the comparison with an expected dataset, on made-up deliveries."""

from landcheck.operators.proposals import proposed_columns
from landcheck.plans.acceptance import check_output, output_differences, return_code
from landcheck.sources.tables import read_tables
from tests.helpers import contract_body, write_folder

BODY = contract_body(
    [{"name": "Berth", "type": "STRING", "mandatory": True}, {"name": "Day", "type": "DATE", "format": "d-M-yyyy"}, {"name": "Until", "type": "DATE", "format": "dd-MM-yyyy"}],
    ["Berth"],
)


def _tables(spark, tmp_path, files):
    folder = str(tmp_path / "intake")
    deliveries = [{"id": i, "data": f"/in/{i}.csv"} for i in files]
    write_folder(spark, folder, [(1, BODY)], deliveries, files, [("/in/x.tag", "x|1", 0)])
    return read_tables(spark, folder)


def test_proposed_columns(spark, tmp_path):
    lines = ["Berth,Day,Tons,,Left", '"N,1",1-2-2026,5,,x', "N2,31-12-2025,-7,,", "N3,short", "", "N4,1-2-2026,5,,x"]
    t = _tables(spark, tmp_path, {1: lines, 2: ["", "a,b"], 3: ["a,b", "1"], 4: ["k"]})
    found = {r["position"]: tuple(r)[2:] for r in proposed_columns(t.delivery_lines, t.contracts).where("delivery_id = 1").collect()}
    both = ["d-M-yyyy", "dd-MM-yyyy"]
    assert found == {
        1: ("Berth", "STRING", [], True, True),
        2: ("Day", "DATE", both, True, False),
        3: ("Tons", "INTEGER", [], True, False),
        4: ("", "STRING", [], False, False),
        5: ("Left", "STRING", [], False, False),
    }
    assert proposed_columns(t.delivery_lines, t.contracts).where("delivery_id > 1").count() == 0
    assert {r["column_type"] for r in proposed_columns(t.delivery_lines, t.contracts.limit(0)).collect()} == {"STRING", "INTEGER"}


def test_expected_dataset(spark, tmp_path):
    header = "Berth,Day,Until"
    t = _tables(spark, tmp_path, {1: [header, '"N,1",,', "N2,,", "N2,,", ",1-2-2026,"], 2: [header, "N9,,"]})
    expected = tmp_path / "expected"
    for delivery, rows in {1: [",1-2-2026,,0", "N2,,,0", '"N,1",,,0'], 2: ['"N9",,,0']}.items():
        (expected / f"delivery_id={delivery}").mkdir(parents=True)
        (expected / f"delivery_id={delivery}" / "rows.csv").write_text("\n".join([f"{header},dirty_flag", *rows]) + "\n")
    output = str(tmp_path / "actual")
    found = check_output(t, output, str(expected))
    assert sorted((tuple(r) for r in found.collect()), key=str) == [
        (1, "missing", [None, "1-2-2026", None], 0, 1),
        (1, "unexpected", ["N2", None, None], 0, 1),
        (1, "unexpected", [None, "1-2-2026", None], 1, 1),
    ]
    assert return_code(found) == 1 and return_code(output_differences(spark, output, output)) == 0
