"""Tag files proposed for deliveries without one (all names are made up for the tests)."""

import datetime as dt

from landcheck.operators.tag_matching import proposed_tags
from landcheck.sources.tables import read_tables
from tests.helpers import T0, contract_body, write_folder

BODY = contract_body([{"name": "Id", "type": "STRING"}], ["Id"])


def _proposals(spark, tmp_path, deliveries, tags):
    folder = str(tmp_path / "intake")
    deliveries = [{"id": n, "data": data, "tag": tag, "arrived": T0 + dt.timedelta(hours=n)} for n, data, tag in deliveries]
    write_folder(spark, folder, [(1, BODY)], deliveries, {1: ["h"]}, tags)
    return sorted((r["delivery_id"], r["tag_path"]) for r in proposed_tags(read_tables(spark, folder)).collect())


def test_tags_are_matched_by_name_once(spark, tmp_path):
    deliveries = [
        (1, "/in/loans_20260301_17.csv", None),
        (2, "/in/loans_20260302_18.csv", "/in/missing.tag"),
        (3, "/in/loans_20260303_19.csv", "/in/own.tag"),  # has its tag file
        (4, "/in/cards_20260301_20.csv", None),
        (5, "/in/cards_20260301_21.csv", None),  # only a tag file with another number is left
        (6, "/in/---", None),
    ]
    tags = [
        ("/in/own.tag", "loans_20260302_18.csv|1", 0),  # declares a wrong name but belongs to 3
        ("/out/a.tag", "LOANS-20260301-17.CSV|1", 0),
        ("/out/loans_20260302_18.tag", "", 0),
        ("/out/c.tag", "cards_20260301_20.csv|1", 0),
        ("/out/d.tag", "cards_20260301_22.csv|1", 0),
        ("/out/e.tag", "|1", 0),
    ]
    assert _proposals(spark, tmp_path, deliveries, tags) == [(1, "/out/a.tag"), (2, "/out/loans_20260302_18.tag"), (4, "/out/c.tag")]


def test_files_of_one_name_are_matched_in_order_of_time(spark, tmp_path):
    """40 deliveries and 30 tag files have the same name; one more tag file has a similar one."""
    deliveries = [(n, f"/in/{n}/daily export.csv", None) for n in range(1, 41)]
    tags = [(f"/out/{n:02}.tag", "daily export.csv|1", 60 * n) for n in range(1, 31)]
    found = _proposals(spark, tmp_path, deliveries, [*tags, ("/out/99.tag", "Daily export (new).csv|1", 0)])
    assert found == [*((n, f"/out/{n:02}.tag") for n in range(1, 31)), (31, "/out/99.tag")]


def test_nothing_to_match(spark, tmp_path):
    assert _proposals(spark, tmp_path, [(1, "/in/a.csv", "/in/a.tag")], [("/in/a.tag", "a.csv|0", 0)]) == []
