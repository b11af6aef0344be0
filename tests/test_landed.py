"""Files read as they landed, and the reports on late files and later versions (all rows are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landcheck.operators import history, lateness
from landcheck.plans.landed import REJECTED_CONTRACT, landed_tables, landed_verdict, validate_file
from landcheck.sources.files import file_ends, file_lines, file_texts
from landcheck.sources.tables import read_tables
from tests.helpers import FEEDS_SCHEMA, contract_body, write_folder

BODY = contract_body([{"name": "Id", "type": "STRING"}, {"name": "Qty", "type": "INTEGER"}], ["Id"])
FILES = {
    "lf": ("Id,Qty\na,1\n\nb,2\n", ["Id,Qty", "a,1", "", "b,2"]),
    "crlf": ('Id,Qty\r\n"a\r\nb",2', ["Id,Qty", '"a', 'b",2']),
    "cr": ("Id,Qty\ra,1\r\r", ["Id,Qty", "a,1", ""]),
    "bom name": ("﻿Id,Qty\nb", ["Id,Qty", "b"]),
    "empty": ("", []),
}


def _write(folder, texts):
    folder.mkdir(exist_ok=True)
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def _name(path="file_path"):
    return F.url_decode(F.substring_index(path, "/", -1))


@pytest.mark.parametrize("block", ["5", "134217728"])
def test_lines_do_not_depend_on_how_files_are_split(spark, tmp_path, block):
    folder = _write(tmp_path / "data", {name: text for name, (text, _) in FILES.items()})
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = file_lines(spark, folder).select(_name(), "line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(name, n, line) for name, (_, lines) in FILES.items() for n, line in enumerate(lines, 1)]
    assert sorted(map(tuple, rows)) == sorted(want)


def test_landed_verdicts(spark, tmp_path):
    data = {"1": "Id,Qty\na,1\nb,2\n", "2": "Id,Qty\na,1\nb", "3": "", "4": "Id,Qty\na,1\nb\n", "5": "Id,Qty\na,1"}
    tags = {"1": "x.csv|2", "2": "x.csv|2", "3": "x.csv|0", "4": "x.csv|2", "5": "x.csv|1"}
    contracts = {**dict.fromkeys("1234", BODY), "5": "{}"}
    paths = [_write(tmp_path / name, texts) for name, texts in (("d", data), ("t", tags), ("c", contracts))]
    by_id = lambda files: files.withColumn("file_id", _name().cast("long")).drop("file_path")
    names = spark.createDataFrame([(n, "/in/x.csv") for n in range(1, 6)], "file_id BIGINT, data_path STRING")
    t = landed_tables(names, by_id(file_lines(spark, paths[0])), *[by_id(file_texts(spark, p)) for p in paths[1:]])
    got = landed_verdict(t, by_id(file_ends(spark, paths[0])), str(tmp_path / "verdicts"))
    assert {r["file_id"]: tuple(r)[1:] for r in got.collect()} == {
        1: (15, True, False, 2, 2, 0),
        2: (12, False, True, 2, 2, 4),
        3: (0, False, False, 0, 0, 0),
        4: (13, True, False, 2, 2, 4),
        5: (10, False, None, 1, 1, None),
    }


def test_validating_one_file(spark, tmp_path):
    _write(tmp_path / "in", {"x.csv": "Id,Qty\na,1\nb,two\n", "x.tag": "x.csv|2", "c.json": BODY, "bad.json": "{}"})
    path = lambda name: str(tmp_path / "in" / name)
    out = str(tmp_path / "out")
    assert validate_file(spark, path("c.json"), path("x.csv"), path("x.tag"), out) == 4
    written = spark.read.csv(out, header=True).select("Id", "Qty", "dirty_flag")
    assert sorted(map(tuple, written.collect())) == [("a", "1", "0"), ("b", "two", "1")]
    assert validate_file(spark, path("c.json"), path("x.csv"), path("no such.tag"), out + "1") == 1
    assert spark.read.csv(out + "1", header=True).count() == 2
    assert validate_file(spark, path("bad.json"), path("x.csv"), path("x.tag"), out + "2") == REJECTED_CONTRACT


def test_late_and_missing(spark):
    day = lambda m, d, h=0: dt.datetime(2026, m, d, h)
    feeds = [(1, "a", "s", "t", "daily", day(3, 3)), (2, "b", "s", "t", "weekly", day(1, 1)), (3, "c", "s", "t", "monthly", day(1, 1))]
    deliveries = spark.createDataFrame(
        [(1, 1, day(3, 4).date(), day(3, 5, 7), None), (2, 1, day(3, 2).date(), day(3, 3, 6), 9), (3, 2, day(3, 12).date(), day(3, 13), None)],
        "delivery_id BIGINT, feed_id BIGINT, business_date DATE, arrived_at TIMESTAMP, replaces_delivery_id BIGINT",
    )
    deadlines = spark.createDataFrame([(1, 6), (2, 6)], "feed_id BIGINT, due_hours INT")
    got = lateness.late_deliveries(spark.createDataFrame(feeds, FEEDS_SCHEMA), deadlines, deliveries).collect()
    assert [tuple(r) for r in got if r["kind"] == "late"] == [(1, "late", dt.date(2026, 3, 4), 1, 1.0, False)]
    missing = sorted((r["feed_id"], r["business_date"].day) for r in got if r["kind"] == "missing")
    # The week from 9 March and the month of March are not complete by 12 March.
    assert missing == [(1, 3)] + [(1, d) for d in range(5, 13)] + [(2, 2)]


def test_later_versions_of_rows_and_contracts(spark, tmp_path):
    wide = contract_body([{"name": n, "type": "STRING"} for n in ("Id", "Qty", "Note")], ["Id"])
    folder = str(tmp_path / "intake")
    arrived = lambda n: dt.datetime(2026, 3, n)
    deliveries = [{"id": n, "data": "/in/x.csv", "tag": "x", "arrived": arrived(n)} for n in (1, 2, 3)]
    files = {
        1: ["h", "a,1", "b,1", ",x"],
        2: ["h", "a,+1", "b,x", "c,1"],
        3: ["h", "a,2", "b,3", "c,1,n"],
        4: ["h", "a,1,n", "b,2,"],
    }
    deliveries.append({"id": 4, "data": "/in/x.csv", "tag": "y", "arrived": arrived(4)})
    write_folder(spark, folder, [(1, BODY), (2, wide)], deliveries, files, [("x", "x.csv|3", 0), ("y", "x.csv|2", 0)])
    t = read_tables(spark, folder)
    drift = {r["delivery_id"]: tuple(r)[3:] for r in history.contract_drift(t).collect()}
    assert drift == {1: (1, 2, 1, 3, False), 2: (1, 2, 1, 3, False), 3: (1, 2, 1, 2, False), 4: (2, 2, 1, 0, True)}
    fixed = {(r["delivery_id"], r["line_no"]): tuple(r)[4:] for r in history.quarantine_resolutions(t).collect()}
    assert fixed == {(1, 4): (None, None), (2, 3): (3, 3), (3, 4): (None, None), (4, 2): (None, None), (4, 3): (None, None)}


def test_key_changes(spark, tmp_path):
    folder = str(tmp_path / "intake")
    deliveries = [{"id": n, "data": "/in/x.csv", "tag": "x", "arrived": dt.datetime(2026, 3, 9 - n)} for n in (1, 2, 3)]
    files = {3: ["h", "a,1", "b,1"], 2: ["h", "a,+1", "c,1"], 1: ["h", "a,2", "b,"]}
    write_folder(spark, folder, [(1, BODY)], deliveries, files, [("x", "x.csv|2", 0)])
    got = sorted(map(tuple, history.key_changes(read_tables(spark, folder)).collect()))
    assert got == [(1, ["a"], 1, 2, ["Qty"], "a,+1", "a,2"), (1, ["b"], 1, 3, ["Qty"], "b,1", "b,")]
