"""Rule-by-rule behaviour on small intake folders built here (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landcheck.functions.csv_text import split_fields
from landcheck.functions.values import date_groups, date_pattern, parse_date, parse_integer
from landcheck.operators import checks, contracts, keys, pairing, redelivery, rows, verdict
from landcheck.plans import incremental, jobs
from landcheck.sinks import flagged
from landcheck.sources.manifests import manifest_scan
from landcheck.sources.tables import read_tables
from tests.helpers import T0, contract_body, write_folder

FERRIES = contract_body(
    [
        {"name": "Ferry/Hull", "type": "STRING", "mandatory": True},
        {"name": "Home Port", "type": "STRING", "mandatory": True},
        {"name": "Seat Count", "type": "INTEGER", "mandatory": True},
        {"name": "Crew", "type": "INTEGER", "mandatory": True},
        {"name": "Seat Count", "type": "INTEGER", "mandatory": True},
        {"name": "Launched", "type": "DATE", "format": "dd-MM-yyyy", "mandatory": True},
        {"name": "Remark", "type": "STRING"},
    ],
    ["Ferry/Hull"],
)
HEADER = "Ferry/Hull,Home Port,Seat Count,Crew,Launched,Remark"
GOOD = [
    "F1,Arnhold,240,9,17-02-1991,",
    "F2,Besmouth,118,6,28-11-2004,x",
    "F3,Cralling,75,4,11-08-2013,",
    "F4,Dunwick,310,12,3-05-1987,",
]


def split(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,b", ["a", "b"]),
        (",a", ["", "a"]),
        ("a,", ["a", ""]),
        ('"x,y",z', ["x,y", "z"]),
        ('"say ""hi""",2', ['say "hi"', "2"]),
        ('a"b,c"d,e', ['a"b,c"d', "e"]),
        ('"ab,c', ['"ab,c']),
        ('"",x', ["", "x"]),
        (" lead , trail ", [" lead ", " trail "]),
    ],
)
def test_field_split(spark, line, fields):
    assert split(spark, line) == fields


def _ints(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(parse_integer(F.col("v"))).collect()]


def test_integer_rule(spark):
    assert _ints(spark, ["5", "+5", "-5", "005", "2147483647", "-2147483648"]) == [5, 5, -5, 5, 2147483647, -2147483648]
    bad = [" 5", "5.0", "1e3", "1_000", "0x10", "2147483648", "nine", "１２"]
    assert _ints(spark, bad) == [None] * len(bad)


def _dates(spark, fmt, values):
    df = spark.createDataFrame([(v, fmt) for v in values], "v string, f string")
    return [
        r[0]
        for r in df.select(parse_date(F.col("v"), date_pattern(F.col("f")), date_groups(F.col("f")))).collect()
    ]


def test_date_rule(spark):
    good = _dates(spark, "dd-MM-yyyy", ["07-09-1831", "7-09-1831", "4-6-1829", "29-02-2000"])
    assert good == [dt.date(1831, 9, 7), dt.date(1831, 9, 7), dt.date(1829, 6, 4), dt.date(2000, 2, 29)]
    bad = ["07-15-1831", "31-02-2001", "7/9/31", "07-09-31", "07-09-1831x", " 07-09-1831", "29-02-2001"]
    assert _dates(spark, "dd-MM-yyyy", bad) == [None] * len(bad)
    assert _dates(spark, "yyyyMMdd", ["20260405", "2026045"]) == [dt.date(2026, 4, 5), None]
    assert _dates(spark, "MM/dd/yyyy", ["04/30/2026", "30/04/2026"]) == [dt.date(2026, 4, 30), None]


def test_contract_errors(spark):
    bodies = [
        (1, "﻿  " + FERRIES + "\n"),
        (2, contract_body([{"name": "a", "type": "STRING"}, {"name": "a", "type": "INTEGER"}], ["a"])),
        (3, contract_body([{"name": "a", "type": "string"}], ["a"])),
        (4, contract_body([{"name": "a", "type": "DATE", "format": "dd-mm-yyyy"}], ["a"])),
        (5, contract_body([{"name": "a", "type": "STRING"}], ["b"])),
        (6, contract_body([{"name": "a", "type": "STRING"}], [])),
        (7, "[1, 2]"),
        (8, '{"columns": [1], "primary_keys": ["a"]}'),
        (9, '{"columns": [{"name": "a", "type": "STRING"}], "primary_keys": [1]}'),
        (10, contract_body([{"name": "a", "type": "STRING"}], ["a"]) + " trailing"),
        (11, contract_body([{"name": "a", "type": "STRING"}], ["a"]) + "]"),
        (12, contract_body([{"name": "a", "type": "STRING"}], ["a"]).replace('"', "'")),
        (13, None),
    ]
    df = spark.createDataFrame([(b[0], 1, 1, dt.date(2026, 1, 1), b[1]) for b in bodies],
                               "contract_id BIGINT, feed_id BIGINT, version INT, effective_from DATE, body STRING")
    got = {r["contract_id"]: (r["error"], r["n_columns"]) for r in contracts.contract_check(df).collect()}
    assert got == {1: (None, 6), 2: ("conflict", None), 3: ("type", None), 4: ("format", None),
                   5: ("key", None), 6: ("key", None), **{n: ("json", None) for n in range(7, 14)}}
    cols = contracts.contract_columns(df).where("contract_id = 1").orderBy("position").collect()
    assert [c["column_name"] for c in cols][:3] == ["Ferry/Hull", "Home Port", "Seat Count"]
    assert cols[0]["key_position"] == 1 and cols[5]["mandatory"] is False


def test_manifest_scan_cases(spark):
    rows_ = [
        ("a.tag", "a.csv|12\r\n", T0),
        ("b.tag", "b.csv|1,875", T0),
        ("c.tag", "no pipe here", T0),
        ("d.tag", "d.csv|5|2026-01-01\nchecksum|x", T0),
        ("d.tag", "d.csv|5|2026-01-01\nchecksum|x", T0),
        ("e.tag", "e.csv|3", T0),
        ("e.tag", "e.csv|4", T0 + dt.timedelta(hours=1)),
        ("f.tag", "", T0),
        ("g.tag", "g.csv|12.0", T0),
    ]
    df = spark.createDataFrame(rows_, "tag_path string, body string, modified_at timestamp")
    got = {r["tag_path"]: (r["declared_name"], r["declared_count"], r["captures"]) for r in manifest_scan(df).collect()}
    assert got == {"a.tag": ("a.csv", 12, 1), "b.tag": ("b.csv", None, 1), "c.tag": (None, None, 1),
                   "d.tag": ("d.csv", 5, 2), "e.tag": ("e.csv", 4, 2), "f.tag": (None, None, 1),
                   "g.tag": ("g.csv", None, 1)}


def _scenarios(spark, tmp_path):
    """The six file scenarios and two field scenarios as deliveries of one folder."""
    missing = [HEADER] + [",".join(l.split(",")[:4] + l.split(",")[5:]) for l in GOOD]
    extra = [HEADER] + [l + ",EXTRA" for l in GOOD]
    invalid = [HEADER, GOOD[0], "F2,,118,6,28-11-2004,", "F3,Cralling,75,4,11-14-2013,",
               "F4,Dunwick,310,twelve,3-05-1987,"]
    files = {
        1: [HEADER] + GOOD,
        2: [HEADER] + GOOD,
        3: [HEADER] + GOOD,
        4: [HEADER] + GOOD + [GOOD[1]],
        5: missing,
        6: extra,
        7: invalid,
        8: [HEADER],
    }
    deliveries = [
        {"id": 1, "data": "/in/caps.csv", "tag": "/in/caps.tag"},
        {"id": 2, "data": "/in/caps2.csv", "tag": "/in/caps2.tag"},
        {"id": 3, "data": "/in/caps3.csv", "tag": "/in/caps3.tag"},
        {"id": 4, "data": "/in/dupes.csv", "tag": "/in/dupes.tag"},
        {"id": 5, "data": "/in/missing.csv", "tag": "/in/missing.tag"},
        {"id": 6, "data": "/in/extra.csv", "tag": "/in/extra.tag"},
        {"id": 7, "data": "/in/invalid.csv", "tag": "/in/invalid.tag", "replaces": 1},
        {"id": 8, "data": "/in/empty.csv", "tag": "/in/empty.tag"},
        {"id": 9, "data": "/in/none.csv", "tag": None},
    ]
    manifests = [
        ("/in/caps.tag", "caps.csv|4", 0),
        ("/in/caps2.tag", "caps2.csv|3", 0),
        ("/in/caps3.tag", "other.csv|4", 0),
        ("/in/dupes.tag", "dupes.csv|5", 0),
        ("/in/missing.tag", "missing.csv|4", 0),
        ("/in/extra.tag", "extra.csv|4", 0),
        ("/in/invalid.tag", "invalid.csv|4", 0),
        ("/in/empty.tag", "empty.csv|0", 0),
        ("/in/orphan.tag", "orphan.csv|1", 0),
    ]
    folder = str(tmp_path / "intake")
    write_folder(spark, folder, [(1, FERRIES)], deliveries, files, manifests)
    return read_tables(spark, folder)


def test_file_scenarios(spark, tmp_path):
    t = _scenarios(spark, tmp_path)
    codes = {r["delivery_id"]: r["return_code"] for r in verdict.delivery_verdict(t).collect()}
    assert codes == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 4, 7: 4, 8: 0, 9: 1}
    lenient = {r["delivery_id"]: r["return_code"] for r in verdict.delivery_verdict_lenient(t).collect()}
    assert lenient == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 4, 7: 0, 8: 0, 9: 1}


def test_field_scenarios_and_laws(spark, tmp_path):
    t = _scenarios(spark, tmp_path)
    flags = {(r["delivery_id"], r["line_no"]): r["dirty_flag"] for r in rows.contract_flag(t).collect()}
    assert [flags[(7, n)] for n in range(2, 6)] == [0, 1, 1, 1]
    assert [flags[(1, n)] for n in range(2, 6)] == [0, 0, 0, 0]
    values = {r["line_no"]: r["values"] for r in rows.contract_flag(t).where("delivery_id = 7").collect()}
    assert values[4][4] == "11-14-2013" and values[3][1] is None and values[5][3] == "twelve"
    corrupt = {r["line_no"] for r in rows.dirty_flag(t).where("delivery_id = 7 AND dirty_flag = 1").collect()}
    assert corrupt == {4, 5}
    dedup = keys.dedup_by_key(t).where("delivery_id = 4").count()
    assert dedup == 4
    report = keys.duplicate_key_report(t).where("delivery_id = 4").collect()
    assert [(r["key"], r["copies"], r["identical"]) for r in report] == [(["F2"], 2, True)]


def test_pairing_and_faults(spark, tmp_path):
    t = _scenarios(spark, tmp_path)
    status = {(r["delivery_id"], r["tag_path"]): r["status"] for r in pairing.delivery_pairing(t).collect()}
    assert status[(9, None)] == "no_tag_given" and status[(None, "/in/orphan.tag")] == "orphan_manifest"


def test_export_and_field_job(spark, tmp_path):
    t = _scenarios(spark, tmp_path)
    root = str(tmp_path / "export")
    out = {r["delivery_id"]: (r["file_count"], r["rows_written"])
           for r in flagged.export_deliveries(flagged.rendered_rows(t, rows.accepted_lines(t)), checks.accepted_deliveries(t), root).collect()}
    assert out[8] == (1, 0) and out[1] == (1, 4) and all(v[0] == 1 for v in out.values())
    text = spark.read.text(root + "/delivery_id=7").collect()
    assert text[0][0] == HEADER + ",dirty_flag"
    assert [r[0] for r in text[1:]] == ["F1,Arnhold,240,9,17-02-1991,,0", "F2,,118,6,28-11-2004,,1",
                                        "F3,Cralling,75,4,11-14-2013,,1", "F4,Dunwick,310,twelve,3-05-1987,,1"]
    job = {r["delivery_id"]: r for r in jobs.field_validation_job(t, str(tmp_path / "fj")).collect()}
    assert job[7]["differing_rows"] == 6 and job[7]["return_code"] == 1 and job[1]["differing_rows"] is None


def test_resend_diff_laws(spark, tmp_path):
    t = _scenarios(spark, tmp_path)
    s = redelivery.redelivery_diff_summary(t).collect()[0]
    assert (s["added_rows"], s["removed_rows"], s["kept_rows"], s["identical"]) == (3, 3, 1, False)


def test_chain_resolution_with_cycle(spark, tmp_path):
    deliveries = [
        {"id": 1, "data": "/a1.csv"},
        {"id": 2, "data": "/a2.csv", "replaces": 1, "arrived": T0 + dt.timedelta(days=1)},
        {"id": 3, "data": "/a3.csv", "replaces": 2, "arrived": T0 + dt.timedelta(days=2)},
        {"id": 4, "data": "/a4.csv", "replaces": 3, "arrived": T0 + dt.timedelta(days=1)},
        {"id": 5, "data": "/b5.csv", "replaces": 6},
        {"id": 6, "data": "/b6.csv", "replaces": 5},
        {"id": 7, "data": "/c7.csv", "replaces": 99},
    ]
    folder = str(tmp_path / "chains")
    write_folder(spark, folder, [(1, FERRIES)], deliveries, {}, [])
    got = {r["delivery_id"]: (r["root_delivery_id"], r["depth"], r["latest_delivery_id"])
           for r in redelivery.redelivery_chain_resolution(read_tables(spark, folder)).collect()}
    assert got == {1: (1, 0, 3), 2: (1, 1, 3), 3: (1, 2, 3), 4: (1, 3, 3), 5: (None, None, None),
                   6: (None, None, None), 7: (7, 0, 7)}


def test_incremental_equals_full_run(spark, tmp_path):
    t = _scenarios(spark, tmp_path)
    state = str(tmp_path / "state")
    early = t.deliveries.where("delivery_id <= 4")
    part = type(t)(feeds=t.feeds, contracts=t.contracts, deliveries=early,
                   delivery_lines=t.delivery_lines.join(early.select("delivery_id"), "delivery_id", "left_semi"),
                   manifests=t.manifests.where("tag_path <> '/in/caps2.tag'"))
    first = incremental.run_incremental_verdict(part, state)
    assert first.count() == 4
    rewritten = t.manifests.unionByName(
        spark.createDataFrame([("/in/caps2.tag", "caps2.csv|4", T0 + dt.timedelta(hours=2))], t.manifests.schema)
    )
    grown = type(t)(feeds=t.feeds, contracts=t.contracts, deliveries=t.deliveries,
                    delivery_lines=t.delivery_lines, manifests=rewritten)
    last = incremental.run_incremental_verdict(grown, state)
    full = verdict.delivery_verdict(grown)
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, full.collect()))
    again = incremental.run_incremental_verdict(grown, state)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))


def test_shuffle_join_beyond_broadcast_bound(spark, tmp_path):
    t = _scenarios(spark, tmp_path)
    broadcast = sorted(map(tuple, verdict.delivery_verdict(t).collect()))
    spark.conf.set("landcheck.broadcastDeliveryRows", "0")
    try:
        joined = rows.attach_contracts(rows.data_lines(t.delivery_lines), t.deliveries, contracts.contract_specs(t.contracts))
        assert "BroadcastHashJoin Inner" not in joined._jdf.queryExecution().executedPlan().toString()
        shuffled = sorted(map(tuple, verdict.delivery_verdict(t).collect()))
    finally:
        spark.conf.unset("landcheck.broadcastDeliveryRows")
    assert shuffled == broadcast


def test_header_check(spark, tmp_path):
    files = {
        1: [HEADER] + GOOD[:1],
        2: ["Ferry/Hull,Home Port,Seats,Crew,Launched,Remark"] + GOOD[:1],
        3: ["Ferry/Hull,Home Port,Seat Count,Crew,Launched"] + GOOD[:1],
        4: [HEADER + ",Extra"] + GOOD[:1],
        5: ["", GOOD[0]],
    }
    deliveries = [{"id": i, "data": f"/in/h{i}.csv"} for i in range(1, 7)]
    folder = str(tmp_path / "headers")
    write_folder(spark, folder, [(1, FERRIES)], deliveries, files, [])
    got = {r["delivery_id"]: (r["status"], r["header_columns"], [tuple(m) for m in r["mismatches"]])
           for r in checks.header_check(read_tables(spark, folder)).collect()}
    assert got == {
        1: ("match", 6, []),
        2: ("renamed", 6, [(3, "Seat Count", "Seats")]),
        3: ("missing_columns", 5, [(6, "Remark", None)]),
        4: ("extra_columns", 7, [(7, None, "Extra")]),
        5: ("no_header", None, []),
        6: ("no_header", None, []),
    }


def test_key_overlap_matches_brute_force(spark, data_dir):
    import itertools
    from collections import defaultdict

    t = read_tables(spark, f"{data_dir}/sf0.01")
    held = defaultdict(set)
    for r in rows.accepted_lines(t).select("delivery_id", "key").distinct().collect():
        if all(k is not None for k in r["key"]):
            held[r["delivery_id"]].add(tuple(r["key"]))
    place = {r["delivery_id"]: (r["feed_id"], r["business_date"]) for r in t.deliveries.collect()}
    want = set()
    for a, b in itertools.combinations(sorted(held), 2):
        shared = len(held[a] & held[b])
        if place[a] == place[b] and shared:
            want.add((*place[a], a, b, shared, len(held[a]), len(held[b])))
    got = {tuple(r) for r in keys.cross_delivery_key_overlap(t).collect()}
    assert got == want and want
