"""Written outputs read back exactly: typed tables per contract and CSV folders per contract."""

import dataclasses
import datetime as dt
import os

from pyspark.sql import functions as F

from landcheck.operators import rows
from landcheck.operators.contracts import contract_specs
from landcheck.plans import queries
from landcheck.sinks import flagged, tables
from landcheck.sources.tables import read_tables
from tests.helpers import T0, as_multiset, contract_body, write_folder

# Made-up deliveries: quoted commas, doubled quotes, empty values and a bad integer and date.
BODY = contract_body(
    [
        {"name": "Code", "type": "STRING", "mandatory": True},
        {"name": "Amount", "type": "INTEGER"},
        {"name": "Booked On", "type": "DATE", "format": "yyyy-MM-dd"},
        {"name": "Note/Text", "type": "STRING"},
    ],
    ["Code"],
)
LINES = [
    "Code,Amount,Booked On,Note/Text",
    'A1,10,2026-01-31,"has, comma"',
    'A2,-3,2026-02-29,"say ""hi"""',
    "A3,,,",
    "A4,ten,2026-13-01, padded ",
    "A5,7",
]


def _folder(spark, tmp_path):
    folder = str(tmp_path / "intake")
    write_folder(
        spark,
        folder,
        [(1, BODY)],
        [{"id": 1, "data": "/in/f.csv", "tag": "/in/f.tag"}],
        {1: LINES},
        [("/in/f.tag", "f.csv|5", 0)],
    )
    return read_tables(spark, folder)


def test_typed_table_values(spark, tmp_path):
    t = _folder(spark, tmp_path)
    root = str(tmp_path / "typed")
    summary = tables.write_typed_tables(t, rows.accepted_lines(t), root).collect()
    assert [(r["contract_id"], r["rows_written"], r["malformed_rows"]) for r in summary] == [(1, 5, 3)]
    got = {
        r["line_no"]: (r["Code"], r["Amount"], r["Booked On"], r["Note/Text"], r["is_malformed"])
        for r in spark.read.parquet(root + "/contract_id=1").collect()
    }
    assert got == {
        2: ("A1", 10, dt.date(2026, 1, 31), "has, comma", False),
        3: ("A2", -3, None, 'say "hi"', True),
        4: ("A3", None, None, None, False),
        5: ("A4", None, None, " padded ", True),
        6: ("A5", 7, None, None, True),
    }


def test_contract_csv_round_trip(spark, data_dir, tmp_path):
    for t in [_folder(spark, tmp_path), read_tables(spark, os.path.join(data_dir, "odd"))]:
        root = str(tmp_path / f"csv-{id(t)}")
        judged = rows.accepted_lines(t)
        summary = {r["contract_id"]: r["rows_written"] for r in flagged.write_contract_csv(t, judged, root).collect()}
        expected = {
            r["contract_id"]: r["n"]
            for r in rows.contract_flag(t)
            .join(t.deliveries.select("delivery_id", "contract_id"), "delivery_id")
            .groupBy("contract_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        }
        assert summary == expected
        names = {r["contract_id"]: [c["name"] for c in r["cols"]] for r in contract_specs(t.contracts).collect()}
        for contract_id in expected:
            back = spark.read.options(header="true", nullValue="", escape='"').csv(f"{root}/contract_id={contract_id}")
            read = [
                (int(r["delivery_id"]), int(r["line_no"]), tuple(r[n] for n in names[contract_id]), int(r["dirty_flag"]))
                for r in back.collect()
            ]
            flagged_rows = (
                rows.contract_flag(t)
                .join(t.deliveries.where(F.col("contract_id") == contract_id).select("delivery_id"), "delivery_id")
                .collect()
            )
            want = [(r["delivery_id"], r["line_no"], tuple(r["values"]), r["dirty_flag"]) for r in flagged_rows]
            assert as_multiset(read) == as_multiset(want)


def test_reload_keeps_other_deliveries_of_a_date(spark, tmp_path):
    t = _folder(spark, tmp_path)
    judged, root = rows.accepted_lines(t), str(tmp_path / "typed")
    other = t.deliveries.withColumn("delivery_id", F.col("delivery_id") + 1)
    tables.write_typed_tables(t, judged, root).collect()
    moved = dataclasses.replace(t, deliveries=other)
    tables.write_typed_tables(moved, judged.withColumn("delivery_id", F.col("delivery_id") + 1), root).collect()
    found = {r["delivery_id"]: r["count"] for r in spark.read.parquet(root).groupBy("delivery_id").count().collect()}
    assert found == {1: 5, 2: 5}


def test_typed_table_with_clashing_column_names(spark, tmp_path):
    columns = [("Code", "STRING"), ("code", "INTEGER"), ("business_date", "DATE")]
    body = contract_body([{"name": n, "type": t, "format": "yyyyMMdd"} for n, t in columns], ["Code"])
    folder, root = str(tmp_path / "intake"), str(tmp_path / "typed")
    write_folder(spark, folder, [(1, body)], [{"id": 1, "data": "/in/f.csv"}], {1: ["h", "a,1,20260102"]}, [("x", "", 0)])
    t = read_tables(spark, folder)
    assert tables.write_typed_tables(t, rows.accepted_lines(t), root).count() == 1
    table = tables.read_typed_table(spark, root, 1, columns)
    assert table.columns == ["delivery_id", "line_no", "Code", "code", "business_date", "is_malformed"]
    assert [tuple(r) for r in table.collect()] == [(1, 2, "a", 1, dt.date(2026, 1, 2), False)]


def test_any_column_names_and_a_carriage_return(spark, tmp_path):
    """Columns named like those that the outputs add, one without a name, and a value with a carriage return."""
    columns = [{"name": n, "type": "STRING"} for n in ("delivery_id", "line_no", "dirty_flag", "is_malformed")] + [{"type": "INTEGER"}]
    folder, root = str(tmp_path / "intake"), str(tmp_path / "typed")
    deliveries = [{"id": n, "data": "/in/f.csv", "tag": "t", "arrived": T0 + dt.timedelta(days=n)} for n in (1, 2)]
    files = {1: ["h", "a,b\rc,d,e,1", "f,,,,2"], 2: ["h", "a,b\rc,d,e,7", "f,,,,2"]}
    write_folder(spark, folder, [(1, contract_body(columns, ["delivery_id"])), (2, BODY)], deliveries, files, [("t", "f.csv|2", 0)])
    t = read_tables(spark, folder)
    assert [tuple(r) for r in flagged.write_contract_csv(t, rows.accepted_lines(t), str(tmp_path / "csv")).collect()] == [(1, 4)]
    text = spark.read.text(str(tmp_path / "csv"), lineSep="\n").collect()
    assert {r["value"] for r in text} == {
        "delivery_id,line_no,delivery_id,line_no,dirty_flag,is_malformed,,dirty_flag",
        '1,2,a,"b\rc",d,e,1,0',
        "1,3,f,,,,2,0",
        '2,2,a,"b\rc",d,e,7,0',
        "2,3,f,,,,2,0",
    }
    assert [tuple(r) for r in tables.write_typed_tables(t, rows.accepted_lines(t), root).collect()] == [(1, 4, 0)]
    table = tables.read_typed_table(spark, root, 1, [(c.get("name"), c["type"]) for c in columns])
    assert table.columns == ["delivery_id", "line_no", "delivery_id_", "line_no_", "dirty_flag", "is_malformed_", "column_5", "is_malformed"]
    assert (1, 2, "a", "b\rc", "d", "e", 1, False) in [tuple(r) for r in table.collect()]
    changes = queries.changed_keys(spark, folder).collect()
    assert [(r["key"], r["changed_columns"]) for r in changes] == [(["a"], [None])]


def test_sinks_without_data_lines(spark, tmp_path):
    folder = str(tmp_path / "intake")
    write_folder(spark, folder, [(1, BODY)], [{"id": 1, "data": "/in/f.csv"}], {1: LINES[:1]}, [("x", "", 0)])
    t = read_tables(spark, folder)
    judged = rows.accepted_lines(t)
    assert [tuple(r) for r in flagged.write_contract_csv(t, judged, str(tmp_path / "csv")).collect()] == [(1, 0)]
    assert [tuple(r) for r in tables.write_typed_tables(t, judged, str(tmp_path / "typed")).collect()] == [(1, 0, 0)]
    assert tables.write_quarantine(judged, str(tmp_path / "quarantine")).count() == 0
    assert queries.feed_key_table(spark, folder).count() == 0


def test_quarantine_split(spark, tmp_path):
    judged = rows.accepted_lines(_folder(spark, tmp_path))
    split = tables.write_quarantine(judged, str(tmp_path / "quarantine"))
    assert {r["line_no"]: (r["target"], r["reasons"], r["line"]) for r in split.collect()} == {
        2: ("clean", [], LINES[1]),
        3: ("quarantine", ["date"], LINES[2]),
        4: ("clean", [], LINES[3]),
        5: ("quarantine", ["date", "integer"], LINES[4]),
        6: ("quarantine", ["shape"], LINES[5]),
    }


def test_merging_feed_keys_one_by_one(spark, tmp_path):
    schema = "feed_id BIGINT, key ARRAY<STRING>, delivery_id BIGINT, line_no INT, line STRING, arrived_at TIMESTAMP"
    day = lambda n: dt.datetime(2026, 1, n)
    first = [(1, ["a"], 1, 2, "a,1", day(1)), (1, ["b"], 1, 3, "b,1", day(1))]
    second = [(1, ["b"], 2, 2, "b,2", day(2)), (1, ["c"], 2, 3, "c,2", day(2))]
    root = str(tmp_path / "keys")
    for batch in (first, second):
        merged = tables.merge_feed_keys(spark.createDataFrame(batch, schema), root)
    assert sorted(r["line"] for r in merged.collect()) == ["a,1", "b,2", "c,2"]
    assert dict(merged.dtypes)["feed_id"] == "bigint"


def test_rows_of_withdrawn_deliveries_leave_the_feed_table(spark, tmp_path):
    """A later manifest makes delivery 2 fail: delivery 1 gives its rows again, and feed 2 is empty."""
    folder = str(tmp_path / "intake")
    deliveries = [
        {"id": 1, "data": "/in/a.csv", "tag": "/in/a.tag"},
        {"id": 2, "data": "/in/b.csv", "tag": "/in/b.tag", "arrived": T0 + dt.timedelta(days=1)},
        {"id": 3, "feed": 2, "data": "/in/c.csv", "tag": "/in/b.tag"},
    ]
    old, new = "A1,1,2026-01-31,old", "A1,2,2026-01-31,new"
    files = {1: [LINES[0], old], 2: [LINES[0], new], 3: [LINES[0], new]}
    tags = [("/in/a.tag", "a.csv|1", 0), ("/in/b.tag", "b.csv|1", 0)]
    write_folder(spark, folder, [(1, BODY)], deliveries, files, tags)
    found = lambda: sorted((r["feed_id"], r["line"]) for r in queries.feed_key_table(spark, folder).collect())
    assert found() == [(1, new)] == found()
    write_folder(spark, folder, [(1, BODY)], deliveries, files, [*tags, ("/in/b.tag", "c.csv|1", 5)])
    assert found() == [(1, old), (2, new)]
    write_folder(spark, folder, [(1, BODY)], deliveries, files, [*tags, ("/in/b.tag", "c.csv|7", 5)])
    assert found() == [(1, old)]
    write_folder(spark, folder, [(1, "{}")], deliveries, files, tags)
    assert found() == []  # the contract is not valid any more


def test_earlier_results_stay_readable(spark, tmp_path):
    root = str(tmp_path / "table")
    first, second = (tables.write_table(spark.range(n), root) for n in (3, 5))
    assert (first.count(), second.count()) == (3, 5)


def test_staged_typed_tables_hold_typed_values_only(spark, tmp_path):
    t = _folder(spark, tmp_path)
    tables.write_typed_tables(t, rows.accepted_lines(t), str(tmp_path / "typed"))
    cell = spark.read.parquet(str(tmp_path / "typed_staged")).schema["cells"].dataType.elementType
    assert cell.names == ["string_value", "int_value", "date_value"]


def test_many_exported_folders_are_listed_in_few_tasks(spark, tmp_path):
    root, context = str(tmp_path / "export"), spark.sparkContext
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    files = spark.range(40).select(F.col("id").alias("delivery_id"), F.explode(F.array(F.lit("a,dirty_flag"), F.lit("b,0"))).alias("text"))
    files.coalesce(1).write.partitionBy("delivery_id").text(root)
    context.setJobGroup("listing", "listing")
    try:
        exported = flagged.read_exported_rows(spark, root)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
    assert exported.where("text = 'b,0'").count() == exported.count() == 40
    assert spark.conf.get(setting) == before
