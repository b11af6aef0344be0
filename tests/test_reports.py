"""Reports, tag file faults, previews and key estimates on made-up deliveries, with values worked out by hand."""

import datetime as dt

import pytest

from landcheck.operators import checks, pairing, reports, rows
from landcheck.sources.tables import read_tables
from tests.helpers import contract_body, write_folder

BODY = contract_body(
    [{"name": "Hive", "type": "STRING", "mandatory": True}, {"name": "Frames", "type": "INTEGER"}, {"name": "Seen", "type": "DATE", "format": "yyyy-MM-dd"}],
    ["Hive"],
)
HEADER = "Hive,Frames,Seen"
FILES = {
    1: [HEADER, "h1,10,2026-05-01", "h2,ten,2026-05-01", ",x,2026-05-40", "h4,3"],
    2: [HEADER, "h1,1,", "h1,2,"],
    3: [HEADER, "h7,8,2026-06-01"],
    4: [HEADER],
}
day = dt.date


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports") / "intake")
    dates = {1: day(2026, 5, 30), 2: day(2026, 6, 2), 3: day(2026, 6, 7), 4: day(2026, 6, 7)}
    deliveries = [{"id": i, "data": f"/in/{i}.csv", "tag": f"/in/{i}.tag", "date": dates[i], "feed": 2 if i == 4 else 1} for i in FILES]
    tags = [
        ("/in/1.tag", "1.csv|4", 0), ("/in/1.tag", "1.csv|4", 0),
        ("/in/2.tag", "2.csv|9", 0), ("/in/2.tag", "2.csv|2", 5),
        ("/in/3.tag", "3.csv", 0), ("/in/8.tag", "8.csv|1", 0),
    ]
    write_folder(spark, folder, [(1, BODY)], deliveries, FILES, tags)
    return read_tables(spark, folder)


def test_tag_file_faults(tables):
    found = {r["tag_path"]: r["fault"] for r in pairing.manifest_faults(tables).collect()}
    assert found == {
        "/in/1.tag": "captured_twice",
        "/in/2.tag": "rewritten",
        "/in/3.tag": "no_pipe",
        "/in/4.tag": "manifest_missing",
        "/in/8.tag": "orphan_manifest",
    }


def test_worst_columns_and_dirty_rates(tables):
    worst = [tuple(r) for r in reports.top_violating_columns(tables).orderBy("feed_id", "rank").collect()]
    assert worst == [(1, 1, "Frames", "integer", 2), (1, 2, "Hive", "mandatory", 1), (1, 3, "Seen", "date", 1)]
    rates = {tuple(r) for r in reports.dirty_rate_by_feed(tables).collect()}
    assert rates == {(1, day(2026, 5, 1), 4, 3, 0.75), (1, day(2026, 6, 1), 3, 0, 0.0)}


def test_failures_of_the_last_seven_days(spark, tables):
    codes = spark.createDataFrame([(1, 4), (2, 0), (3, 1)], "delivery_id BIGINT, return_code INT")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in reports.feed_failure_trend(tables, codes).collect()}
    assert found == {
        (1, day(2026, 5, 30)): (1, 1, 1, 1, 1.0),
        (1, day(2026, 6, 2)): (1, 0, 2, 1, 0.5),
        (1, day(2026, 6, 7)): (1, 1, 2, 1, 0.5),
        (2, day(2026, 6, 7)): (0, 0, 0, 0, None),
    }


def test_preview_and_key_estimate(tables):
    preview = [tuple(r) for r in rows.row_preview(tables, n=2).where("delivery_id < 3").orderBy("delivery_id", "rank").collect()]
    assert preview == [(1, 1, 2, FILES[1][1], 0), (1, 2, 3, FILES[1][2], 1), (2, 1, 2, "h1,1,", 0), (2, 2, 3, "h1,2,", 0)]
    estimates = {r["delivery_id"]: tuple(r)[1:] for r in checks.approx_distinct_keys(tables).collect()}
    assert estimates == {1: (4, 4.0, False), 2: (2, 1.0, True), 3: (1, 1.0, False), 4: (0, 0.0, False)}
