"""The streaming jobs end with the same rows as the batch jobs, whatever the arrival order."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from landcheck.operators.rows import contract_flag
from landcheck.operators.verdict import delivery_verdict
from landcheck.sources.tables import read_table, read_tables, table_path
from landcheck.streaming import verdict_stream as verdicts
from landcheck.streaming.deadline_stream import deadline_reports
from landcheck.streaming.flagged_stream import flag_stream
from landcheck.streaming.verdict_stream import verdict_stream
from tests.helpers import DELIVERIES_SCHEMA, LINES_SCHEMA, MANIFESTS_SCHEMA, as_multiset, contract_body, write_folder


def _split(spark, src: str, dest: str, parts: int, order_col: str):
    """Copy a table as ``parts`` files so a stream sees it arrive over several batches."""
    df = spark.read.parquet(src).withColumn("_part", F.pmod(F.xxhash64(order_col), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(dest)


def test_verdict_stream_equals_batch_in_any_order(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    staged = str(tmp_path / "in")
    # lines arrive first and in several files; deliveries and manifests later
    _split(spark, table_path(src, "delivery_lines"), staged + "/lines", 3, "line_id")
    _split(spark, table_path(src, "deliveries"), staged + "/deliveries", 2, "delivery_id")
    _split(spark, table_path(src, "manifests"), staged + "/manifests", 2, "tag_path")
    state = str(tmp_path / "state")
    got = verdict_stream(
        spark,
        staged + "/lines",
        staged + "/deliveries",
        staged + "/manifests",
        read_table(spark, src, "contracts"),
        state,
        max_files=1,
    )
    want = delivery_verdict(read_tables(spark, src))
    assert as_multiset(got.collect()) == as_multiset(want.collect())
    again = verdict_stream(
        spark,
        staged + "/lines",
        staged + "/deliveries",
        staged + "/manifests",
        read_table(spark, src, "contracts"),
        state,
        max_files=1,
    )
    assert as_multiset(again.collect()) == as_multiset(want.collect())


def test_lines_of_one_file_are_shared_among_tasks(spark, tmp_path, monkeypatch):
    folder, tasks, plain = str(tmp_path / "intake"), [], verdicts.data_rows
    body = contract_body([{"name": "Code", "type": "STRING"}], ["Code"])
    lines = ["Code", *(f"A{i}" for i in range(1000))]
    write_folder(spark, folder, [(1, body)], [{"id": 1, "data": "/in/f.csv", "tag": "/in/f.tag"}], {1: lines}, [("/in/f.tag", "f.csv|1000", 0)])
    one_file = spark.read.parquet(table_path(folder, "delivery_lines")).coalesce(1)
    one_file.write.parquet(str(tmp_path / "lines.parquet"))

    def data_rows(lines):
        tasks.append(lines.select(F.spark_partition_id()).distinct().count())
        return plain(lines)

    monkeypatch.setattr(verdicts, "data_rows", data_rows)
    paths = [str(tmp_path / "lines.parquet"), table_path(folder, "deliveries"), table_path(folder, "manifests")]
    found = verdict_stream(spark, *paths, read_table(spark, folder, "contracts"), str(tmp_path / "state")).collect()
    assert [(r["actual_count"], r["distinct_keys"], r["return_code"]) for r in found] == [(1000, 1000, 0)]
    assert len(tasks) == 1 and tasks[0] > 1


def test_held_lines_come_out_once_their_delivery_is_known(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    lookup, state = str(tmp_path / "lookup"), str(tmp_path / "state")
    lines = str(tmp_path / "lines")
    deliveries = read_table(spark, src, "deliveries")
    _split(spark, table_path(src, "delivery_lines"), lines, 1, "line_id")
    read_table(spark, src, "contracts").write.parquet(table_path(lookup, "contracts"))
    want = contract_flag(read_tables(spark, src)).collect()
    for rest in (2, 1):
        deliveries.where(F.col("delivery_id") % 3 >= rest).write.mode("overwrite").parquet(table_path(lookup, "deliveries"))
        assert 0 < flag_stream(spark, lines, lookup, state).count() < len(want)
    deliveries.write.mode("overwrite").parquet(table_path(lookup, "deliveries"))
    assert as_multiset(flag_stream(spark, lines, lookup, state).collect()) == as_multiset(want)
    # A later batch does not write released lines again.
    spark.read.parquet(lines).limit(0).write.mode("append").parquet(lines)
    assert as_multiset(flag_stream(spark, lines, lookup, state).collect()) == as_multiset(want)


def test_flag_stream_equals_batch_and_writes_each_line_once(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    staged = str(tmp_path / "lines")
    _split(spark, table_path(src, "delivery_lines"), staged, 4, "line_id")
    state = str(tmp_path / "state")
    got = flag_stream(spark, staged, src, state, max_files=1)
    want = contract_flag(read_tables(spark, src))
    assert as_multiset(got.collect()) == as_multiset(want.collect())
    again = flag_stream(spark, staged, src, state, max_files=1)
    assert again.count() == want.count()


NOON = dt.datetime(2026, 3, 2, 12)  # when files of 1 March are due


@pytest.mark.parametrize("together", [True, False])
def test_incomplete_deliveries_are_reported_once_at_their_deadline(spark, tmp_path, together):
    """All rows are made up.  Each delivery has two lines, except 8 with none."""
    minute = dt.timedelta(minutes=1)
    deliveries = [  # id, feed, tag, arrival, business day in March
        (1, 1, "complete", NOON - 9 * minute, 1),
        (2, 1, "late tag", NOON - 8 * minute, 1),
        (3, 1, "wrong count", NOON - 7 * minute, 1),
        (4, 1, None, NOON, 1),
        (5, 1, None, NOON + minute, 1),  # itself late
        (6, 2, None, NOON - 6 * minute, 1),  # its feed has no deadline
        (7, 1, "late tag", NOON - 5 * minute, 2),  # due a day later, when the tag file is there
        (8, 1, "empty", NOON - 5 * minute, 1),
        (9, 1, None, NOON - 4 * minute, 3),  # due with the last event, so not over
        (10, 1, "rewritten", NOON - 3 * minute, 1),
    ]
    manifests = [
        ("complete", "x.csv|2", NOON - 20 * minute),
        ("complete", "x.csv|7", NOON + minute),
        ("late tag", "x.csv|2", NOON + minute),
        ("wrong count", "x.csv|3", NOON),
        ("empty", "x.csv|0", NOON - minute),
        ("rewritten", "x.csv|2", NOON - 2 * minute),
        ("rewritten", "x.csv", NOON - minute),
        ("no data", "x.csv|1", NOON + 48 * 60 * minute),
    ]
    deadlines = spark.createDataFrame([(1, 12)], "feed_id BIGINT, due_hours INT")
    stop = [NOON + 72 * 60 * minute] if together else [NOON - 5 * minute, NOON, NOON + 2 * minute, NOON + 72 * 60 * minute]
    reported, before = [], dt.datetime(2000, 1, 1)
    for now in stop:
        new = [x for x in deliveries if before < x[3] <= now]
        rows = {
            "lines": ([(k, x[0], "f", "p", k, "a,1") for x in new if x[0] != 8 for k in (1, 2, 3)], LINES_SCHEMA),
            "deliveries": ([(x[0], x[1], 1, "x.csv", x[2], dt.date(2026, 3, x[4]), x[3], None) for x in new], DELIVERIES_SCHEMA),
            "manifests": ([x for x in manifests if before < x[2] <= now], MANIFESTS_SCHEMA),
        }
        for name, (values, schema) in rows.items():
            spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        paths = [str(tmp_path / x) for x in ("lines", "deliveries", "manifests")]
        reported.append(sorted((r["delivery_id"], r["actual_count"], r["declared_count"]) for r in deadline_reports(spark, *paths, deadlines, str(tmp_path / "state")).collect()))
        before = now
    want = [(2, 2, None), (3, 2, 3), (4, 2, None), (10, 2, None)]
    assert reported == ([want] if together else [[], [], want, want])
    reports = deadline_reports(spark, *paths, deadlines, str(tmp_path / "state"))
    assert sorted(r["delivery_id"] for r in reports.collect()) == [x[0] for x in want]
    assert {r["due_at"] for r in reports.collect()} == {NOON}
