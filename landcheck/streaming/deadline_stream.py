"""Reports of deliveries that are still incomplete when their deadline passes.

Deliveries, their lines and their tag files are read as three streams.  Time is what
the files themselves say: the latest arrival or tag file time read so far.  Two
stateful steps follow each other:

1. per delivery: lines are counted, and a timer is set for the due time;
2. per tag file: captures are kept.  When a timer goes off, the delivery's count is
   compared with the one declared last before the due time.

So a report comes with the batch in which the deadline passes.  Both states and the
files already read are part of the stream's checkpoint: a restarted job goes on where
it stopped and neither loses nor repeats a report.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from landcheck.sources.manifests import declaration
from landcheck.streaming.sources import data_rows, stream_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EVENTS = "tag STRING, delivery_id BIGINT, feed_id BIGINT, due BIGINT, modified BIGINT, number BIGINT"
REPORTS = "delivery_id BIGINT, feed_id BIGINT, due BIGINT, actual_count BIGINT, declared_count BIGINT"


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _micros(time: Column) -> Column:
    """A time as stored, without a time zone, in microseconds."""
    return F.timestamp_diff("MICROSECOND", _epoch(), time.cast("timestamp_ntz"))


def _line_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each delivery within a batch, so that a huge file sends few rows to its state."""
    for batch in batches:
        counts = pc.value_counts(batch.column("delivery_id"))
        yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts").cast(pa.int64())], ["delivery_id", "number"])


class Deadlines(StatefulProcessor):
    """Counts a delivery's lines until its due time; rows about tag files pass through."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.lines = handle.getValueState("lines", "number BIGINT")
        # A delivery that was reported or came too late stays here, so that reading it again changes nothing.
        self.delivery = handle.getValueState("delivery", "tag STRING, feed_id BIGINT, due BIGINT")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        number = 0
        for frame in rows:
            frame = frame.drop(columns="owner")
            if key[0].startswith("t"):
                yield frame
                continue
            found = frame[frame["due"].notna()]
            number += int(frame.loc[frame["due"].isna(), "number"].sum())
            if len(found) and not self.delivery.exists():
                first = found.iloc[0]
                self.delivery.update((first["tag"], int(first["feed_id"]), int(first["due"])))
                if first["modified"] <= first["due"]:
                    # Timers count in milliseconds and go off when that time is reached, not passed.
                    self.handle.registerTimer(int(first["due"]) // 1000 + 1)
        if number:
            self.lines.update((number + (self.lines.get()[0] if self.lines.exists() else 0),))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        tag, feed_id, due = self.delivery.get()
        number = self.lines.get()[0] if self.lines.exists() else 0
        columns = {"tag": [tag], "delivery_id": [int(key[0][1:])], "feed_id": [feed_id], "due": [due], "modified": [None], "number": [number]}
        yield pd.DataFrame(columns)


class Declarations(StatefulProcessor):
    """Keeps the captures of a tag file and answers for deliveries that are due."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.captures = handle.getListState("captures", "modified BIGINT, number BIGINT")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(rows)).astype({x: "Int64" for x in ("delivery_id", "feed_id", "due", "modified", "number")})
        new = rows[rows["delivery_id"].isna()]
        if len(new):
            self.captures.appendList([(int(m), None if n is pd.NA else int(n)) for m, n in zip(new["modified"], new["number"])])
        due = rows[rows["delivery_id"].notna()]
        if not len(due):
            return
        captures, found = list(self.captures.get()), []
        for row in due.itertuples():
            declared = max((x for x in captures if x[0] <= row.due), key=lambda x: x[0], default=(None, None))[1]
            if declared != row.number:
                found.append((row.delivery_id, row.feed_id, row.due, row.number, declared))
        names = ["delivery_id", "feed_id", "due", "actual_count", "declared_count"]
        yield pd.DataFrame(found, columns=names).astype("Int64")


def deadline_reports(
    spark: SparkSession, lines: str, deliveries: str, manifests: str, deadlines: DataFrame, state: str, max_files: int | None = None
) -> DataFrame:
    """Read everything that has arrived and return all reports made so far, one per delivery.

    ``lines``, ``deliveries`` and ``manifests`` are folders of Parquet files that may
    still grow, ``deadlines`` gives the ``due_hours`` of each ``feed_id``.  A delivery is
    due so many hours after the midnight that ends its business date.  It is reported
    if it arrived by then, but no tag file of that time declared its number of lines.
    ``state`` is the folder of the job's checkpoint and reports.
    """
    due = F.date_add("business_date", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("due_hours"))
    nothing = F.lit(None).cast("long")
    arrived = stream_table(spark, deliveries, max_files).join(deadlines.select("feed_id", "due_hours"), "feed_id", "left").select(
        F.concat(F.lit("d"), "delivery_id").alias("owner"),
        F.coalesce(F.concat(F.lit("t"), "tag_path"), F.concat(F.lit("d"), "delivery_id")).alias("tag"),
        "delivery_id",
        "feed_id",
        _micros(due).alias("due"),
        _micros(F.col("arrived_at")).alias("modified"),
        nothing.alias("number"),
    )
    tag = F.concat(F.lit("t"), "tag_path")
    captured = stream_table(spark, manifests, max_files).select(
        tag.alias("owner"),
        tag.alias("tag"),
        nothing.alias("delivery_id"),
        nothing.alias("feed_id"),
        nothing.alias("due"),
        _micros(F.col("modified_at")).alias("modified"),
        declaration(F.col("body"))["count"].alias("number"),
    )
    counted = data_rows(stream_table(spark, lines, max_files)).select("delivery_id")
    counted = counted.mapInArrow(_line_counts, "delivery_id BIGINT, number BIGINT").select(F.concat(F.lit("d"), "delivery_id").alias("owner"), "delivery_id", "number")
    events = arrived.unionByName(captured).unionByName(counted, allowMissingColumns=True)
    timed = events.withColumn("at", F.timestamp_micros("modified")).withWatermark("at", "0 seconds").drop("at")

    reports = (
        timed.groupBy("owner").transformWithStateInPandas(Deadlines(), EVENTS, "Append", "EventTime")
        .groupBy("tag").transformWithStateInPandas(Declarations(), REPORTS, "Append", "None")
    )
    writer = reports.writeStream.format("parquet").option("path", f"{state}/reports").option("checkpointLocation", f"{state}/checkpoint")
    # Timers need this state store; the stream takes the setting over when it starts.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    found = spark.read.schema(REPORTS).parquet(f"{state}/reports")
    due_at = F.timestamp_add("MICROSECOND", F.col("due"), _epoch())
    return found.select("delivery_id", "feed_id", due_at.alias("due_at"), "actual_count", "declared_count")
