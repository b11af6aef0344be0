"""The file integrity verdict maintained by one stream over lines, deliveries and manifests.

The three tables are read as streams and combined into one stream of tagged
rows, so each micro-batch is handled in order with no race between sources.
For every batch:

1. new deliveries and manifest captures are landed under the batch id;
2. data lines whose delivery is known are judged and reduced to partial counts
   per delivery and key tuple; lines of unknown deliveries are held as pending
   and retried with every later batch;
3. deliveries touched by the batch (new, with new lines, or whose tag file
   changed) are re-judged from all partial counts so far and upserted into the
   verdict table, written as a new version under the batch id.

Everything a batch writes lives in folders named by its id and is overwritten
on replay, and Spark's checkpoint replays an unfinished batch with the same
rows, so a restart never loses or doubles a row.  When all input has been
consumed the latest verdict version equals the batch job over the same input,
whatever the arrival order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landcheck.operators.contracts import contract_specs
from landcheck.operators.rows import attach_contracts, evaluate_lines
from landcheck.operators.verdict import verdict_from_inputs, verdict_inputs_from
from landcheck.session import work_dir
from landcheck.sources.tables import IntakeTables, read_table, table_path
from landcheck.streaming.sources import (
    batch_ids,
    batch_path,
    data_rows,
    latest_batch,
    read_batches,
    run_available,
    stream_table,
    write_batch,
)

DELIVERY_COLUMNS = [
    "delivery_id",
    "feed_id",
    "contract_id",
    "data_path",
    "tag_path",
    "business_date",
    "arrived_at",
    "replaces_delivery_id",
]
DELIVERY_SCHEMA = (
    "delivery_id BIGINT, feed_id BIGINT, contract_id BIGINT, data_path STRING, tag_path STRING, "
    "business_date DATE, arrived_at TIMESTAMP, replaces_delivery_id BIGINT"
)
MANIFEST_SCHEMA = "tag_path STRING, body STRING, modified_at TIMESTAMP"
PENDING_SCHEMA = "delivery_id BIGINT, line_no INT, line STRING"
PARTIAL_SCHEMA = (
    "delivery_id BIGINT, key ARRAY<STRING>, n BIGINT, accepted INT, malformed BIGINT, "
    "dirty BIGINT, short BIGINT, long BIGINT"
)
VERDICT_SCHEMA = (
    "delivery_id BIGINT, actual_name STRING, declared_name STRING, actual_count BIGINT, "
    "declared_count BIGINT, distinct_keys BIGINT, malformed_rows BIGINT, return_code INT"
)


def _envelope(lines: DataFrame, deliveries: DataFrame, manifests: DataFrame) -> DataFrame:
    tagged_lines = lines.select(
        F.lit("line").alias("kind"), "delivery_id", "line_no", "line"
    )
    tagged_deliveries = deliveries.select(F.lit("delivery").alias("kind"), *DELIVERY_COLUMNS)
    tagged_manifests = manifests.select(
        F.lit("manifest").alias("kind"), "tag_path", F.col("body").alias("manifest_body"), "modified_at"
    )
    return tagged_lines.unionByName(tagged_deliveries, allowMissingColumns=True).unionByName(
        tagged_manifests, allowMissingColumns=True
    )


def _partials(judged: DataFrame) -> DataFrame:
    return judged.groupBy("delivery_id", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("accepted").cast("int")).alias("accepted"),
        F.sum(F.col("malformed").cast("int")).cast("long").alias("malformed"),
        F.sum(F.col("dirty").cast("int")).cast("long").alias("dirty"),
        F.count_if(F.col("shape") == "short").alias("short"),
        F.count_if(F.col("shape") == "long").alias("long"),
    )


def _metrics(partials: DataFrame) -> DataFrame:
    per_key = partials.groupBy("delivery_id", "key").agg(
        F.sum("n").alias("n"),
        F.max("accepted").alias("accepted"),
        F.sum("malformed").alias("malformed"),
        F.sum("dirty").alias("dirty"),
        F.sum("short").alias("short"),
        F.sum("long").alias("long"),
    )
    ok = F.max("accepted") == 1
    return per_key.groupBy("delivery_id").agg(
        F.sum("n").alias("actual_count"),
        F.when(ok, F.count(F.lit(1))).alias("distinct_keys"),
        F.when(ok, F.sum("malformed")).alias("malformed_rows"),
        F.when(ok, F.sum("dirty")).alias("dirty_rows"),
        F.when(ok, F.sum("short")).alias("short_rows"),
        F.when(ok, F.sum("long")).alias("long_rows"),
    )


def verdict_stream(
    spark: SparkSession,
    lines_path: str,
    deliveries_path: str,
    manifests_path: str,
    contracts: DataFrame,
    state: str,
    max_files: int | None = None,
) -> DataFrame:
    """Consume all available input and return the current verdict table."""
    stream = _envelope(
        stream_table(spark, lines_path, max_files),
        stream_table(spark, deliveries_path, max_files),
        stream_table(spark, manifests_path, max_files),
    )
    specs = contract_specs(contracts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Every step reads the kept rows again, so a large file must not be one task's share.
        batch = batch.hint("rebalance").persist()
        new_deliveries = batch.where(F.col("kind") == "delivery").select(*DELIVERY_COLUMNS)
        new_manifests = batch.where(F.col("kind") == "manifest").select(
            "tag_path", F.col("manifest_body").alias("body"), "modified_at"
        )
        write_batch(new_deliveries, state, "deliveries", batch_id)
        write_batch(new_manifests, state, "manifests", batch_id)
        deliveries = read_batches(spark, state, "deliveries", DELIVERY_SCHEMA, upto=batch_id)
        manifests = read_batches(spark, state, "manifests", MANIFEST_SCHEMA, upto=batch_id)

        held = latest_batch(spark, state, "pending", PENDING_SCHEMA, below=batch_id)
        todo = data_rows(batch.where(F.col("kind") == "line")).unionByName(held)
        known = deliveries.select("delivery_id")
        ready = todo.join(known, "delivery_id", "left_semi")
        write_batch(todo.join(known, "delivery_id", "left_anti"), state, "pending", batch_id)
        judged = evaluate_lines(attach_contracts(ready, deliveries, specs))
        write_batch(_partials(judged), state, "partials", batch_id)

        touched_tags = new_manifests.select("tag_path").distinct()
        affected = (
            new_deliveries.select("delivery_id")
            .unionByName(ready.select("delivery_id"))
            .unionByName(deliveries.join(touched_tags, "tag_path", "left_semi").select("delivery_id"))
            .distinct()
        )
        partials = read_batches(spark, state, "partials", PARTIAL_SCHEMA, upto=batch_id).join(
            affected, "delivery_id", "left_semi"
        )
        t = IntakeTables(
            feeds=None,
            contracts=contracts,
            deliveries=deliveries.join(affected, "delivery_id", "left_semi"),
            delivery_lines=None,
            manifests=manifests,
        )
        fresh = verdict_from_inputs(verdict_inputs_from(t, _metrics(partials)), strict=True)
        earlier = batch_ids(spark, state, "verdicts", below=batch_id)
        if earlier:
            old = spark.read.schema(VERDICT_SCHEMA).parquet(batch_path(state, "verdicts", earlier[-1]))
            fresh = old.join(affected, "delivery_id", "left_anti").unionByName(fresh)
        write_batch(fresh, state, "verdicts", batch_id)
        batch.unpersist()

    run_available(stream, handle, f"{state}/checkpoint")
    done = batch_ids(spark, state, "verdicts")
    if not done:
        return spark.createDataFrame([], VERDICT_SCHEMA)
    return spark.read.schema(VERDICT_SCHEMA).parquet(batch_path(state, "verdicts", done[-1]))


def streamed_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the intake folder, produced by the streaming job."""
    state = work_dir(spark, tables_dir, "verdict_stream")
    return verdict_stream(
        spark,
        table_path(tables_dir, "delivery_lines"),
        table_path(tables_dir, "deliveries"),
        table_path(tables_dir, "manifests"),
        read_table(spark, tables_dir, "contracts"),
        state,
    )
