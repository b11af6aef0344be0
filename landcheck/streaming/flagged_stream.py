"""Flagging delivered rows continuously as lines arrive.

``delivery_lines`` is read as a stream; deliveries and contracts are looked up
as they stand at each micro-batch.  Each batch writes its flagged rows to its
own output folder (rewritten if the batch is replayed), so every line is
written exactly once.  A line whose delivery is not known yet is held in a
pending set, never dropped.  Held lines are retried with every later batch and at
the end of every run, so they come out once their delivery is known even when no
new lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landcheck.operators.contracts import contract_specs
from landcheck.operators.rows import attach_contracts, evaluate_lines, flagged_rows
from landcheck.session import work_dir
from landcheck.sources.tables import read_table, table_path
from landcheck.streaming.sources import (
    batch_ids,
    data_rows,
    latest_batch,
    read_batches,
    run_available,
    stream_table,
    write_batch,
)

PENDING_SCHEMA = "delivery_id BIGINT, line_no INT, line STRING"
FLAGGED_SCHEMA = "delivery_id BIGINT, line_no INT, values ARRAY<STRING>, dirty_flag INT"


def flag_stream(spark: SparkSession, lines_path: str, lookup_dir: str, state: str, max_files: int | None = None) -> DataFrame:
    """Run the stream over everything available and return all flagged rows written so far."""
    lines = stream_table(spark, lines_path, max_files)

    def flagged(todo: DataFrame, deliveries: DataFrame) -> DataFrame:
        specs = contract_specs(read_table(spark, lookup_dir, "contracts"))
        return flagged_rows(evaluate_lines(attach_contracts(todo, deliveries, specs).where("n_columns IS NOT NULL")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        held = latest_batch(spark, state, "pending", PENDING_SCHEMA, below=batch_id)
        released = latest_batch(spark, state, "released", FLAGGED_SCHEMA, below=batch_id).select("delivery_id")
        todo = data_rows(batch).unionByName(held.join(released, "delivery_id", "left_anti"))
        deliveries = read_table(spark, lookup_dir, "deliveries")
        write_batch(flagged(todo, deliveries), state, "flagged", batch_id)
        write_batch(todo.join(deliveries, "delivery_id", "left_anti"), state, "pending", batch_id)

    run_available(lines, handle, f"{state}/checkpoint")
    # A run that ends with lines held by its last batch releases those whose delivery is known by now.
    # All lines of a delivery are held together, so a later batch leaves released deliveries out.
    last = batch_ids(spark, state, "pending")[-1:]
    for batch_id in last:
        held = latest_batch(spark, state, "pending", PENDING_SCHEMA, below=batch_id + 1)
        if not held.isEmpty():
            write_batch(flagged(held, read_table(spark, lookup_dir, "deliveries")), state, "released", batch_id)
    written = read_batches(spark, state, "flagged", FLAGGED_SCHEMA)
    return written.unionByName(read_batches(spark, state, "released", FLAGGED_SCHEMA))


def streamed_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged rows of the intake folder, produced by the streaming job."""
    state = work_dir(spark, tables_dir, "flagged_stream")
    return flag_stream(spark, table_path(tables_dir, "delivery_lines"), tables_dir, state).select(
        "delivery_id", "line_no", "values", "dirty_flag"
    )
