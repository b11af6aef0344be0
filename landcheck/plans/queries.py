"""Named queries over an intake folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the intake tables as Parquet (see ``landcheck.sources.tables``).
Queries that write output put it under the session's shared checkpoint folder,
in a folder specific to the input (see ``landcheck.session.work_dir``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from landcheck.operators import (
    changed_ranges,
    checks,
    contracts,
    drift,
    history,
    key_search,
    key_sketches,
    keys,
    lateness,
    pairing,
    parity,
    proposals,
    redelivery,
    releases,
    reports,
    rows,
    verdict,
)
from landcheck.plans import incremental, jobs
from landcheck.session import materialize, work_dir
from landcheck.sinks import flagged, tables
from landcheck.sources.lines import csv_field_split
from landcheck.sources.manifests import manifest_scan
from landcheck.sources.tables import read_table, read_tables


def contract_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.contract_check(read_tables(spark, tables_dir).contracts)


def contract_column_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.contract_columns(read_tables(spark, tables_dir).contracts)


def manifest_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_scan(read_tables(spark, tables_dir).manifests)


def delivery_manifest_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairing.delivery_pairing(read_tables(spark, tables_dir))


def manifest_fault_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairing.manifest_faults(read_tables(spark, tables_dir))


def field_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_field_split(read_tables(spark, tables_dir).delivery_lines)


def typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows.csv_typed_scan(read_tables(spark, tables_dir))


def corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows.csv_corrupt_records(read_tables(spark, tables_dir))


def mandatory_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows.mandatory_check(read_tables(spark, tables_dir))


def integer_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows.integer_check(read_tables(spark, tables_dir))


def date_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows.date_format_check(read_tables(spark, tables_dir))


def all_row_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows.row_violations(read_tables(spark, tables_dir))


def malformed_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows.dirty_flag(read_tables(spark, tables_dir))


def contract_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows.contract_flag(read_tables(spark, tables_dir))


def first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows.row_preview(read_tables(spark, tables_dir))


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.record_count_check(read_tables(spark, tables_dir))


def file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.file_name_check(read_tables(spark, tables_dir))


def primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.primary_key_check(read_tables(spark, tables_dir))


def malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.malformed_row_check(read_tables(spark, tables_dir))


def column_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.column_shape_check(read_tables(spark, tables_dir))


def field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.field_count_profile(read_tables(spark, tables_dir))


def estimated_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.approx_distinct_keys(read_tables(spark, tables_dir))


def strict_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts = verdict.delivery_verdict(read_tables(spark, tables_dir))
    return tables.write_table(verdicts, work_dir(spark, tables_dir, "verdicts"))


def lenient_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts = verdict.delivery_verdict_lenient(read_tables(spark, tables_dir))
    return tables.write_table(verdicts, work_dir(spark, tables_dir, "lenient_verdicts"))


def original_program_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parity.legacy_verdict(read_tables(spark, tables_dir))


def incremental_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = work_dir(spark, tables_dir, "verdict_state")
    return incremental.run_incremental_verdict(read_tables(spark, tables_dir), state)


def first_line_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.dedup_by_key(read_tables(spark, tables_dir))


def repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.duplicate_key_report(read_tables(spark, tables_dir))


def shared_keys_between_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.cross_delivery_key_overlap(read_tables(spark, tables_dir))


def resend_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery.dataset_diff(read_tables(spark, tables_dir))


def resend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery.redelivery_diff_summary(read_tables(spark, tables_dir))


def resend_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery.redelivery_chain_resolution(read_tables(spark, tables_dir))


def verdicts_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.verdict_summary_by_feed(read_tables(spark, tables_dir))


def violations_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.violation_summary_by_column(read_tables(spark, tables_dir))


def worst_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_violating_columns(read_tables(spark, tables_dir))


def dirty_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dirty_rate_by_feed(read_tables(spark, tables_dir))


def failure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feed_failure_trend(read_tables(spark, tables_dir))


def export_per_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    root = work_dir(spark, tables_dir, "delivery_export")
    rendered = flagged.rendered_rows(t, rows.checked_lines(t, accepted_only=True))
    return flagged.export_deliveries(rendered, checks.accepted_deliveries(t), root)


def csv_per_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    root = work_dir(spark, tables_dir, "flagged_csv")
    return flagged.write_contract_csv(t, rows.accepted_lines(t), root)


def typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    root = work_dir(spark, tables_dir, "typed_tables")
    return tables.write_typed_tables(t, rows.accepted_lines(t), root)


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    root = work_dir(spark, tables_dir, "quarantine")
    return tables.write_quarantine(rows.accepted_lines(t), root)


def feed_key_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    # Written once: the merge reads both the passing deliveries and the others.
    verdicts = materialize(verdict.delivery_verdict(t).select("delivery_id", "return_code"), "verdicts")
    passing = t.deliveries.join(verdicts.where("return_code = 0"), "delivery_id", "left_semi")
    arrivals = passing.select("delivery_id", "feed_id", "arrived_at")
    candidates = (
        rows.accepted_lines(replace(t, deliveries=passing))
        .join(arrivals, "delivery_id")
        .select("feed_id", "key", "delivery_id", "line_no", "line", "arrived_at")
    )
    root = work_dir(spark, tables_dir, "feed_keys")
    return tables.merge_feed_keys(candidates, root, verdicts.where("return_code IS DISTINCT FROM 0")).select(
        "feed_id", "key", "delivery_id", "line_no", "line"
    )


def field_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, tables_dir, "field_validation")
    return jobs.field_validation_job(read_tables(spark, tables_dir), root)


def delivery_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, tables_dir, "delivery_runs")
    return jobs.single_delivery_run(read_tables(spark, tables_dir), root)


def header_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.header_check(read_tables(spark, tables_dir))


def late_and_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return lateness.late_deliveries(t.feeds, read_table(spark, tables_dir, "arrival_deadlines"), t.deliveries)


def drifted_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.contract_drift(read_tables(spark, tables_dir))


def changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.key_changes(read_tables(spark, tables_dir))


def resolved_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.quarantine_resolutions(read_tables(spark, tables_dir))


def contract_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return proposals.proposed_columns(t.delivery_lines, t.contracts)


def key_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_search.proposed_keys(read_tables(spark, tables_dir))


def drifted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.value_drift(read_tables(spark, tables_dir))


def resend_usefulness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.resend_effects(read_tables(spark, tables_dir))


def released_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release(read_tables(spark, tables_dir), work_dir(spark, tables_dir, "released_rows"))


def resend_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changed_ranges.changed_ranges(read_tables(spark, tables_dir))


def estimated_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_sketches.repeated_key_estimates(read_tables(spark, tables_dir), work_dir(spark, tables_dir, "key_sketches"))
