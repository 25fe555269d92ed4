"""Exact and approximate reports on the change history of journal lines and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from instep.operators import estimates, history
from instep.queries.inputs import (
    INVOICES,
    JOURNAL_LINES,
    invoice_changes,
    read_journal_changes,
)


def distinct_delivered_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct journal line version with its delivery count and first and last run."""
    versions = history.deduplicate_versions(
        read_journal_changes(spark, folder), JOURNAL_LINES
    )
    delivery_columns = ["times_sent", "first_run_id", "last_run_id"]
    return versions.select(
        "first_record_id", *JOURNAL_LINES.keys, "last_update_date", *delivery_columns
    )


def version_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return SCD Type 2 validity intervals for each invoice's customer, amount and status."""
    tracked_columns = ["customer_id", "invoice_amount", "status"]
    return history.build_version_intervals(
        invoice_changes(spark, folder), INVOICES, tracked_columns
    )


def merge_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-run merge statistics for the current journal lines table."""
    return history.merge_statistics(read_journal_changes(spark, folder), JOURNAL_LINES)


def stale_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the journal lines that a late-arriving delivery overwrote with older data."""
    return history.find_stale_rows(read_journal_changes(spark, folder), JOURNAL_LINES)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the per-run and cumulative counts of distinct journal line keys."""
    return estimates.estimate_distinct_keys(
        read_journal_changes(spark, folder), JOURNAL_LINES
    )


def approx_replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate replication lag quantiles for the journal changes in each run."""
    return estimates.estimate_replication_lag(
        read_journal_changes(spark, folder), JOURNAL_LINES
    )


def approx_hot_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which journals account for at least 1% of all change records."""
    return estimates.find_heavy_hitters(
        read_journal_changes(spark, folder), "je_header_id", share=0.01
    )
