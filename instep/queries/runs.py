"""Reports on the run log and the batch control table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from instep.operators import runs, schedules, windows
from instep.queries.inputs import INVOICE_BATCH, INVOICES, invoice_changes, read_input
from instep.sources.store import Store

NEXT_START = datetime(2024, 3, 5, 6, tzinfo=timezone.utc)


def _read_log_and_control(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, folder, "run_log"), read_input(
        spark, folder, "batch_control"
    )


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and task counts of every batch run."""
    return runs.run_ledger(read_input(spark, folder, "run_log"))


def task_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status, duration and failure count of each task in each run."""
    return runs.task_ledger(read_input(spark, folder, "run_log"))


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's latest run and its status."""
    return runs.get_latest_runs(read_input(spark, folder, "run_log"))


def batch_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and statuses used to check each run's start preconditions."""
    return runs.compute_run_preconditions(*_read_log_and_control(spark, folder))


def delta_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's delta window, from the previous successful start (less lag) to its own."""
    return windows.build_delta_windows(*_read_log_and_control(spark, folder))


def delta_window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invoice changes in each window and the late-arriving rows it missed."""
    successful_windows = windows.get_successful_windows(
        read_input(spark, folder, "run_log"), INVOICE_BATCH
    )
    coverage = windows.compute_window_coverage(
        invoice_changes(spark, folder), INVOICES, successful_windows
    )
    return coverage.withColumnRenamed("changed_keys", "changed_invoices")


def replay_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's next window; a pending ad hoc replay overrides the regular window."""
    return windows.resolve_replay_windows(
        *_read_log_and_control(spark, folder), NEXT_START
    )


def extract_start_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start point of each batch's next extract."""
    run_log, batch_control = _read_log_and_control(spark, folder)
    return schedules.get_extract_start_points(batch_control, run_log)


def due_sync_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mode, window, filter and columns of each batch's due downstream sync tasks."""
    return schedules.get_due_sync_tasks(read_input(spark, folder, "batch_control"))


def stamp_active_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Update the active schedules in a stored table with their batch's latest run id."""
    run_log, batch_control = _read_log_and_control(spark, folder)
    table = Store.scratch(spark, "schedules").table("control", "schedules")
    table.replace(schedules.list_schedules(batch_control))
    table.replace(schedules.with_latest_run(table.read(), run_log))
    return table.read().drop("schedule_name")


def search_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1,000 error log entries for the downstream sync batches."""
    run_log = read_input(spark, folder, "run_log")
    error_entries = runs.search_run_log(
        run_log, name_part="DOWNSTREAM_SYNC", level="ERROR", limit=1000
    )
    return error_entries.select(
        "log_id", "line_no", *runs.RUN_KEYS, "task_name", "logged_at", "message"
    )
