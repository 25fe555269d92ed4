"""Reports on the append-only run log.

Rows without a task name are batch-level entries. A run is a (batch name, run id) pair with at
least one such entry. Duplicate log rows never affect results. All data is aggregated before the
shuffle, so a high-volume batch does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.flags import (
    FAILED,
    IN_PROGRESS,
    SUCCESS,
    is_true,
    normalize_status,
)
from instep.functions.times import subtract_minutes, whole_seconds_between
from instep.operators.lookups import join_lookup
from instep.operators.ranking import get_top_rows

RUN_KEYS = ("batch_name", "batch_run_id")

# Sentinel status for a missing run in precondition checks. It sorts below every real status.
DEFAULT_STATUS = "A"

RUN_TIME_LIMIT_MINUTES = 60


def latest_log_entry() -> Column:
    """Aggregate to the latest log entry, by timestamp and then id, with its status normalized."""
    status = normalize_status(F.col("status")).alias("status")
    return F.max(F.struct("logged_at", "log_id", "batch_run_id", status))


def get_run_states(log: DataFrame) -> DataFrame:
    """Return one row per run with ``started_at`` and its latest batch-level entry as ``last``."""
    batch_entries = log.filter(F.col("task_name").isNull())
    return batch_entries.groupBy(*RUN_KEYS).agg(
        F.min("logged_at").alias("started_at"), latest_log_entry().alias("last")
    )


def combine_run_states(earlier_states: DataFrame, later_states: DataFrame) -> DataFrame:
    """Merge the :func:`get_run_states` results of two possibly overlapping log segments."""
    grouped = earlier_states.unionByName(later_states).groupBy(*RUN_KEYS)
    return grouped.agg(
        F.min("started_at").alias("started_at"), F.max("last").alias("last")
    )


def get_successful_runs(log: DataFrame) -> DataFrame:
    """Return the successful runs with their start times."""
    return get_run_states(log).filter(F.col("last.status") == SUCCESS).drop("last")


def get_latest_runs(log: DataFrame) -> DataFrame:
    """Return the run id, status and timestamp of each batch's latest batch-level entry."""
    latest = (
        log.filter(F.col("task_name").isNull())
        .groupBy("batch_name")
        .agg(latest_log_entry().alias("e"))
    )
    return latest.select("batch_name", "e.batch_run_id", "e.status", "e.logged_at")


def run_ledger(log: DataFrame) -> DataFrame:
    """Summarize each run's status, start and end times, attempts, task outcomes and last error."""
    status = normalize_status(F.col("status"))
    is_batch_level = F.col("task_name").isNull()
    error = F.when(status == FAILED, F.struct("logged_at", "log_id", "message"))
    # Each run start gets its own group, which deduplicates start entries at no extra cost.
    start_id = F.when(is_batch_level & (status == IN_PROGRESS), F.col("log_id"))
    tasks = log.groupBy(*RUN_KEYS, "task_name", start_id.alias("start_id")).agg(
        latest_log_entry().alias("last"),
        F.min("logged_at").alias("first_logged_at"),
        F.max(error).alias("error"),
    )
    runs = tasks.groupBy(*RUN_KEYS).agg(
        F.max(F.when(is_batch_level, F.col("last"))).alias("run"),
        F.min(F.when(is_batch_level, F.col("first_logged_at"))).alias("started_at"),
        F.count("start_id").alias("attempts"),
        F.count_if(~is_batch_level & (F.col("last.status") == SUCCESS)).alias(
            "tasks_succeeded"
        ),
        F.count_if(~is_batch_level & (F.col("last.status") == FAILED)).alias(
            "tasks_failed"
        ),
        F.max("error").alias("error"),
    )
    run_status = F.col("run.status")
    return runs.filter(F.col("run").isNotNull()).select(
        *RUN_KEYS,
        run_status.alias("run_status"),
        "started_at",
        F.when(run_status.isin(SUCCESS, FAILED), F.col("run.logged_at")).alias(
            "ended_at"
        ),
        "attempts",
        "tasks_succeeded",
        "tasks_failed",
        F.replace("error.message", F.lit("\n")).alias("last_error"),
    )


def task_ledger(log: DataFrame) -> DataFrame:
    """Summarize each task of each run: latest status, timing and message, and failure count."""
    status = normalize_status(F.col("status"))
    entry = F.struct(
        "logged_at", "log_id", status.alias("status"), "started_at", "message"
    )
    failure_count = F.count_distinct(F.when(status == FAILED, F.col("log_id")))
    tasks = log.filter(F.col("task_name").isNotNull()).groupBy(*RUN_KEYS, "task_name")
    return tasks.agg(
        F.max(entry).alias("last"), failure_count.alias("failures")
    ).select(
        *RUN_KEYS,
        "task_name",
        F.col("last.status").alias("task_status"),
        "last.started_at",
        "last.logged_at",
        whole_seconds_between("last.started_at", "last.logged_at").alias("seconds"),
        "failures",
        "last.message",
    )


def compute_run_preconditions(log: DataFrame, control: DataFrame) -> DataFrame:
    """Compute the counts and statuses that determine whether each run may start.

    They are derived from two log entries: the latest for the run and the latest for its batch. If
    these are the same entry, it counts twice towards ``in_progress_count``.
    """
    active_tasks = F.filter("sync_tasks", lambda task: task["skip_task"] == "N")
    task_names = F.array_distinct(F.array_compact(active_tasks["task_name"]))
    task_counts = control.select(
        "batch_name", F.array_size(task_names).alias("task_count")
    )
    runs = get_run_states(log)
    batches = runs.groupBy("batch_name").agg(F.max("last").alias("batch_last"))

    run_status = F.col("last.status")
    batch_status = F.col("batch_last.status")
    other_status = F.when(
        F.col("batch_last.batch_run_id") != F.col("batch_run_id"), batch_status
    )

    def flag_in_progress(status: Column) -> Column:
        return is_true(status == IN_PROGRESS).cast("long")

    return join_lookup(
        runs, batches.join(task_counts, "batch_name", "left"), ["batch_name"]
    ).select(
        *RUN_KEYS,
        (flag_in_progress(run_status) + flag_in_progress(batch_status)).alias(
            "in_progress_count"
        ),
        flag_in_progress(other_status).alias("other_in_progress_count"),
        F.greatest(run_status, F.lit(DEFAULT_STATUS)).alias("run_status"),
        F.greatest(other_status, F.lit(DEFAULT_STATUS)).alias("other_status"),
        F.coalesce("task_count", F.lit(0)).cast("long").alias("task_count"),
    )


def summarize_batch_health(
    states: DataFrame, limit_minutes: int = RUN_TIME_LIMIT_MINUTES
) -> DataFrame:
    """Summarize :func:`get_run_states` per batch: latest status and failed, open, overrun counts."""
    status = F.col("last.status")
    exceeds_limit = subtract_minutes("last.logged_at", F.lit(limit_minutes)) > F.col(
        "started_at"
    )
    return states.groupBy("batch_name").agg(
        F.max("last")["batch_run_id"].alias("latest_run_id"),
        F.max("last")["status"].alias("latest_status"),
        F.count("*").alias("run_count"),
        F.count_if(status == FAILED).alias("failed_runs"),
        F.count_if(status == IN_PROGRESS).alias("open_runs"),
        F.count_if(status.isin(SUCCESS, FAILED) & exceeds_limit).alias("overrun_runs"),
    )


def search_run_log(
    log: DataFrame,
    name_part: str | None = None,
    level: str | None = None,
    run_ids: Sequence[int] | None = None,
    limit: int = 1000,
) -> DataFrame:
    """Return the latest log entries that match all given filters, numbered in ``line_no``."""
    if name_part is not None:
        log = log.filter(F.col("batch_name").contains(name_part))
    if level is not None:
        log = log.filter(F.col("log_level") == level)
    if run_ids is not None:
        log = log.filter(F.col("batch_run_id").isin(list(run_ids)))
    newest_first = [F.desc("logged_at"), F.desc("log_id")]
    return get_top_rows(log.distinct(), newest_first, limit, "line_no")
