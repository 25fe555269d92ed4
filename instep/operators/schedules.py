"""Query and update the extract schedules, tasks and requests in the batch control table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.flags import is_true
from instep.functions.times import (
    lookback_date,
    parse_run_time,
    run_time_text,
    timestamp_literal,
)
from instep.model import SyncMode, make_run_id
from instep.operators.merge import update_where
from instep.operators.runs import get_latest_runs

# Optional string fields of a sync task: target table, comma-separated keys, window filter column,
# ordering column for deduplication, and the target written by the last sync.
TASK_SETTINGS = ("target_table", "key_list", "date_column", "order_column", "synced_to")


def list_schedules(control: DataFrame) -> DataFrame:
    """Return one row per extract schedule; ``schedule_no`` is its 1-based position in the batch."""
    exploded = control.select(
        "batch_name", F.posexplode("schedules").alias("at", "schedule")
    )
    return exploded.select(
        "batch_name", (F.col("at") + 1).alias("schedule_no"), "schedule.*"
    )


def get_latest_active_schedules(schedules: DataFrame) -> DataFrame:
    """Return the most recently run active schedule for each batch.

    Unparseable run times rank last, and ties are broken by the lowest ``schedule_no``.
    """
    candidate = F.struct(
        parse_run_time(F.col("last_run_time")).alias("last_run_at"),
        (-F.col("schedule_no")).alias("earliness"),
        "schedule_id",
        "dag_run_id",
    )
    latest = (
        schedules.filter("is_active")
        .groupBy("batch_name")
        .agg(F.max(candidate).alias("s"))
    )
    return latest.select("batch_name", "s.schedule_id", "s.dag_run_id", "s.last_run_at")


def get_extract_start_points(control: DataFrame, log: DataFrame) -> DataFrame:
    """Return the lookback date and last scheduled run for each known batch's next extract."""
    batches = (
        control.select("batch_name", "tgt_update_dt")
        .unionByName(log.select("batch_name"), allowMissingColumns=True)
        .groupBy("batch_name")
        .agg(lookback_date(F.max("tgt_update_dt")).alias("lookback_date"))
    )
    return batches.join(
        get_latest_active_schedules(list_schedules(control)), "batch_name", "left"
    )


def with_latest_run(
    schedules: DataFrame, log: DataFrame, ran_at: datetime | None = None
) -> DataFrame:
    """Update each batch's active schedules with its latest run id and, if given, ``ran_at``."""
    latest_runs = get_latest_runs(log).select("batch_name", "batch_run_id")
    should_update = is_true(F.col("is_active")) & F.col("batch_run_id").isNotNull()
    updates = {"dag_run_id": F.col("batch_run_id").cast("string")}
    if ran_at is not None:
        updates["last_run_time"] = run_time_text(timestamp_literal(ran_at))
    flagged = schedules.join(latest_runs, "batch_name", "left").withColumn(
        "was_stamped", should_update
    )
    return update_where(flagged, F.col("was_stamped"), updates).drop("batch_run_id")


def with_schedule_run(
    control: DataFrame, batch_name: str, start: datetime
) -> DataFrame:
    """Set a run's id and start time on its batch's active schedules in the control table."""

    def update_schedule(schedule: Column) -> Column:
        updated = schedule.withField("dag_run_id", F.lit(str(make_run_id(start))))
        updated = updated.withField(
            "last_run_time", run_time_text(timestamp_literal(start))
        )
        return F.when(schedule["is_active"], updated).otherwise(schedule)

    is_target_batch = F.col("batch_name") == batch_name
    return update_where(
        control,
        is_target_batch,
        {"schedules": F.transform("schedules", update_schedule)},
    )


def with_task_settings(control: DataFrame) -> DataFrame:
    """Add any missing :data:`TASK_SETTINGS` fields to the control table's sync tasks as nulls."""
    existing_fields = control.schema["sync_tasks"].dataType.elementType.names

    def add_missing_settings(task: Column) -> Column:
        for name in (name for name in TASK_SETTINGS if name not in existing_fields):
            task = task.withField(name, F.lit(None).cast("string"))
        return task

    return control.withColumn(
        "sync_tasks", F.transform("sync_tasks", add_missing_settings)
    )


def get_due_sync_tasks(control: DataFrame, *settings: str) -> DataFrame:
    """Return the sync tasks that are not skipped, with their flags resolved to a mode and window.

    ``task_no`` is the task's 1-based position in its batch. A null window bound means unbounded,
    and a null ``column_list`` means all columns. ``settings`` columns are passed through unchanged.
    """
    exploded = control.select(
        "batch_name", F.posexplode("sync_tasks").alias("at", "task")
    )
    tasks = exploded.select("batch_name", (F.col("at") + 1).alias("task_no"), "task.*")
    mode = (
        F.when(F.col("snapshot_flag") == "Y", SyncMode.SNAPSHOT.name)
        .when(F.col("full_load_flag") == "Y", SyncMode.FULL.name)
        .otherwise(SyncMode.INCREMENTAL.name)
    )
    forced_start = F.when(F.col("force_custom_flag") == "Y", F.col("custom_extract_dt"))
    return tasks.filter(F.col("skip_task") == "N").select(
        *("batch_name", "task_no", "task_name", "source_table"),
        mode.alias("mode"),
        forced_start.otherwise(F.col("previous_extract_dt")).alias("window_from"),
        F.col("current_extract_dt").alias("window_to"),
        "custom_filter",
        F.lower(F.regexp_replace("column_list", r"\s", "")).alias("column_list"),
        *settings,
    )


def update_entries(
    control: DataFrame,
    batch_name: str,
    array_column: str,
    positions: Sequence[int],
    update_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Update the entries at the given 1-based positions in one batch's array column.

    ``update_fn`` receives an entry and its position.
    """

    def update_entry(entry: Column, index: Column) -> Column:
        return F.when(
            (index + 1).isin(list(positions)), update_fn(entry, index + 1)
        ).otherwise(entry)

    updated = F.transform(array_column, update_entry)
    return update_where(
        control, F.col("batch_name") == batch_name, {array_column: updated}
    )
