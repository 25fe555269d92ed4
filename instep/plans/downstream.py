"""Sync warehouse tables to a downstream store or database through a staging table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from instep.functions.flags import FAILED, LOGGED_IN_PROGRESS, LOGGED_SUCCESS
from instep.functions.names import quoted
from instep.functions.times import timestamp_literal
from instep.model import DeltaWindow, SyncMode
from instep.operators.merge import get_latest_per_key, upsert
from instep.operators.schedules import (
    TASK_SETTINGS,
    get_due_sync_tasks,
    update_entries,
    with_task_settings,
)
from instep.operators.warehouse import INTEGRATION_ID, SOURCE_ID, UPDATED_AT
from instep.operators.windows import filter_custom, filter_delta
from instep.plans.transforms import StepStatus, run_step
from instep.plans.writes import merge_into
from instep.runtime import collect_bounded, run_in_parallel
from instep.sources.database import Database
from instep.sources.store import Store
from instep.sources.table import Table

SNAPSHOT_DATE = "snapshot_date"


@dataclass(frozen=True)
class SyncTask:
    """Configuration for syncing one table.

    ``condition`` is a SQL filter, and ``columns`` lists the columns to sync in addition to the keys.
    If ``order_by`` is set, source rows are deduplicated by key, keeping the highest value.
    """

    target_name: str
    mode: SyncMode = SyncMode.INCREMENTAL
    condition: str | None = None
    columns: frozenset[str] | None = None
    keys: tuple[str, ...] = (INTEGRATION_ID, SOURCE_ID)
    time_column: str = UPDATED_AT
    order_by: str | None = None

    def target(self, downstream: Store) -> Table:
        partition_by = [SNAPSHOT_DATE] if self.mode is SyncMode.SNAPSHOT else []
        return downstream.table("mart", self.target_name, partition_by=partition_by)


@dataclass(frozen=True)
class SyncResult:
    """Result of the task at position ``task_no`` in a batch's task list."""

    task_no: int
    task_name: str | None
    task: SyncTask
    status: StepStatus


def sync_downstream(
    source_df: DataFrame,
    downstream: Store,
    task: SyncTask,
    window: DeltaWindow,
    database: Database | None = None,
) -> None:
    """Write a task's rows to its staging table, then apply them to the target. Idempotent.

    The window filters an incremental sync, and its end sets the date of a snapshot. The target
    table is in ``database`` if one is given, otherwise in the downstream store.
    """
    df = filter_custom(source_df, task.condition)
    if task.mode is SyncMode.INCREMENTAL:
        df = filter_delta(df, task.time_column, window)
    if task.order_by:
        df = get_latest_per_key(df, task.keys, [task.order_by])
    if task.columns is not None:
        selected_columns = {name.lower() for name in (*task.keys, *task.columns)}
        df = df.select(
            *(quoted(name) for name in df.columns if name.lower() in selected_columns)
        )
    day = window.end and window.end.astimezone(timezone.utc).date()
    if task.mode is SyncMode.SNAPSHOT:
        df = df.withColumn(SNAPSHOT_DATE, F.lit(day and day.isoformat()).cast("date"))
    stage = downstream.table("stage", task.target_name)
    stage.replace(df)
    if database:
        _apply_to_database(database, stage.read(), task, day)
    else:
        _apply_to_table(task.target(downstream), stage.read(), task, day)


def _apply_to_table(
    target: Table, staged_df: DataFrame, task: SyncTask, day: date | None
) -> None:
    if task.mode is SyncMode.SNAPSHOT:
        partition_filter = F.col(SNAPSHOT_DATE).eqNullSafe(day and day.isoformat())
        target.replace_where(partition_filter, staged_df, labels=[str(day)])
    elif task.mode is SyncMode.FULL or not target.exists():
        target.replace(staged_df)
    else:
        merge_into(
            target, staged_df, task.keys, lambda df: upsert(df, staged_df, task.keys)
        )


def _apply_to_database(
    database: Database, staged_df: DataFrame, task: SyncTask, day: date | None
) -> None:
    if task.mode is SyncMode.SNAPSHOT:
        database.replace_day(task.target_name, staged_df, task.keys, SNAPSHOT_DATE, day)
    elif task.mode is SyncMode.FULL:
        database.replace(task.target_name, staged_df, task.keys)
    else:
        database.merge(task.target_name, staged_df, task.keys)


def run_sync_batch(
    control: Table,
    sources: Mapping[str, DataFrame],
    downstream: Store,
    batch_name: str,
    run_id: int,
    until: datetime | None = None,
    database: Database | None = None,
) -> list[SyncResult]:
    """Run a batch's sync tasks that are not skipped and whose source table is in ``sources``.

    Tasks run in parallel and failures are isolated. Each syncs up to ``until``, which defaults to
    the task's configured current extract date. Watermarks advance only for successful tasks, so a
    failed task catches up on its next run.

    A task writes to its ``target_table``, or by default to a table named after the task, regardless
    of its position in the list. If its previous target is missing or has changed, it syncs all rows.
    """
    control_df = with_task_settings(control.read())
    due_df = get_due_sync_tasks(
        control_df.filter(F.col("batch_name") == batch_name), *TASK_SETTINGS
    )
    entries = collect_bounded(due_df, "sync tasks")
    targets = _assign_target_names(entries)
    ledger = downstream.ledger(batch_name)
    entries_by_target = {}
    for entry in (entry for entry in entries if entry.source_table in sources):
        entries_by_target.setdefault(targets[entry.task_no], []).append(entry)

    def run_task(entry: Row) -> SyncResult:
        task = _build_sync_task(entry, targets[entry.task_no])

        def sync(window: DeltaWindow) -> None:
            name = task.target_name
            exists = (
                database.has_table(name)
                if database
                else task.target(downstream).exists()
            )
            if entry.synced_to and not (exists and entry.synced_to == name):
                window = replace(window, start=None)
            sync_downstream(
                sources[entry.source_table], downstream, task, window, database
            )

        status = run_step(
            ledger, task.target_name, sync, _build_sync_window(entry, run_id, until)
        )
        return SyncResult(entry.task_no, entry.task_name, task, status)

    def advance_watermark(entry: Column, task_no: Column) -> Column:
        window_end = (
            entry["current_extract_dt"] if until is None else timestamp_literal(until)
        )
        target_map = F.create_map(
            *(F.lit(value) for pair in targets.items() for value in pair)
        )
        watermark = F.coalesce(window_end, entry["previous_extract_dt"])
        return (
            entry.withField("previous_extract_dt", watermark)
            .withField("current_extract_dt", window_end)
            .withField("force_custom_flag", F.lit("N"))
            .withField("synced_to", target_map.cast("map<int, string>")[task_no])
        )

    ledger.record([run_id], LOGGED_IN_PROGRESS)
    group_results = run_in_parallel(
        downstream.spark,
        lambda group: [*map(run_task, group)],
        entries_by_target.values(),
    )
    results = sorted(chain(*group_results), key=lambda result: result.task_no)
    succeeded = [result.task_no for result in results if not result.status.error]
    latest_df = with_task_settings(control.read())
    control.replace(
        update_entries(
            latest_df, batch_name, "sync_tasks", succeeded, advance_watermark
        )
    )
    ledger.record(
        [run_id], LOGGED_SUCCESS if len(succeeded) == len(results) else FAILED
    )
    return results


def _assign_target_names(entries: Sequence[Row]) -> dict[int, str]:
    """Map task numbers to target names, adding a numeric suffix if a new task's name is in use."""
    targets = {
        entry.task_no: entry.target_table or entry.synced_to for entry in entries
    }
    for entry in (entry for entry in entries if not targets[entry.task_no]):
        base_name = entry.task_name or entry.source_table
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        targets[entry.task_no] = next(
            name for name in candidates if name not in targets.values()
        )
    return targets


def _build_sync_task(entry: Row, target_name: str) -> SyncTask:
    columns = (
        None if entry.column_list is None else frozenset(entry.column_list.split(","))
    )
    return SyncTask(
        target_name,
        SyncMode[entry.mode],
        entry.custom_filter,
        columns,
        keys=(
            tuple(map(str.strip, entry.key_list.split(",")))
            if entry.key_list
            else SyncTask.keys
        ),
        time_column=entry.date_column or SyncTask.time_column,
        order_by=entry.order_column,
    )


def _build_sync_window(entry: Row, run_id: int, until: datetime | None) -> DeltaWindow:
    bounds = (entry.window_from, until or entry.window_to)
    return DeltaWindow(run_id, *(ts and ts.astimezone(timezone.utc) for ts in bounds))
