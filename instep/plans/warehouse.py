"""Warehouse table loading: incremental loads, ad hoc replays and soft deletes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.times import timestamp_literal
from instep.model import UPDATE_DAY, UPDATE_TIME, DeltaWindow, TableSpec
from instep.operators.deletes import (
    refresh_key_table,
    require_non_empty_snapshot,
    soft_delete_scoped,
)
from instep.operators.schedules import update_entries
from instep.operators.warehouse import (
    DELETE_FLAG,
    FLAGGED_AT,
    INTEGRATION_ID,
    SOURCE_ID,
    WarehouseMapping,
    project_warehouse,
    upsert_warehouse,
)
from instep.operators.windows import (
    EXECUTED,
    assign_windows,
    filter_delta,
    get_pending_replays,
)
from instep.plans.writes import merge_into, update_columns
from instep.runtime import collect_bounded, materialize
from instep.sources.ledger import Ledger
from instep.sources.table import Table

LOAD_STEP = "warehouse_load"


def write_warehouse(
    target: Table,
    source_df: DataFrame,
    mapping: WarehouseMapping,
    run_id: Column,
    loaded_at: Column,
    **properties,
) -> None:
    """Map source rows, at most one per key, and upsert them into a warehouse table."""
    projected_df = project_warehouse(
        source_df, mapping, target.version().schema, run_id, loaded_at
    )
    if not target.is_small():
        # Merging into a large table reads the source twice, and it may be expensive to recompute.
        projected_df = materialize(projected_df, "changes")

    def upsert(target_df: DataFrame) -> DataFrame:
        return upsert_warehouse(target_df, projected_df, mapping)

    merge_into(target, projected_df, [INTEGRATION_ID], upsert, **properties)


def load_warehouse(
    target: Table,
    current_df: DataFrame,
    mapping: WarehouseMapping,
    window: DeltaWindow,
    ledger: Ledger,
    step: str = LOAD_STEP,
    backlog: DataFrame | None = None,
) -> None:
    """Idempotently upsert the current rows that were last updated within a window.

    Rows are stamped with the window's run id and end time. Ad hoc windows use the current time
    instead, because downstream incremental readers would otherwise miss their rows.

    To catch up on many runs in one merge, pass a window that spans them and their individual
    windows as ``backlog``. Each row is then stamped as if the runs had been loaded one by one.
    """
    changed_df = filter_delta(current_df, UPDATE_TIME, window, UPDATE_DAY)
    audit_cols = F.lit(window.run_id), timestamp_literal(window.stamp)
    if backlog is not None:
        changed_df = assign_windows(changed_df, UPDATE_TIME, backlog)
        audit_cols = F.col("window_id"), F.col("window_to")
    with ledger.track([window.run_id], step):
        write_warehouse(target, changed_df, mapping, *audit_cols)


@dataclass(frozen=True)
class ReplayResult:
    """The result of a replay request: the reloaded rows and the warehouse state before the replay."""

    request_no: int
    reloaded: DataFrame
    warehouse_before: DataFrame


def process_replay_requests(
    control_table: Table,
    target: Table,
    current_df: DataFrame,
    mapping: WarehouseMapping,
    ledger: Ledger,
    run_id: int,
) -> list[ReplayResult]:
    """Reload the time range of each pending request for the ledger's batch, and mark it executed.

    Only task entries are logged, so the batch's regular delta windows are unaffected.
    """
    pending_df = get_pending_replays(
        control_table.read().filter(F.col("batch_name") == ledger.batch_name)
    )
    results = []
    for request in sorted(
        collect_bounded(pending_df, "requests"), key=lambda row: row.request_no
    ):
        start, end = (
            time.astimezone(timezone.utc) for time in (request.from_dt, request.to_dt)
        )
        window = DeltaWindow(run_id, start, end, adhoc=True)
        reloaded_df = filter_delta(current_df, UPDATE_TIME, window, UPDATE_DAY)
        results.append(ReplayResult(request.request_no, reloaded_df, target.read()))
        load_warehouse(
            target, current_df, mapping, window, ledger, f"replay_{request.request_no}"
        )
        mark_executed(control_table, ledger.batch_name, request.request_no)
    return results


def mark_executed(control_table: Table, batch_name: str, request_no: int) -> None:
    def set_executed(request: Column, _: Column) -> Column:
        return request.withField("status", F.lit(EXECUTED))

    entry_selector = batch_name, "replay_requests", [request_no]
    control_table.rewrite(lambda df: update_entries(df, *entry_selector, set_executed))


def reconcile_warehouse(
    target: Table,
    key_table: Table,
    snapshot_df: DataFrame,
    spec: TableSpec,
    source_id: int,
    taken_at: datetime,
    allow_empty: bool = False,
) -> None:
    """Overwrite the key table from a snapshot, then soft-delete the source's rows missing from it."""
    if not allow_empty:
        require_non_empty_snapshot(snapshot_df)
    key_table.replace(refresh_key_table(snapshot_df, spec, taken_at))
    active_keys_df = key_table.read()

    def flag_deletes(df: DataFrame) -> DataFrame:
        return soft_delete_scoped(df, active_keys_df, source_id, taken_at)

    update_columns(
        target, [INTEGRATION_ID, SOURCE_ID], [DELETE_FLAG, FLAGGED_AT], flag_deletes
    )
