"""Metadata-driven loads for every registered table that specifies a warehouse table.

Each warehouse table has the integration id, all source columns under their original names, then
the audit columns. Updates, soft deletes and schema changes propagate from its current table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.flags import FAILED, LOGGED_IN_PROGRESS, LOGGED_SUCCESS
from instep.functions.times import timestamp_literal
from instep.model import DELETED, DeltaWindow, Layer, TableSpec, make_run_id
from instep.operators.merge import KeySet
from instep.operators.registry import get_table_specs
from instep.operators.warehouse import (
    WarehouseMapping,
    find_ambiguous_keys,
    warehouse_schema,
)
from instep.plans.deployment import migrate_table
from instep.plans.transforms import StepStatus, run_step
from instep.plans.warehouse import write_warehouse
from instep.plans.writes import SOURCE_VERSION, get_pending_changes, source_version
from instep.runtime import run_in_parallel
from instep.sources.store import Store
from instep.sources.table import Table

WAREHOUSE_DATASET = "warehouse"
QUARANTINE_DATASET = "warehouse_held_back"


def warehouse_table(store: Store, spec: TableSpec) -> Table:
    return store.table(
        WAREHOUSE_DATASET, spec.warehouse_name, warehouse_schema(spec.columns)
    )


def quarantined_keys_table(store: Store, spec: TableSpec) -> Table:
    """Return the table of keys that the last load skipped because their integration ids collide."""
    return store.table(QUARANTINE_DATASET, spec.warehouse_name)


def load_warehouse_tables(
    store: Store,
    registry: DataFrame,
    run_time: datetime,
    batch_name: str = "MODULE_WAREHOUSE",
    **criteria,
) -> list[StepStatus]:
    """Update the warehouse tables selected by ``modules`` or ``table_ids`` in parallel.

    Changed rows are tagged with the run starting at ``run_time``. Each table tracks the source
    version it last loaded, so a failed table does not block others and catches up on the next run.
    """
    window = DeltaWindow(make_run_id(run_time), end=run_time)
    ledger = store.ledger(batch_name)

    def is_stale(spec: TableSpec) -> bool:
        latest_version = store.layer(spec, Layer.CURRENT).version().number
        return (
            latest_version > 0
            and source_version(warehouse_table(store, spec)) < latest_version
        )

    def load_table(spec: TableSpec) -> StepStatus:
        return run_step(
            ledger,
            spec.table_id,
            lambda run: _load_warehouse_table(store, spec, run),
            window,
        )

    specs = get_table_specs(registry, keyed=True, with_warehouse=True, **criteria)
    ledger.record([window.run_id], LOGGED_IN_PROGRESS)
    statuses = run_in_parallel(store.spark, load_table, filter(is_stale, specs))
    has_failures = any(status.error for status in statuses)
    ledger.record([window.run_id], FAILED if has_failures else LOGGED_SUCCESS)
    return statuses


def _load_warehouse_table(store: Store, spec: TableSpec, run: DeltaWindow) -> None:
    current_table = store.layer(spec, Layer.CURRENT)
    target_table = warehouse_table(store, spec)
    migrate_table(target_table, warehouse_schema(spec.columns))
    changes_df, version = get_pending_changes(current_table, spec, target_table)

    if len(spec.keys) > 1:
        quarantine_table = quarantined_keys_table(store, spec)
        quarantine_table.replace(
            find_ambiguous_keys(current_table.read(version), spec.keys)
        )
        changes_df = KeySet(quarantine_table.read(), spec.keys).others(changes_df)

    identity_mapping = {name: name for name in spec.columns.names}
    mapping = WarehouseMapping(spec.keys, identity_mapping, delete_flag_from=DELETED)
    audit_values = F.lit(run.run_id), timestamp_literal(run.end)
    write_warehouse(
        target_table, changes_df, mapping, *audit_values, **{SOURCE_VERSION: version}
    )
