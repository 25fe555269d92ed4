"""Delete reconciliation jobs and reports on the key snapshots that they use."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.model import DELETED, RUN_ID, UPDATE_TIME, Layer, make_run_id
from instep.operators import deletes, snapshots
from instep.operators.merge import current_rows
from instep.operators.registry import get_table_specs
from instep.operators.warehouse import (
    DELETE_FLAG,
    ERP_SOURCE_ID,
    FLAGGED_AT,
    INTEGRATION_ID,
    SOURCE_ID,
    UPDATED_AT,
)
from instep.plans.deletes import SNAPSHOT_RUN, reconcile_table, reconcile_tables
from instep.plans.module_load import ModuleLoad, TableResult
from instep.plans.warehouse import reconcile_warehouse
from instep.queries import inputs
from instep.queries.inputs import (
    INVOICES,
    JOURNAL_LINES,
    integration_id_column,
    loader_columns,
    read_input,
)
from instep.runtime import create_local_df
from instep.sources.extracts import InboundFolder
from instep.sources.store import Store

MONTH_END_CLOSE = datetime(2024, 3, 1, 6, tzinfo=timezone.utc)


def delete_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Soft-delete the journal lines that are missing from the latest snapshot's key files."""
    store = Store.scratch(spark, "deletes")
    spec = JOURNAL_LINES
    current = store.layer(spec, Layer.CURRENT)
    current.replace(current_rows(inputs.read_journal_changes(spark, folder), spec))
    key_files = InboundFolder(spark, store.folder("inbound"), spec.key_file_columns)
    snapshots_df = inputs.read_key_snapshots(spark, folder, spec)
    if latest_time := snapshots.get_latest_snapshot_time(snapshots_df):
        run_id = F.lit(make_run_id(latest_time))
        key_files.deliver(
            snapshots.get_snapshot_at(snapshots_df, latest_time).withColumn(
                RUN_ID, run_id
            )
        )

    reconcile_table(store, spec, key_files, store.folder("archive"))
    output_cols = [*loader_columns("record_id"), *spec.keys, UPDATE_TIME, DELETED]
    return current.read().select(integration_id_column(spec), *output_cols)


def registry_soft_delete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every keyed table, then apply soft deletes from its latest valid key files."""
    store = Store.scratch(spark, "registry-deletes")
    registry_df = read_input(spark, folder, "table_registry")
    records_df = read_input(spark, folder, "extract_records")
    load_results = ModuleLoad(store, registry_df, layers=[Layer.CURRENT]).run(
        records_df, keyed=True
    )
    reconcile_tables(store, registry_df, records_df)

    specs = [
        s
        for s in get_table_specs(registry_df, keyed=True)
        if load_results[s.table_id] is TableResult.LOADED
    ]
    table_properties = [
        {
            **store.layer(spec, Layer.CURRENT).version().properties,
            "table_id": spec.table_id,
        }
        for spec in specs
    ]
    return (
        inputs.union_layer_tables(store, specs, Layer.CURRENT)
        .join(
            create_local_df(
                spark, table_properties, f"table_id string, {SNAPSHOT_RUN} long"
            ),
            "table_id",
        )
        .select("table_id", *loader_columns("record_id"), SNAPSHOT_RUN, DELETED)
    )


def warehouse_delete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the warehouse table's ERP rows against each invoice snapshot in order."""
    store = Store.scratch(spark, "warehouse-deletes")
    warehouse = inputs.copy_warehouse_to_store(store, folder)
    key_table = store.table("warehouse", f"{inputs.INVOICE_WAREHOUSE_TABLE}_DEL")
    snapshots_df = inputs.read_key_snapshots(spark, folder, INVOICES)
    for taken_at in snapshots.list_snapshot_times(snapshots_df):
        keys_df = snapshots.get_snapshot_at(snapshots_df, taken_at)
        reconcile_warehouse(
            warehouse, key_table, keys_df, INVOICES, ERP_SOURCE_ID, taken_at
        )
    return warehouse.read().select(
        INTEGRATION_ID, SOURCE_ID, DELETE_FLAG, UPDATED_AT, FLAGGED_AT
    )


def refresh_key_table(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the journal lines' key table with the distinct keys of the latest snapshot."""
    snapshots_df = inputs.read_key_snapshots(spark, folder, JOURNAL_LINES)
    latest_time = snapshots.get_latest_snapshot_time(snapshots_df)
    keys_df = snapshots.get_snapshot_at(snapshots_df, latest_time)
    key_table = Store.scratch(spark, "key-table").table(
        "warehouse", "DW_GL_JOURNAL_LINES_DEL"
    )
    key_table.replace(deletes.refresh_key_table(keys_df, JOURNAL_LINES, latest_time))
    return key_table.read()


def load_and_delete_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Report each journal line's soft-delete and restore counts and, if deleted, its deletion time."""
    snapshots_df = inputs.read_key_snapshots(spark, folder, JOURNAL_LINES)
    return snapshots.build_delete_timeline(
        inputs.read_journal_changes(spark, folder), snapshots_df, JOURNAL_LINES
    )


def rebuild_current_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the journal lines as of the month-end close in a separate table."""
    spec = JOURNAL_LINES
    history_df = inputs.read_journal_changes(spark, folder)
    snapshots_df = inputs.read_key_snapshots(spark, folder, spec)
    as_of_table = Store.scratch(spark, "as-of").table(
        "as_of", f"{spec.name}_{MONTH_END_CLOSE:%Y%m%d}"
    )
    as_of_table.replace(
        snapshots.get_current_as_of(history_df, snapshots_df, spec, MONTH_END_CLOSE)
    )
    output_cols = ["account_id", "entered_dr", "entered_cr", "status", DELETED]
    return as_of_table.read().select(
        integration_id_column(spec),
        *loader_columns("record_id", "run_id"),
        *output_cols,
    )


def snapshot_key_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, dropped and restored keys per snapshot; a spike indicates a truncated snapshot."""
    keys = [*JOURNAL_LINES.keys, *INVOICES.keys]
    return snapshots.compute_key_churn(
        read_input(spark, folder, "key_snapshots"), "source_table", keys
    )


def unloaded_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find journal lines in the source snapshot that had not been loaded, indicating lost extracts."""
    snapshots_df = inputs.read_key_snapshots(spark, folder, JOURNAL_LINES)
    return snapshots.find_unloaded_keys(
        snapshots_df, inputs.read_journal_changes(spark, folder), JOURNAL_LINES
    )
