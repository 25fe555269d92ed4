"""Queries for individual load steps: deduplicate, append, upsert, update, publish and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.model import (
    DAG_RUN_ID,
    DELETED,
    FIRST_RUN_ID,
    INSERT_DAY,
    INSERT_TIME,
    RUN_ID,
    UPDATE_TIME,
    Layer,
    TableSpec,
)
from instep.operators.deletes import soft_delete
from instep.operators.history import refused_runs, get_latest_per_run
from instep.operators.merge import current_rows, merge_update
from instep.operators.snapshots import get_latest_snapshot_time, get_snapshot_at
from instep.operators.warehouse import (
    DELETE_FLAG,
    ERP_SOURCE_ID,
    INTEGRATION_ID,
    SOURCE_ID,
    UPDATED_AT,
)
from instep.plans import writes
from instep.queries import inputs
from instep.queries.inputs import (
    INVOICES,
    JOURNAL_LINES,
    integration_id_column,
    loader_columns,
)
from instep.runtime import distinct_values, materialize, new_scratch_path
from instep.sources.extracts import export_csv, read_extract
from instep.sources.store import Store

INVOICE_VIEW = "ar_transactions"
INVOICE_VIEW_NAMES = {
    "invoice_id": "trx_id",
    "invoice_number": "trx_number",
    "customer_id": "bill_to_customer_id",
    "invoice_date": "trx_date",
    "invoice_amount": "trx_amount",
}


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each run's journal lines to the latest row per key, with staged row counts."""
    output_columns = [
        "entered_dr",
        "entered_cr",
        "status",
        "description",
        "last_update_date",
    ]
    changes = inputs.read_journal_changes(spark, folder)
    latest_rows = get_latest_per_run(
        changes, JOURNAL_LINES, output_columns, {"staged_rows": F.count("*")}
    )
    run_id, record_id = loader_columns("run_id", "record_id")
    key_columns = JOURNAL_LINES.keys
    return latest_rows.select(
        run_id,
        integration_id_column(JOURNAL_LINES),
        record_id,
        *key_columns,
        *output_columns,
        "staged_rows",
    )


def _current_with_delete_flags(
    changes: DataFrame, folder: str, spec: TableSpec
) -> DataFrame:
    """Return the current rows, soft-deleting keys missing from the latest snapshot, if any."""
    current = current_rows(changes, spec)
    snapshots = inputs.read_key_snapshots(changes.sparkSession, folder, spec)
    snapshot_time = get_latest_snapshot_time(snapshots)
    if snapshot_time is None:
        return current
    return soft_delete(current, get_snapshot_at(snapshots, snapshot_time), spec.keys)


def upsert_current_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest run into the stored journal lines and report each row's merge action."""
    changes = inputs.read_journal_changes(spark, folder)
    latest_run_id = changes.agg(F.max(RUN_ID)).first()[0]
    is_latest_run = F.col(RUN_ID) == F.lit(latest_run_id)
    current = Store.scratch(spark, "upsert").layer(JOURNAL_LINES, Layer.CURRENT)
    current.replace(
        _current_with_delete_flags(
            changes.filter(~is_latest_run), folder, JOURNAL_LINES
        )
    )
    writes.merge_current(current, changes.filter(is_latest_run), JOURNAL_LINES)

    action = (
        F.when(~is_latest_run, "UNTOUCHED")
        .when(F.col(FIRST_RUN_ID) == F.col(RUN_ID), "INSERT")
        .otherwise("UPDATE")
    )
    return current.read().select(
        integration_id_column(JOURNAL_LINES),
        action.alias("merge_action"),
        *JOURNAL_LINES.keys,
        *(
            "account_id",
            "entered_dr",
            "entered_cr",
            "status",
            "description",
            "last_update_date",
        ),
        *(INSERT_TIME, UPDATE_TIME, DELETED),
    )


def upsert_only_if_newer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert invoices, rejecting late-arriving stale versions, and count rejected runs per key."""
    changes = inputs.invoice_changes(spark, folder)
    current = Store.scratch(spark, "upsert-newer").layer(INVOICES, Layer.CURRENT)
    writes.merge_current(current, changes, INVOICES, only_if_newer=True)
    merged = current.read().select(
        integration_id_column(INVOICES),
        *loader_columns("record_id", "run_id"),
        *("invoice_amount", "status", "last_update_date"),
    )
    return merged.join(refused_runs(changes, INVOICES), INTEGRATION_ID)


def merge_update_matched_only(spark: SparkSession, folder: str) -> DataFrame:
    """Update the status and amount of matched ERP invoices in the warehouse, with no inserts."""
    warehouse = inputs.copy_warehouse_to_store(
        Store.scratch(spark, "correction"), folder
    )
    assignments = {
        "status": "status",
        "invoice_amount": "invoice_amount",
        UPDATED_AT: UPDATE_TIME,
    }
    spec = INVOICES.narrowed("status", "invoice_amount")
    current = current_rows(inputs.invoice_changes(spark, folder), spec)
    source = materialize(
        current.select(integration_id_column(spec), *assignments.values()),
        "corrections",
    )
    is_erp_row = F.col(SOURCE_ID) == ERP_SOURCE_ID

    def apply_updates(target: DataFrame) -> DataFrame:
        return merge_update(target, source, [INTEGRATION_ID], assignments, is_erp_row)

    writes.merge_into(warehouse, source, [INTEGRATION_ID], apply_updates)
    source_keys = source.select(INTEGRATION_ID, F.lit(True).alias("offered"))
    was_matched = (is_erp_row & F.col("offered").isNotNull()).alias("was_matched")
    output_columns = [
        INTEGRATION_ID,
        SOURCE_ID,
        "status",
        "invoice_amount",
        DELETE_FLAG,
        UPDATED_AT,
    ]
    return (
        warehouse.read()
        .join(source_keys, INTEGRATION_ID, "left")
        .select(*output_columns, was_matched)
    )


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append all journal runs to history, then retry the last to show the append is idempotent."""
    changes = inputs.read_journal_changes(spark, folder)
    history = Store.scratch(spark, "history").layer(JOURNAL_LINES, Layer.HISTORY)
    run_ids = distinct_values(changes, RUN_ID)
    writes.append_history(history, changes, JOURNAL_LINES, run_ids)
    retry_changes = changes.filter(F.col(RUN_ID).isin(run_ids[-1:]))
    writes.append_history(history, retry_changes, JOURNAL_LINES, run_ids[-1:])
    return history.read().select(
        *loader_columns("record_id"),
        *JOURNAL_LINES.keys,
        *("entered_dr", "entered_cr", "status", "last_update_date"),
        *(INSERT_TIME, DELETED, DAG_RUN_ID),
        F.col(INSERT_DAY).alias("insert_day"),
    )


def friendly_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and read a view of the current invoices with database-style column names."""
    current = Store.scratch(spark, "view").layer(INVOICES, Layer.CURRENT)
    current.replace(
        _current_with_delete_flags(
            inputs.invoice_changes(spark, folder), folder, INVOICES
        )
    )
    current.publish_view(INVOICE_VIEW, INVOICE_VIEW_NAMES)
    return spark.table(INVOICE_VIEW).select(
        *loader_columns("record_id"),
        *INVOICE_VIEW_NAMES.values(),
        *(INSERT_TIME, UPDATE_TIME, DELETED, DAG_RUN_ID),
    )


def export_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the invoice changes as CSV files and read them back."""
    changes = inputs.read_input(spark, folder, "invoice_changes")
    export_path = new_scratch_path(spark, "export")
    export_csv(changes, export_path)
    return read_extract(spark, export_path, changes.schema)
