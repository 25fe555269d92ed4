"""Delete reconciliation: soft-delete current rows using full key snapshots, on its own schedule."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from instep.functions.flags import FAILED
from instep.model import DELETED, KEYS, RUN_ID, UPDATE_TIME, Layer, TableSpec
from instep.operators.deletes import require_non_empty_snapshot, soft_delete
from instep.operators.layers import add_audit_columns
from instep.operators.records import parse_records
from instep.operators.registry import get_table_specs
from instep.plans.intake import Intake, Records
from instep.plans.module_load import TableResult
from instep.plans.writes import update_columns
from instep.runtime import collect_bounded, run_in_parallel
from instep.sources.extracts import InboundFolder
from instep.sources.store import Store
from instep.sources.table import Table

# Properties of a current table that identify the snapshot its delete flags were derived from.
SNAPSHOT_RUN = "snapshot_run_id"
SNAPSHOT_RECEIPTS = "snapshot_receipts"

DELETES_BATCH = "MODULE_DELETES"


def flag_deleted(
    current: Table,
    snapshot_df: DataFrame,
    spec: TableSpec,
    as_of: datetime | int | None = None,
    **properties,
) -> None:
    """Update a current table's delete flags atomically, so readers never see a partial update."""

    def apply_soft_delete(df: DataFrame) -> DataFrame:
        return soft_delete(df, snapshot_df, spec.keys, as_of)

    update_columns(
        current,
        spec.keys,
        [DELETED],
        apply_soft_delete,
        [UPDATE_TIME, RUN_ID],
        **properties,
    )


def reconcile_table(
    store: Store,
    spec: TableSpec,
    key_files: InboundFolder,
    archive_folder: str,
    as_of: datetime | None = None,
    allow_empty: bool = False,
) -> int | None:
    """Soft-delete rows missing from a table's latest key snapshot and return that snapshot's run id.

    Older pending snapshots are archived with it. Does nothing if the latest snapshot has already
    been applied. Pass the snapshot time as ``as_of`` to exclude rows loaded after it.
    """
    ledger = store.ledger(f"{spec.module}.{spec.name}_DELETES")
    run_ids = key_files.run_ids()
    finished = ledger.finished(run_ids)
    pending_runs = [run_id for run_id in run_ids if (run_id, None) not in finished]
    if not pending_runs or pending_runs[-1] != run_ids[-1]:
        return None
    latest_run = pending_runs[-1]
    with ledger.track(pending_runs, message=f"applied snapshot {latest_run}"):
        keys_df = _stage_keys(store, spec, key_files.read([latest_run]))
        if not allow_empty:
            require_non_empty_snapshot(keys_df)
        flag_deleted(
            store.layer(spec, Layer.CURRENT),
            keys_df,
            spec,
            as_of,
            **{SNAPSHOT_RUN: latest_run},
        )
        key_files.archive(pending_runs, archive_folder)
    return latest_run


def reconcile_tables(
    store: Store,
    registry: DataFrame,
    records: Records,
    batch_name: str = DELETES_BATCH,
    spare_later_runs: bool = False,
    **criteria,
) -> dict[str, TableResult]:
    """Ingest the key files of the keyed tables selected by ``modules`` or ``table_ids``.

    Deletes are then reconciled with :func:`reconcile_received`.
    """
    specs = get_table_specs(registry, keyed=True, **criteria)
    Intake(store).take_in(records, registry, KEYS, {spec.table_id for spec in specs})
    return reconcile_received(store, specs, batch_name, spare_later_runs)


def reconcile_received(
    store: Store,
    specs: Sequence[TableSpec],
    batch_name: str = DELETES_BATCH,
    spare_later_runs: bool = False,
) -> dict[str, TableResult]:
    """Reconcile deletes in keyed tables using the key files already ingested.

    A snapshot consists of all key files for one table and run. A snapshot with an invalid file or
    no keys would soft-delete active rows, so it is rejected and logged, and the latest valid one is
    applied. It applies to every row or, with ``spare_later_runs``, only to rows received up to its
    own run.
    """
    specs_by_feed = {spec.feed: spec for spec in specs}
    file_filter = F.col("feed").isin(list(specs_by_feed)) & (F.col("file_kind") == KEYS)
    intake = Intake(store)
    ledger = store.ledger(batch_name)
    summaries = _validate_snapshots(
        intake.file_log.read().filter(file_filter), intake.last_receipt()
    )
    receipts = {
        receipt for row in summaries if row.newest for receipt in row.newest.receipts
    }
    key_records_df = intake.sound_records(receipts).filter(F.col("file_kind") == KEYS)

    def reconcile_feed(summary: Row) -> tuple[str, TableResult]:
        spec = specs_by_feed[summary.feed]
        for run_id, reason in summary.refused:
            ledger.record(
                [run_id], FAILED, spec.table_id, f"snapshot refused: {reason}"
            )
        current = store.layer(spec, Layer.CURRENT)
        run_id, snapshot_receipts = summary.newest or (None, None)
        properties = {SNAPSHOT_RUN: run_id, SNAPSHOT_RECEIPTS: snapshot_receipts}
        if run_id is None or properties.items() <= current.version().properties.items():
            return spec.table_id, TableResult.NO_SNAPSHOT
        with ledger.track([run_id], spec.table_id, TableResult.FLAGGED.value):
            snapshot_df = key_records_df.filter(
                (F.col("feed") == spec.feed) & (F.col("run_id") == run_id)
            )
            keys_df = _stage_keys(
                store, spec, parse_records(snapshot_df, spec.key_file_columns)
            )
            flag_deleted(
                current,
                keys_df,
                spec,
                run_id if spare_later_runs else None,
                **properties,
            )
        return spec.table_id, TableResult.FLAGGED

    with ledger.track(sorted({run_id for row in summaries for run_id in row.new_runs})):
        results = dict(run_in_parallel(store.spark, reconcile_feed, summaries))
    return {
        spec.table_id: results.get(spec.table_id, TableResult.NO_SNAPSHOT)
        for spec in specs
    }


def _validate_snapshots(key_files_df: DataFrame, receipt: int) -> list[Row]:
    """Return each feed's latest valid snapshot and its new and rejected runs in ``receipt``."""
    snapshots_df = key_files_df.groupBy("feed", "run_id").agg(
        F.coalesce(F.max("reason"), F.when(F.sum("record_count") == 0, "EMPTY")).alias(
            "reason"
        ),
        F.sort_array(F.collect_set("receipt")).alias("receipts"),
    )
    is_valid = F.col("reason").isNull()
    is_new = F.array_contains("receipts", receipt)
    summary_df = snapshots_df.groupBy("feed").agg(
        F.max(F.when(is_valid, F.struct("run_id", "receipts"))).alias("newest"),
        F.collect_list(F.when(is_new, F.col("run_id"))).alias("new_runs"),
        F.collect_list(F.when(is_new & ~is_valid, F.struct("run_id", "reason"))).alias(
            "refused"
        ),
    )
    return collect_bounded(summary_df, "tables")


def _stage_keys(store: Store, spec: TableSpec, df: DataFrame) -> DataFrame:
    key_stage = store.layer(spec, Layer.KEY_STAGE)
    key_stage.replace(add_audit_columns(df, spec, Layer.KEY_STAGE))
    return key_stage.read()
