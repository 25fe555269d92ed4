"""Sync history, current and warehouse tables from change streams.

Each change carries its record id, run id and load time. These alone determine the latest version
of a key, so the final tables do not depend on micro-batch boundaries or arrival order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from instep.functions.times import timestamp_literal
from instep.model import INSERT_TIME, LOAD_ID, RUN_ID, UPDATE_TIME, Layer, TableSpec
from instep.operators.layers import select_key_columns, add_audit_columns
from instep.operators.merge import KeySet
from instep.operators.snapshots import (
    TAKEN_AT,
    get_latest_snapshot_time,
    get_snapshot_at,
)
from instep.operators.warehouse import WarehouseMapping
from instep.plans.deletes import flag_deleted
from instep.plans.warehouse import write_warehouse
from instep.plans.writes import append_history, merge_current
from instep.sources.store import Store
from instep.sources.table import Table
from instep.streaming.portions import follow


def load_micro_batch(
    store: Store,
    spec: TableSpec,
    batch_df: DataFrame,
    load_id: str,
    keep_history: bool = True,
) -> DataFrame:
    """Write a micro-batch, merge it into the current table and return the stored rows.

    The batch is read once and appended to history. It is staged only if history is disabled.
    """
    load_df = batch_df.withColumn(LOAD_ID, F.lit(load_id))
    table = store.layer(spec, Layer.HISTORY if keep_history else Layer.STAGE)
    if keep_history:
        append_history(table, load_df, spec, [load_id])
    else:
        table.replace(add_audit_columns(load_df, spec, Layer.STAGE))
    stored_df = table.read_labelled([load_id]).filter(F.col(LOAD_ID) == load_id)
    merge_current(store.layer(spec, Layer.CURRENT), stored_df, spec)
    return stored_df


def _checkpoint_path(store: Store, spec: TableSpec) -> str:
    """Return a per-table checkpoint path, so Spark rejects concurrent streams to the same table."""
    return store.stream_checkpoint(f"{spec.module}_{spec.name}")


def sync_current(
    store: Store, spec: TableSpec, changes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a change stream to history and upsert it into the current table."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        load_micro_batch(store, spec, batch_df, load_id)

    return follow(changes, _checkpoint_path(store, spec), process_batch, interval)


def stream_to_warehouse(
    store: Store,
    spec: TableSpec,
    changes: DataFrame,
    warehouse: Table,
    mapping: WarehouseMapping,
    interval: str | None = None,
    keep_history: bool = False,
) -> StreamingQuery:
    """Upsert a change stream into a warehouse table.

    Rows are merged into the current table first, so late data cannot overwrite a newer version.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        staged_df = load_micro_batch(store, spec, batch_df, load_id, keep_history)
        affected_df = KeySet(staged_df, spec.keys).matching(
            store.layer(spec, Layer.CURRENT).read()
        )
        write_warehouse(
            warehouse, affected_df, mapping, F.col(RUN_ID), F.col(UPDATE_TIME)
        )

    return follow(changes, _checkpoint_path(store, spec), process_batch, interval)


def sync_with_deletes(
    store: Store,
    spec: TableSpec,
    changes: DataFrame,
    snapshots: DataFrame,
    interval: str | None = None,
    keep_history: bool = False,
) -> StreamingQuery:
    """Upsert a change stream into the current table and flag deletes using full key snapshots.

    Both streams run as one query, so the table has a single writer and no lost updates. The key
    stage holds the latest snapshot, which applies to rows loaded up to its ``taken_at`` time.
    Delete detection runs when the snapshot arrives, and again if such rows arrive late; other
    micro-batches only incur the merge.
    """
    current = store.layer(spec, Layer.CURRENT)
    key_stage = store.layer(spec, Layer.KEY_STAGE)
    is_snapshot = F.col("_is_snapshot")
    keys_df = snapshots.select(*select_key_columns(snapshots, spec).columns, TAKEN_AT)
    combined_df = changes.withColumn("_is_snapshot", F.lit(False)).unionByName(
        keys_df.withColumn("_is_snapshot", F.lit(True)), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        loaded_df = load_micro_batch(
            store, spec, batch_df.filter(~is_snapshot), load_id, keep_history
        )
        snapshot_updated = _stage_latest_snapshot(
            key_stage, spec, batch_df.filter(is_snapshot)
        )
        taken_at = _staged_snapshot_time(key_stage)
        if (
            snapshot_updated
            or not loaded_df.filter(
                F.col(INSERT_TIME) <= timestamp_literal(taken_at)
            ).isEmpty()
        ):
            flag_deleted(current, key_stage.read(), spec, as_of=taken_at)

    return follow(combined_df, _checkpoint_path(store, spec), process_batch, interval)


def _staged_snapshot_time(key_stage: Table) -> datetime | None:
    taken_at_iso = key_stage.version().properties.get(TAKEN_AT)
    return taken_at_iso and datetime.fromisoformat(taken_at_iso)


def _stage_latest_snapshot(
    key_stage: Table, spec: TableSpec, incoming_df: DataFrame
) -> bool:
    """Stage the latest incoming snapshot unless a newer one is staged; return True if written."""
    staged_time = _staged_snapshot_time(key_stage)
    incoming_time = get_latest_snapshot_time(incoming_df)
    if not incoming_time or (staged_time and incoming_time < staged_time):
        return False
    snapshot_df = get_snapshot_at(incoming_df, incoming_time).withColumn(
        INSERT_TIME, F.col(TAKEN_AT)
    )
    write = key_stage.append if incoming_time == staged_time else key_stage.replace
    write(
        add_audit_columns(snapshot_df, spec, Layer.KEY_STAGE),
        **{TAKEN_AT: incoming_time.isoformat()},
    )
    return True
