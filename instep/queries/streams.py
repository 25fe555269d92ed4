"""Streaming jobs that replay an input table in micro-batches, restarting after each batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from instep.functions.keys import key_columns
from instep.model import DATA, DELETED, FILE_NAME, RECORD_ID, RUN_ID, UPDATE_TIME, Layer
from instep.operators.merge import key_join_condition
from instep.operators.registry import get_table_specs
from instep.operators.routing import FILE_KEYS
from instep.operators.snapshots import TAKEN_AT
from instep.operators.warehouse import (
    DELETE_FLAG,
    INTEGRATION_ID,
    SOURCE_ID,
    UPDATED_AT,
    WRITTEN_BY_RUN,
)
from instep.plans.intake import Intake
from instep.queries import inputs
from instep.queries.inputs import (
    INVOICES,
    JOURNAL_LINES,
    integration_id_column,
    loader_columns,
    read_input,
)
from instep.sources.landing import write_records
from instep.sources.store import Store
from instep.streaming.ingest import ingest_new_files
from instep.streaming.monitor import RunMonitor
from instep.streaming.portions import read_stream
from instep.streaming.tables import stream_to_warehouse, sync_current, sync_with_deletes

NUM_MICRO_BATCHES = 3


def _split_by_range(
    df: DataFrame, column: str, parts: int = NUM_MICRO_BATCHES
) -> list[DataFrame]:
    """Split rows into consecutive ranges of a non-null column, keeping equal values together."""
    quantiles = [i / parts for i in range(1, parts)]
    bounds = df.agg(F.percentile_approx(column, quantiles)).first()[0]
    if not bounds:
        return [df] * parts
    value = F.col(column)
    lower_filters = [F.lit(True), *(value > bound for bound in bounds)]
    upper_filters = [*(value <= bound for bound in bounds), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def _run_micro_batches(
    store: Store, start_query: Callable[..., StreamingQuery], *feeds: list[DataFrame]
) -> None:
    """Append one batch per feed at a time, running the query until it catches up after each."""
    feed_dirs = [store.folder("inbound", f"feed-{i}") for i in range(len(feeds))]
    for batches in zip(*feeds):
        streams = []
        for batch_df, feed_dir in zip(batches, feed_dirs):
            batch_df.write.mode("append").parquet(feed_dir)
            streams.append(read_stream(store.spark, feed_dir, batch_df.schema))
        start_query(*streams).awaitTermination()


def stream_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest extract files as they arrive in a landing folder and return each file's outcome."""
    store = Store.scratch(spark, "stream-ingest")
    registry = read_input(spark, folder, "table_registry")
    landing_dir = store.folder("landing")
    for batch_df in _split_by_range(
        read_input(spark, folder, "extract_records"), "run_id", parts=2
    ):
        write_records(batch_df, landing_dir)
        ingest_new_files(store, registry, landing_dir).awaitTermination()

    history = inputs.union_layer_tables(store, get_table_specs(registry), Layer.HISTORY)
    history_counts = (
        history.groupBy(RUN_ID, FILE_NAME).count().toDF(*FILE_KEYS, "history_rows")
    )
    outcome = (
        F.when(~F.col("file_kind").eqNullSafe(DATA), "IGNORED")
        .when(F.col("reason").isNull(), "LOADED")
        .otherwise("REJECTED")
    )
    files = (
        Intake(store)
        .file_log.read()
        .select(*FILE_KEYS, "table_id", outcome.alias("outcome"))
    )
    return files.join(history_counts, [*FILE_KEYS], "left").fillna(0)


def stream_sync_current(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the journal line history and current tables from a change stream."""
    store = Store.scratch(spark, "stream-sync")
    spec = JOURNAL_LINES
    change_batches = _split_by_range(
        inputs.read_journal_changes(spark, folder), RECORD_ID
    )
    _run_micro_batches(
        store, lambda stream: sync_current(store, spec, stream), change_batches
    )

    history, current = (
        store.layer(spec, layer).read() for layer in (Layer.HISTORY, Layer.CURRENT)
    )
    version_counts = history.groupBy(*key_columns(spec.columns, spec.keys)).count()
    return current.join(version_counts, key_join_condition(current, spec.keys)).select(
        integration_id_column(spec),
        *loader_columns("record_id", "run_id"),
        *(
            "account_id",
            "entered_dr",
            "entered_cr",
            "status",
            "description",
            "last_update_date",
        ),
        UPDATE_TIME,
        F.col("count").alias("history_rows"),
    )


def stream_warehouse_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of invoice changes into the warehouse and return the full table."""
    store = Store.scratch(spark, "stream-warehouse")
    warehouse = inputs.copy_warehouse_to_store(store, folder)

    def start_query(changes: DataFrame) -> StreamingQuery:
        return stream_to_warehouse(
            store, INVOICES, changes, warehouse, inputs.INVOICE_MAPPING
        )

    _run_micro_batches(
        store,
        start_query,
        _split_by_range(inputs.invoice_changes(spark, folder), RECORD_ID),
    )
    return warehouse.read().select(
        INTEGRATION_ID,
        *("invoice_date", "invoice_amount", "status", "collector_code"),
        *(SOURCE_ID, DELETE_FLAG, WRITTEN_BY_RUN, UPDATED_AT),
    )


def stream_load_and_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the current invoice table from a change stream and a key snapshot stream."""
    store = Store.scratch(spark, "stream-deletes")
    _run_micro_batches(
        store,
        lambda changes, snapshots: sync_with_deletes(
            store, INVOICES, changes, snapshots
        ),
        _split_by_range(inputs.invoice_changes(spark, folder), RECORD_ID),
        _split_by_range(inputs.read_key_snapshots(spark, folder, INVOICES), TAKEN_AT),
    )
    output_columns = [*loader_columns("record_id"), "invoice_amount", "status", DELETED]
    return (
        store.layer(INVOICES, Layer.CURRENT)
        .read()
        .select(integration_id_column(INVOICES), *output_columns)
    )


def stream_run_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the run log and return each batch's latest status, failures and overruns."""
    monitor = RunMonitor(Store.scratch(spark, "stream-monitor"))
    run_log = read_input(spark, folder, "run_log")
    _run_micro_batches(
        monitor.store, monitor.follow, _split_by_range(run_log, "logged_at")
    )
    return monitor.status.read()
