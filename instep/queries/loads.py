"""Jobs that load delivered files into history and current tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.flags import LOGGED_IN_PROGRESS
from instep.functions.keys import key_columns, row_text
from instep.functions.names import column
from instep.functions.types import NUMERIC, to_canonical_string
from instep.model import (
    BULK,
    DAG_RUN_ID,
    DELETED,
    FIRST_RUN_ID,
    INSERT_TIME,
    RECORD_ID,
    REPORT,
    RUN_ID,
    UPDATE_TIME,
    Layer,
)
from instep.operators.layers import add_audit_columns, union_with_defaults
from instep.operators.merge import key_join_condition
from instep.operators.ranking import add_row_numbers
from instep.operators.registry import get_table_specs
from instep.operators.routing import FILE_KEYS, is_data_record
from instep.plans.intake import Intake
from instep.plans.module_load import (
    ModuleLoad,
    TableResult,
    replay_archive,
    read_layer_tables,
)
from instep.plans.publishing import PublishedObject, publish_tables
from instep.plans.table_load import TableLoad, load_table
from instep.queries import inputs
from instep.queries.inputs import (
    INVOICES,
    JOURNAL_LINES,
    ORG_LINKS,
    loader_columns,
    read_input,
)
from instep.runtime import distinct_values, create_empty_df
from instep.sources.extracts import InboundFolder
from instep.sources.landing import read_records, write_records
from instep.sources.store import Store

_LOADED_ROWS_SCHEMA = (
    "table_id string, record_id long, run_id long, row_text string, history_rows long"
)


def incremental_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the journal lines from CSV deliveries, one per run, and return their current table."""
    store = Store.scratch(spark, "incremental-load")
    csv_options = {"compression": "snappy"}
    inbound = InboundFolder(
        spark,
        store.folder("inbound"),
        JOURNAL_LINES.columns,
        stamped=True,
        options=csv_options,
    )
    inbound.deliver(inputs.read_journal_changes(spark, folder))
    load_table(store, JOURNAL_LINES, inbound, store.folder("archive"))
    current = store.layer(JOURNAL_LINES, Layer.CURRENT).read()
    audit_columns = [INSERT_TIME, UPDATE_TIME, DELETED, DAG_RUN_ID]
    return current.select(
        inputs.integration_id_column(JOURNAL_LINES),
        *JOURNAL_LINES.columns.names,
        *audit_columns,
    )


def bulk_module_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tax module's keyed bulk tables from raw files and return their current rows."""
    table_filters = {"modules": ["TX"], "source_type": BULK, "keyed": True}
    return _load_with_history(spark, folder, "TX_LOAD", **table_filters)


def report_module_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all reports from raw files and return the current rows of those with a primary key."""
    return _load_with_history(spark, folder, "REPORT_LOAD", source_type=REPORT)


def _load_with_history(
    spark: SparkSession, folder: str, batch_name: str, **table_filters
) -> DataFrame:
    """Load the matching tables and return current rows as text, with history row counts per key."""
    store = Store.scratch(spark, "module-load")
    registry = read_input(spark, folder, "table_registry")
    load = ModuleLoad(store, registry, batch_name, empty_stage=True)
    load.run(read_input(spark, folder, "extract_records"), **table_filters)

    table_dfs = [create_empty_df(spark, _LOADED_ROWS_SCHEMA)]
    for spec, current in read_layer_tables(
        store, get_table_specs(registry, **table_filters), Layer.CURRENT
    ):
        history = store.layer(spec, Layer.HISTORY).read()
        version_counts = history.groupBy(*key_columns(spec.columns, spec.keys)).count()
        table_df = current.join(
            version_counts, key_join_condition(current, spec.keys)
        ).select(
            F.lit(spec.table_id).alias("table_id"),
            *loader_columns("record_id", "run_id"),
            row_text(spec.columns).alias("row_text"),
            F.col("count").alias("history_rows"),
        )
        table_dfs.append(table_df)
    return union_with_defaults(table_dfs)


def load_without_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the asset module directly from stage to current and return its current rows."""
    store = Store.scratch(spark, "asset-load")
    registry = read_input(spark, folder, "table_registry")
    table_filters = {"modules": ["FA"], "keyed": True}
    load = ModuleLoad(store, registry, "FA_LOAD", layers=[Layer.CURRENT])
    load.run(read_input(spark, folder, "extract_records"), **table_filters)
    return inputs.union_layer_tables(
        store, get_table_specs(registry, **table_filters), Layer.CURRENT
    ).select(
        "table_id",
        *loader_columns("record_id", "run_id"),
        "row_text",
        F.col(FIRST_RUN_ID).alias("first_run_id"),
    )


def conversion_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of organisation link files into one typed table, without merging."""
    store = Store.scratch(spark, "conversion")
    registry = read_input(spark, folder, "table_registry")
    [spec] = inputs.get_registered_specs(registry, replace(ORG_LINKS, keys=()))
    records = inputs.read_data_file_records(spark, folder, spec.table_id)
    landing_dir = store.folder("landing")
    write_records(records, landing_dir)
    load = ModuleLoad(store, registry, "CONVERSION", layers=[Layer.HISTORY])
    load.run(read_records(spark, landing_dir), table_ids=[spec.table_id])

    # CSV files do not store the input record IDs, so recover them by joining on row position.
    source_records = records.filter(is_data_record()).select(
        *FILE_KEYS, "record_no", "record_id"
    )
    positions = add_row_numbers(
        source_records, FILE_KEYS, ["record_no", "record_id"], "place"
    )
    column_names = [name.lower() for name in ORG_LINKS.columns.names]
    typed = add_audit_columns(
        store.layer(spec, Layer.HISTORY).read(), ORG_LINKS, Layer.HISTORY
    )
    typed = typed.select(RUN_ID, RECORD_ID, *ORG_LINKS.columns.names)
    typed = typed.toDF("run_id", "read_as", *column_names)
    id_mapping = (
        Intake(store).archive.read().select(*FILE_KEYS, "record_id", "record_no")
    )
    id_mapping = id_mapping.toDF(*FILE_KEYS, "read_as", "place").join(
        positions, [*FILE_KEYS, "place"]
    )
    converted = typed.join(id_mapping, ["run_id", "read_as"])
    return converted.select("record_id", "file_name", *column_names)


class _SimulatedLoadFailure(Exception):
    """Raised to abort a load after the history write and before the merge."""


def load_restart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fail the invoice load before the middle run's merge, restart it, and audit every run."""
    store = Store.scratch(spark, "restart")
    changes = inputs.invoice_changes(spark, folder)
    all_run_ids = distinct_values(changes, RUN_ID)
    initial_run_ids = all_run_ids[: math.ceil(len(all_run_ids) / 2)]

    def read_runs(run_ids: Sequence[int]) -> DataFrame:
        return changes.filter(F.col(RUN_ID).isin(list(run_ids)))

    def fail_before_merge(_: DataFrame) -> None:
        raise _SimulatedLoadFailure("halted before the merge")

    TableLoad(store, INVOICES, read_runs).run(initial_run_ids[:-1])
    with suppress(_SimulatedLoadFailure):
        TableLoad(store, INVOICES, read_runs, check=fail_before_merge).run(
            initial_run_ids
        )
    restarted_load = TableLoad(Store(spark, store.root), INVOICES, read_runs)
    restarted_load.run(all_run_ids)

    [run_id_column] = loader_columns("run_id")
    history_by_run = store.layer(INVOICES, Layer.HISTORY).read().groupBy(run_id_column)
    current_by_run = store.layer(INVOICES, Layer.CURRENT).read().groupBy(run_id_column)
    current_totals = current_by_run.agg(
        F.count("*").alias("keys"), F.sum("invoice_amount").alias("amount")
    )
    ledger_entries = restarted_load.ledger.read().filter(F.col("task_name").isNull())
    run_statuses = ledger_entries.groupBy(F.col("batch_run_id").alias("run_id")).agg(
        F.count_if(F.col("status") == LOGGED_IN_PROGRESS).cast("int").alias("attempts"),
        F.max_by("status", "log_id").alias("status"),
    )
    return (
        history_by_run.agg(F.count("*").alias("history_rows"))
        .join(current_totals, "run_id", "left")
        .join(run_statuses, "run_id")
        .select(
            "run_id",
            "history_rows",
            F.coalesce("keys", F.lit(0)).alias("current_rows"),
            F.coalesce("amount", F.lit(0).cast(NUMERIC)).alias("current_amount"),
            "attempts",
            "status",
        )
    )


def archive_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables from the archive in a new environment and return file and row counts."""
    archive = read_input(spark, folder, "extract_records")
    registry = read_input(spark, folder, "table_registry")
    return replay_archive(archive, registry, Store.scratch(spark, "replay")).select(
        "table_id",
        "raw_table_name",
        "files_loaded",
        "files_rejected",
        "history_rows",
        "current_rows",
        "last_run_id",
    )


def wide_number_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load exchange rates of up to 76 digits from CSV files and return them at full precision."""
    store = Store.scratch(spark, "wide-numbers")
    spec = inputs.EXCHANGE_RATES
    changes = read_input(spark, folder, "exchange_rate_changes")
    inbound = InboundFolder(spark, store.folder("inbound"), spec.columns, stamped=True)
    inbound.deliver(changes.withColumnsRenamed(inputs.LOADER_COLUMNS))
    load_table(store, spec, inbound, store.folder("archive"))

    layer_dfs = (
        store.layer(spec, layer).read() for layer in (Layer.HISTORY, Layer.CURRENT)
    )
    history, current = (df.fillna(0, "rate_id") for df in layer_dfs)
    version_counts = history.groupBy("rate_id").agg(
        F.count("*").alias("history_rows"),
        F.count_distinct("conversion_rate").alias("distinct_rates"),
    )
    current_rates = current.select(
        "rate_id", *loader_columns("record_id", "run_id"), "conversion_rate"
    )
    return current_rates.join(version_counts, "rate_id")


def publish_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load and publish all tables, then profile each column via the catalog in a new session."""
    store = Store.scratch(spark, "published")
    registry, records, source_columns, data_dictionary = (
        read_input(spark, folder, name)
        for name in (
            "table_registry",
            "extract_records",
            "source_columns",
            "data_dictionary",
        )
    )
    results = ModuleLoad(store, registry).run(records)
    loaded_ids = [
        table_id
        for table_id in results
        if results[table_id] in (TableResult.LOADED, TableResult.NO_KEY)
    ]
    prefix = f"env_{uuid.uuid4().hex[:8]}_"
    reader_session = spark.newSession()
    unpivoted_dfs = [
        create_empty_df(
            reader_session, "table_id string, layer string, column_no int, value string"
        )
    ]
    for published in publish_tables(
        store, registry, source_columns, data_dictionary, prefix, table_ids=loaded_ids
    ):
        if published.spec.table_id in loaded_ids:
            unpivoted_dfs.append(
                _unpivot_source_columns(reader_session.table(published.name), published)
            )

    group_keys = ["table_id", "layer", "column_no"]
    counts = (
        union_with_defaults(unpivoted_dfs)
        .groupBy(*group_keys)
        .agg(
            (F.count("*") - 1).alias("row_count"),
            F.count("value").alias("filled_count"),
            F.count_distinct("value").alias("distinct_count"),
        )
    )
    object_name = F.when(F.col("layer") == Layer.HISTORY.name, F.col("hist_table_name"))
    return counts.join(
        read_input(reader_session, folder, "table_registry"), "table_id"
    ).select(
        *group_keys,
        object_name.otherwise(F.col("raw_table_name")).alias("object_name"),
        F.element_at("stage_schema.name", F.col("column_no")).alias("stored_name"),
        *counts.columns[len(group_keys) :],
    )


def _unpivot_source_columns(df: DataFrame, published: PublishedObject) -> DataFrame:
    """Unpivot source columns to strings, adding a null per column so empty tables still appear."""
    fields = df.schema.fields[: len(published.spec.columns)]
    string_values = df.select(
        F.array(*(to_canonical_string(column(f.name), f.dataType) for f in fields))
    )
    single_row = df.sparkSession.range(1, numPartitions=1)
    null_row = single_row.select(F.array_repeat(F.lit(None), len(fields)))
    return (
        string_values.union(null_row)
        .toDF("texts")
        .select(F.posexplode("texts"))
        .select(
            F.lit(published.spec.table_id).alias("table_id"),
            F.lit(published.layer).alias("layer"),
            (F.col("pos") + 1).alias("column_no"),
            F.col("col").alias("value"),
        )
    )
