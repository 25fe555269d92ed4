"""Warehouse loads, user-defined transforms and downstream sync."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from instep.functions.keys import row_text
from instep.functions.times import timestamp_literal
from instep.functions.types import NUMERIC, exact_difference
from instep.model import INSERT_TIME, RUN_ID, DeltaWindow, Layer, make_run_id
from instep.operators.layers import union_with_defaults
from instep.operators.merge import current_rows
from instep.operators.migration import migrate_schema
from instep.operators.reconciliation import find_mismatched_rows
from instep.operators.records import sound_records, parse_records
from instep.operators.registry import get_table_specs
from instep.operators.warehouse import (
    DELETE_FLAG,
    ERP_SOURCE_ID,
    INTEGRATION_ID,
    SOURCE_ID,
    UPDATED_AT,
    WRITTEN_BY_RUN,
)
from instep.operators.windows import (
    build_daily_windows,
    filter_delta,
    get_spanning_window,
    get_successful_windows,
)
from instep.plans import fixed_assets, master_data
from instep.plans.audit import count_dataset_rows
from instep.plans.chain import run_chain
from instep.plans.deletes import reconcile_tables
from instep.plans.downstream import SyncTask, run_sync_batch
from instep.plans.module_load import ModuleLoad
from instep.plans.module_warehouse import load_warehouse_tables, warehouse_table
from instep.plans.totals import refresh_totals
from instep.plans.transforms import (
    append_per_run,
    raise_first_failure,
    run_transform,
    run_sql_step,
)
from instep.plans.warehouse import load_warehouse, process_replay_requests
from instep.plans.writes import merge_current
from instep.queries import inputs
from instep.queries.inputs import (
    INVOICE_BATCH,
    INVOICE_MAPPING,
    INVOICE_WAREHOUSE_TABLE,
    INVOICES,
    JOURNAL_LINES,
    integration_id_column,
    loader_columns,
    read_input,
)
from instep.runtime import (
    distinct_values,
    create_empty_df,
    run_in_parallel,
    create_local_df,
    materialize,
)
from instep.sources.extracts import InboundFolder
from instep.sources.store import Store

SYNC_BATCH = "AR_DOWNSTREAM_SYNC"
BALANCE_GROUPS = ["ledger_id", "account_id", "period_name", "currency_code"]
BALANCE_SUMS = {"total_dr": "entered_dr", "total_cr": "entered_cr"}

INVOICE_ACTIVITY_STEP = """
SELECT :run_id AS run_id, :window_to AS window_to, currency_code,
       count(*) AS changes, count(DISTINCT coalesce(invoice_id, 0)) AS invoices,
       max(invoice_amount) AS largest_amount
FROM {changes}
WHERE (:window_from IS NULL OR loaded_at > :window_from) AND loaded_at <= :window_to
GROUP BY currency_code
"""

_REPLAY_SCHEMA = (
    "request_no int, integration_id string, record_id long, invoice_amount decimal(38, 9), "
    "status string, merge_action string"
)
_WAREHOUSE_SCHEMA = (
    "table_id string, integration_id string, row_text string, data_source_num_id int, "
    "delete_flag string"
)
_ACTIVITY_SCHEMA = (
    "run_id long, window_to timestamp, currency_code string, changes long, invoices long, "
    "largest_amount decimal(38, 9)"
)
_SYNC_RESULT_SCHEMA = (
    "task_no int, task_name string, integration_id string, data_source_num_id int, "
    "invoice_amount decimal(38, 9), status string, delete_flag string, snapshot_date date"
)


def _full_load_window() -> DeltaWindow:
    """Return an unbounded delta window with a run ID based on the current time."""
    return DeltaWindow(make_run_id(datetime.now(timezone.utc)))


def warehouse_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delta window of each successful invoice run into the warehouse table."""
    store = Store.scratch(spark, "warehouse-load")
    warehouse = inputs.copy_warehouse_to_store(store, folder)
    windows = get_successful_windows(
        read_input(spark, folder, "run_log"), INVOICE_BATCH
    )
    if spanning_window := get_spanning_window(windows):
        changes = inputs.invoice_changes(spark, folder)
        loaded_changes = changes.filter(
            F.col(INSERT_TIME) <= timestamp_literal(spanning_window.end)
        )
        current = current_rows(
            loaded_changes, INVOICES.narrowed(*INVOICE_MAPPING.columns.values())
        )
        ledger = store.ledger(INVOICE_BATCH)
        load_warehouse(
            warehouse,
            current,
            INVOICE_MAPPING,
            spanning_window,
            ledger,
            backlog=windows,
        )
    return warehouse.read()


def registry_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every warehouse table in the registry, including soft deletes, and return the rows."""
    store = Store.scratch(spark, "registry-warehouse")
    registry = read_input(spark, folder, "table_registry")
    records = read_input(spark, folder, "extract_records")
    loader = ModuleLoad(store, registry, layers=[Layer.CURRENT])
    loader.run(records, keyed=True, with_warehouse=True)
    reconcile_tables(store, registry, records, with_warehouse=True)
    raise_first_failure(
        load_warehouse_tables(store, registry, datetime.now(timezone.utc))
    )

    table_dfs = [create_empty_df(spark, _WAREHOUSE_SCHEMA)]
    for spec in get_table_specs(registry, keyed=True, with_warehouse=True):
        if (table := warehouse_table(store, spec)).exists():
            extra_columns = {
                "table_id": F.lit(spec.table_id),
                "row_text": row_text(spec.columns),
            }
            table_dfs.append(table.read().withColumns(extra_columns))
    return union_with_defaults(table_dfs, table_dfs[0].schema)


def post_load_balances_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each daily window, merge the changed journal lines, then update account balances."""
    store = Store.scratch(spark, "balances")
    spec = JOURNAL_LINES.narrowed(*BALANCE_GROUPS, *BALANCE_SUMS.values())
    changes = inputs.read_journal_changes(spark, folder)
    lines = store.layer(spec, Layer.CURRENT)
    balances = store.table("warehouse", "DW_GL_BALANCES")

    def merge_lines(window: DeltaWindow) -> None:
        merge_current(lines, filter_delta(changes, INSERT_TIME, window), spec)

    def update_balances(_: DeltaWindow) -> None:
        refresh_totals(balances, lines, BALANCE_GROUPS, BALANCE_SUMS)

    windows = build_daily_windows(changes, INSERT_TIME) or [_full_load_window()]
    steps = {"merge_lines": merge_lines, "update_balances": update_balances}
    raise_first_failure(run_transform(store.ledger("GL_BALANCES"), steps, windows))
    net_amount = exact_difference(F.col("total_dr"), F.col("total_cr"))
    return balances.read().withColumn("net_amount", net_amount)


def adhoc_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Process pending invoice replay requests and return the rows upserted by each."""
    store = Store.scratch(spark, "adhoc")
    control = inputs.copy_input_to_store(store, folder, "batch_control")
    warehouse = inputs.copy_warehouse_to_store(store, folder)
    spec = INVOICES.narrowed(*INVOICE_MAPPING.columns.values())
    current = materialize(
        current_rows(inputs.invoice_changes(spark, folder), spec), "invoices"
    )
    ledger = store.ledger(INVOICE_BATCH)
    run_id = _full_load_window().run_id

    upserted_dfs = [create_empty_df(spark, _REPLAY_SCHEMA)]
    for replay in process_replay_requests(
        control, warehouse, current, INVOICE_MAPPING, ledger, run_id
    ):
        existing_keys = replay.warehouse_before.select(
            INTEGRATION_ID, F.lit("UPDATE").alias("merge_action")
        )
        replayed_df = replay.reloaded.select(
            F.lit(replay.request_no).alias("request_no"),
            integration_id_column(spec),
            *loader_columns("record_id"),
            *("invoice_amount", "status"),
        )
        upserted_dfs.append(
            replayed_df.join(existing_keys, INTEGRATION_ID, "left").fillna(
                {"merge_action": "INSERT"}
            )
        )
    return union_with_defaults(upserted_dfs)


def downstream_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the invoice table's sync tasks and return the target rows of each successful task."""
    control = inputs.copy_input_to_store(
        Store.scratch(spark, "sync-control"), folder, "batch_control"
    )
    downstream = Store.scratch(spark, "downstream")
    sources = {INVOICE_WAREHOUSE_TABLE: read_input(spark, folder, "warehouse_invoices")}
    target_dfs = [create_empty_df(spark, _SYNC_RESULT_SCHEMA)]
    for result in run_sync_batch(
        control, sources, downstream, SYNC_BATCH, _full_load_window().run_id
    ):
        if not result.status.error:
            task_columns = {
                "task_no": F.lit(result.task_no),
                "task_name": F.lit(result.task_name),
            }
            target_dfs.append(
                result.task.target(downstream).read().withColumns(task_columns)
            )
    return union_with_defaults(target_dfs, target_dfs[0].schema)


def ingest_transform_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the invoice pipeline end to end and return the downstream table."""
    store = Store.scratch(spark, "chain")
    downstream = Store.scratch(spark, "downstream")
    warehouse = inputs.copy_warehouse_to_store(store, folder)
    task = SyncTask(INVOICE_WAREHOUSE_TABLE, condition=f"{SOURCE_ID} = {ERP_SOURCE_ID}")
    task.target(downstream).replace(warehouse.read().filter(task.condition))
    inbound = InboundFolder(
        spark,
        store.folder("inbound"),
        INVOICES.columns,
        stamped=True,
        file_format="parquet",
    )
    inbound.deliver(inputs.invoice_changes(spark, folder))

    run_chain(store, INVOICES, inbound, warehouse, INVOICE_MAPPING, downstream, task)
    data_columns = ["customer_id", "invoice_date", "invoice_amount", "status"]
    audit_columns = [DELETE_FLAG, WRITTEN_BY_RUN, UPDATED_AT]
    return (
        task.target(downstream)
        .read()
        .select(INTEGRATION_ID, SOURCE_ID, *data_columns, *audit_columns)
    )


def transform_status(spark: SparkSession, folder: str) -> DataFrame:
    """Cast exchange rates to decimal and return each run's status.

    An invalid rate fails its entire run without affecting other runs.
    """
    store = Store.scratch(spark, "transform")
    changes = inputs.invoice_changes(spark, folder)
    rate_field = StructField("exchange_rate", NUMERIC)
    schema = StructType(
        [
            rate_field if field.name == rate_field.name else field
            for field in changes.schema
        ]
    )
    target = store.table("warehouse", "DW_AR_INVOICE_RATES", schema)

    def convert_rates(window: DeltaWindow) -> DataFrame:
        return migrate_schema(changes.filter(F.col(RUN_ID) == window.run_id), schema)

    windows = [DeltaWindow(run_id) for run_id in distinct_values(changes, RUN_ID)]
    statuses = append_per_run(
        store.ledger("AR_RATES"), "rates", convert_rates, target, windows
    )
    status_rows = [
        {
            "run_id": step.run_id,
            "status": step.status,
            "id": step.job_id,
            "text": step.message,
        }
        for step in statuses
    ]
    status_df = create_local_df(
        spark, status_rows, "run_id long, status string, id string, text string"
    )
    grouped_by_run = target.read().groupBy(*loader_columns("run_id"))
    run_totals = grouped_by_run.agg(
        F.count("*").alias("rows"), F.sum(rate_field.name).alias("rates")
    )
    return status_df.join(run_totals, "run_id", "left").select(
        "run_id",
        F.col("status").alias("job_status"),
        F.coalesce("rows", F.lit(0)).alias("rows_written"),
        F.coalesce("rates", F.lit(0).cast(NUMERIC)).alias("rate_sum"),
        F.col("id").alias("job_id"),
        F.col("text").alias("job_message"),
    )


def sql_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a SQL step that aggregates invoice activity by currency for each daily window."""
    store = Store.scratch(spark, "sql-transform")
    changes = read_input(spark, folder, "invoice_changes")

    def aggregate_activity(window: DeltaWindow) -> DataFrame:
        return run_sql_step(spark, INVOICE_ACTIVITY_STEP, window, changes=changes).to(
            schema
        )

    schema = StructType.fromDDL(_ACTIVITY_SCHEMA)
    target = store.table("warehouse", "DW_AR_ACTIVITY", schema)
    windows = build_daily_windows(changes, "loaded_at")
    ledger = store.ledger("AR_ACTIVITY")
    raise_first_failure(
        append_per_run(ledger, "activity", aggregate_activity, target, windows)
    )
    return target.read()


def master_data_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the link, unit, contact, site and region tables, and return their rows as text."""
    store = Store.scratch(spark, "master-data")
    registry = read_input(spark, folder, "table_registry")
    specs = inputs.get_registered_specs(registry, inputs.ORG_LINKS, inputs.SITES)
    records = read_input(spark, folder, "extract_records")
    ModuleLoad(store, registry).run(
        records, table_ids=[spec.table_id for spec in specs]
    )
    subject_area = master_data.MasterData(store, *specs)
    raise_first_failure(
        run_transform(
            store.ledger("MD_TRANSFORM"), subject_area.steps(), [_full_load_window()]
        )
    )
    return union_with_defaults(
        table.read().select(
            F.lit(name).alias("table_name"),
            INTEGRATION_ID,
            row_text(subject_area.mart.live_rows(name).schema).alias("row_text"),
        )
        for name, table in store.tables(subject_area.mart.dataset).items()
    )


def fixed_asset_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the five fixed-asset tables and return each asset's value per depreciation book."""
    store = Store.scratch(spark, "fixed-assets")
    registry = read_input(spark, folder, "table_registry")
    specs = inputs.get_registered_specs(registry, inputs.HOLDINGS, inputs.WRITE_DOWNS)
    table_ids = [spec.table_id for spec in specs]
    records = read_input(spark, folder, "extract_records")
    ModuleLoad(store, registry).run(records, table_ids=table_ids)
    reconcile_tables(store, registry, records, table_ids=table_ids)
    subject_area = fixed_assets.FixedAssets(store, *specs)
    raise_first_failure(
        run_transform(
            store.ledger("FA_TRANSFORM"), subject_area.steps(), [_full_load_window()]
        )
    )
    return subject_area.mart.live_rows(fixed_assets.BOOKS)


def flatten_org_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return every organisation-ancestor pair from the current replicated links."""
    registry = read_input(spark, folder, "table_registry")
    links_spec = inputs.ORG_LINKS
    [deployed_spec] = inputs.get_registered_specs(
        registry, replace(links_spec, keys=())
    )
    records = sound_records(
        inputs.read_data_file_records(spark, folder, links_spec.table_id)
    )
    current = current_rows(parse_records(records, deployed_spec.columns), links_spec)
    return master_data.find_org_ancestors(master_data.select_org_links(current))


def current_warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile current and warehouse invoices, returning mismatches and the differing columns."""
    compare_columns = ["customer_id", "currency_code", "invoice_amount", "status"]
    current = current_rows(
        inputs.invoice_changes(spark, folder), INVOICES.narrowed(*compare_columns)
    )
    warehouse_erp_df = read_input(spark, folder, "warehouse_invoices").filter(
        F.col(SOURCE_ID) == ERP_SOURCE_ID
    )
    return find_mismatched_rows(
        current.select(integration_id_column(INVOICES), *compare_columns),
        warehouse_erp_df,
        compare_columns,
    ).select(
        INTEGRATION_ID,
        "finding",
        "differing_columns",
        F.col("current.invoice_amount").alias("current_amount"),
        F.col("warehouse.invoice_amount").alias("warehouse_amount"),
    )


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse invoices to one table per year and count the ERP rows in each."""
    store = Store.scratch(spark, "yearly")
    year_expr = F.coalesce(F.year("invoice_date").cast("string"), F.lit("UNDATED"))
    stage_table = store.table("stage", INVOICE_WAREHOUSE_TABLE, partition_by=["year"])
    stage_table.replace(
        read_input(spark, folder, "warehouse_invoices").withColumn("year", year_expr)
    )
    staged_df = stage_table.read()

    def write_year_table(year: str) -> None:
        year_df = staged_df.filter(F.col("year") == year).drop("year")
        store.table("warehouse", f"{INVOICE_WAREHOUSE_TABLE}_{year}").replace(year_df)

    run_in_parallel(spark, write_year_table, distinct_values(staged_df, "year"))
    counts = count_dataset_rows(store, "warehouse", F.col(SOURCE_ID) == ERP_SOURCE_ID)
    return counts.withColumnRenamed("matching_rows", "source_rows")
