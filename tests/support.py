"""Helpers for building small test tables and collecting results."""

import io
import zipfile
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from instep import TableSpec
from instep.model import INSERT_TIME, RECORD_ID, RUN_ID
from instep.runtime import create_local_df
from instep.sources.ledger import RUN_LOG_SCHEMA

ITEMS = TableSpec(
    name="ITEMS",
    columns=StructType()
    .add("id", "long")
    .add("value", "string")
    .add("changed", "timestamp"),
    keys=("id",),
    order_by="changed",
)

REGISTRY_SCHEMA = """
    table_id string, source_table_name string, datastore_name string, stg_table_name string,
    raw_table_name string, dw_table_name string, dw_sil_proc string, run_ddl_flag boolean,
    module_code string, hist_table_name string, primary_key string, incremental_key string,
    stg_del_table_name string, track_name string, source_type string, specific_cols boolean,
    stage_schema array<struct<name: string, type: string>>"""

CONTROL_SCHEMA = """
    batch_name string, tgt_update_dt timestamp, lag_minutes int,
    schedules array<struct<schedule_id: string, schedule_name: string, is_active: boolean,
        last_run_time: string, dag_run_id: string>>,
    sync_tasks array<struct<task_name: string, source_table: string, skip_task: string,
        full_load_flag: string, snapshot_flag: string, previous_extract_dt: timestamp,
        current_extract_dt: timestamp, force_custom_flag: string, custom_extract_dt: timestamp,
        custom_filter: string, column_list: string>>,
    replay_requests array<struct<task_name: string, is_enabled: boolean, from_dt: timestamp,
        to_dt: timestamp, created_at: timestamp, status: string>>"""

SOURCE_COLUMNS_SCHEMA = """
    object_name string, source_type string, ordinal int, column_name string, data_type string,
    data_scale int, is_primary_key boolean, is_last_update boolean"""

CATALOG_SCHEMA = """
    environment string, owner_name string, table_name string, column_name string,
    data_type string, ordinal int, data_length int, nullable_flag string"""

DICTIONARY_SCHEMA = """
    view_object string, view_attribute string, database_table string, database_column string,
    primary_key_column string"""


def at(hours):
    """Return the UTC timestamp ``hours`` after the start of 2024, or ``None`` for ``None``."""
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    return None if hours is None else start + timedelta(hours=hours)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return create_local_df(spark, row_dicts, schema)


def connect_duckdb_views(directory):
    """Return a DuckDB connection with a view for each Parquet table in ``directory``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(directory).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def row_multiset(arrow_table):
    return Counter(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls first and timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def evaluate(spark, expression, data_type, values):
    """Evaluate ``expression`` with ``values`` as column ``x``, preserving input order."""
    input_df = make_df(spark, f"n int, x {data_type}", enumerate(values))
    return [value for _, value in collect_rows(input_df, "n", expression)]


def make_item_changes(spark, *versions, first_record=1):
    """Build ITEMS changes from (run ID, id, value, change hour). Run n loads at hour 12 * n."""
    schema = StructType([*ITEMS.columns])
    schema.add(RECORD_ID, "long").add(RUN_ID, "long").add(INSERT_TIME, "timestamp")
    rows = [
        (key, value, at(change_hour), record_id, run_id, at(12 * run_id))
        for record_id, (run_id, key, value, change_hour) in enumerate(
            versions, first_record
        )
    ]
    return make_df(spark, schema, rows)


def make_registry_row(table_id, table, columns=None, key=None, order=None, **other):
    """Build a registry row. ``_BIP_`` IDs are reports; ``columns`` is like ``"A NUMERIC, B DATE"``."""
    stage_schema = columns and [
        dict(zip(("name", "type"), c.split())) for c in columns.split(",")
    ]
    return {
        "table_id": table_id,
        "source_table_name": table,
        "datastore_name": f"Erp.{table}",
        "module_code": table_id.split("_")[0],
        "source_type": "BIP" if "_BIP_" in table_id else "BICC",
        "raw_table_name": table,
        "stg_table_name": f"STG_{table}",
        "hist_table_name": f"DL_{table}",
        "stg_del_table_name": f"STG_DEL_{table}",
        "primary_key": key,
        "incremental_key": order,
        "stage_schema": stage_schema,
        **other,
    }


def make_registry(spark, *rows):
    return make_df(spark, REGISTRY_SCHEMA, rows)


def make_raw_records(spark, files):
    """Build a DataFrame of raw records from ``{(run ID, file name): [header, record, ...]}``."""
    schema = (
        "record_id long, run_id long, landed_at timestamp, file_name string, record_no int, "
        "record_text string"
    )
    rows = [
        (run_id, at(12 * run_id), file_name, record_no, text)
        for (run_id, file_name), texts in files.items()
        for record_no, text in enumerate(texts)
        if text is not None
    ]
    return make_df(
        spark, schema, [(record_id, *row) for record_id, row in enumerate(rows)]
    )


def documents(spark, contents):
    """Build a DataFrame of documents from ``{path: content}``."""
    return make_df(spark, "file_path string, content string", contents.items())


def write_files(directory, contents):
    """Write files from ``{relative path: text or bytes}``, preserving line endings."""
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def zipped(files):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_log(spark, *entries):
    """Build a run log from (batch, run ID, task, status, hour) tuples with an optional message."""
    rows = [
        (log_id, batch, run_id, task, status, "INFO", None, at(hour), *message)
        for log_id, (batch, run_id, task, status, hour, *message) in enumerate(entries)
    ]
    return make_df(spark, RUN_LOG_SCHEMA, rows)


def make_stored_table(store, name, df, **options):
    table = store.table("test", name, **options)
    table.replace(df)
    return table


def physical_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
