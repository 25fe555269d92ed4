"""Queries for table onboarding and registry reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.model import LAYER_NAME_COLUMNS
from instep.operators import requests
from instep.operators.registry import (
    ID_SEQUENCE_KEYS,
    summarize_modules,
    select_tables,
    build_table_tasks,
)
from instep.plans import onboarding
from instep.queries.inputs import (
    read_support_documents,
    read_input,
    copy_input_to_store,
)
from instep.runtime import new_scratch_path
from instep.sources.documents import BULK_REQUEST_HEADERS, read_lookup
from instep.sources.store import Store

_PROPOSED_COLUMNS = [
    *(
        "table_id",
        "file_path",
        "row_no",
        "module_code",
        "datastore_name",
        "source_table_name",
    ),
    *LAYER_NAME_COLUMNS.values(),
    *("primary_key", "incremental_key"),
]


def onboard_bulk_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build registry rows with ids, table names and key lists for the requested datastores."""
    return onboarding.onboard_bulk_tables(
        read_support_documents(spark, folder, "bulk_request"),
        read_input(spark, folder, "table_registry"),
        read_input(spark, folder, "data_dictionary"),
        read_input(spark, folder, "source_columns"),
        new_scratch_path(spark, "onboarding"),
    ).select(*_PROPOSED_COLUMNS)


def onboard_report_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build registry rows with ids and table names for the requested reports."""
    return onboarding.onboard_report_tables(
        read_support_documents(spark, folder, "report_request"),
        read_input(spark, folder, "table_registry"),
        new_scratch_path(spark, "onboarding"),
    ).select(*_PROPOSED_COLUMNS, "run_ddl_flag")


def register_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the request files to a stored registry sequentially and return their outcomes."""
    store = Store.scratch(spark, "registration")
    registration = onboarding.register_tables(
        copy_input_to_store(store, folder, "table_registry"),
        read_support_documents(spark, folder, "bulk_request"),
        read_support_documents(spark, folder, "report_request"),
        read_input(spark, folder, "data_dictionary"),
    )
    registration.report_to(store)
    return registration.outcomes


def unknown_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Return requested datastores whose missing or unknown module blocks their request file."""
    request_files = read_support_documents(spark, folder, "bulk_request").select(
        "file_path", "content"
    )
    request_rows = read_lookup(request_files, BULK_REQUEST_HEADERS)
    invalid_requests = requests.unknown_modules(
        request_rows, read_input(spark, folder, "table_registry")
    )
    return invalid_requests.select(*request_rows.columns)


def select_table_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load, delete and transform tasks for three modules and two additional tables."""
    registry = read_input(spark, folder, "table_registry")
    selected_tables = select_tables(
        registry, modules=["GL", "TX", "HR"], table_ids=["FA_001", "MD_001"]
    )
    return build_table_tasks(selected_tables)


def registry_module_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return table count, pending refresh count and max id number per module and source type."""
    return summarize_modules(read_input(spark, folder, "table_registry"))


def renumber_table_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Renumber a stored registry's ids to remove gaps and return each table's old and new id."""
    registry = copy_input_to_store(
        Store.scratch(spark, "renumbering"), folder, "table_registry"
    )
    return onboarding.renumber_registry(registry).select(
        F.col("table_id").alias("old_table_id"),
        F.col("new_table_id").alias("table_id"),
        *ID_SEQUENCE_KEYS,
        "source_table_name",
    )
