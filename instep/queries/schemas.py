"""Queries for column metadata and for schema generation, deployment and migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from instep.functions.times import utc_date
from instep.functions.types import NUMERIC
from instep.model import AUDIT_FIELDS, BULK, DELETED, INSERT_DAY, REPORT
from instep.operators import catalogs, columns
from instep.operators.migration import SchemaMigrationError
from instep.operators.registry import get_table_specs
from instep.plans import deployment
from instep.plans.audit import describe_datastores
from instep.queries.inputs import (
    read_support_documents,
    read_input,
    read_source_catalog,
    copy_input_to_store,
)
from instep.runtime import create_empty_df, run_in_parallel, materialize
from instep.sources import documents
from instep.sources.store import Store
from instep.sources.table import Table

NEXT_INVOICE_HISTORY = (
    StructType()
    .add("record_id", "long")
    .add("run_id", "long")
    .add("loaded_at", "timestamp")
    .add("invoice_id", NUMERIC)
    .add("invoice_number", "string")
    .add("customer_id", "string")
    .add("invoice_date", "date")
    .add("invoice_amount", NUMERIC)
    .add("status", "string")
    .add("payment_terms", "string")
    .add(AUDIT_FIELDS[DELETED])
    .add(AUDIT_FIELDS[INSERT_DAY])
)

_METADATA_COLUMNS = [
    "file_path",
    "ordinal",
    "datastore_name",
    *documents.COLUMN_METADATA_HEADERS,
]


def _read_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "source_columns")


def _read_sample_headers(spark: SparkSession, folder: str) -> DataFrame:
    return documents.read_header_names(
        read_support_documents(spark, folder, "sample_extract")
    )


def _read_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    return documents.read_lookup(
        read_support_documents(spark, folder, "synonyms"), documents.SYNONYM_HEADERS
    )


def _create_deployed_store(
    spark: SparkSession, folder: str, source_type: str
) -> tuple[Store, Table]:
    """Create a store with the registry and the pending tables at their registered schemas."""
    store = Store.scratch(spark, "deployment")
    registry = copy_input_to_store(store, folder, "table_registry")
    pending_specs = get_table_specs(
        registry.read(), source_type=source_type, pending=True
    )
    existing_specs = [spec for spec in pending_specs if spec.columns.names]
    run_in_parallel(
        spark, lambda spec: deployment.create_layer_tables(store, spec), existing_specs
    )
    return store, registry


def deploy_bulk_schemas_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create or migrate the layers and view of each pending bulk table, and list their columns."""
    return deployment.deploy_bulk_schemas(
        *_create_deployed_store(spark, folder, BULK),
        _read_source_columns(spark, folder),
        _read_sample_headers(spark, folder),
        read_input(spark, folder, "data_dictionary"),
    ).columns


def deploy_report_schemas_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create or migrate the layers of each pending report table, and list their columns."""
    return deployment.deploy_report_schemas(
        *_create_deployed_store(spark, folder, REPORT),
        _read_source_columns(spark, folder),
        read_source_catalog(spark, folder),
    ).columns


def migrate_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the invoice history to a new schema that keeps, casts, drops and adds columns."""
    history = Store.scratch(spark, "migration").table(
        "AR", "DL_INVOICES", None, [INSERT_DAY]
    )
    changes = read_input(spark, folder, "invoice_changes")
    history.replace(changes.withColumn(INSERT_DAY, utc_date("loaded_at")))
    deployment.migrate_table(history, NEXT_INVOICE_HISTORY)
    return history.read().drop(INSERT_DAY)


def migration_cast_check(spark: SparkSession, folder: str) -> DataFrame:
    """Try to migrate exchange rates to a numeric type and return the values that fail the cast."""
    table = Store.scratch(spark, "cast-check").table("AR", "DL_INVOICES")
    table.replace(read_input(spark, folder, "invoice_changes"))
    rate_field = StructField("exchange_rate", NUMERIC)
    target_schema = StructType(
        [rate_field if f.name == rate_field.name else f for f in table.version().schema]
    )
    try:
        deployment.migrate_table(
            table, target_schema, {"first_run_id": F.min("run_id")}
        )
        invalid_values = create_empty_df(
            spark, "value string, row_count long, first_run_id long"
        )
    except SchemaMigrationError as error:
        invalid_values = error.values
    rows_kept = F.lit(table.read().count()).cast("long").alias("rows_kept")
    return invalid_values.select(
        F.col("value").alias(rate_field.name), "row_count", "first_run_id", rows_kept
    )


def read_column_metadata_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the source's saved JSON datastore metadata into one row per column."""
    metadata_files = read_support_documents(spark, folder, "columns_json")
    return describe_datastores(Store.scratch(spark, "metadata"), metadata_files).select(
        *_METADATA_COLUMNS
    )


def read_column_metadata_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse manually maintained CSV metadata into one row per column."""
    metadata_files = read_support_documents(spark, folder, "columns_csv")
    return documents.read_column_metadata_csv(metadata_files).select(*_METADATA_COLUMNS)


def bulk_table_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored column names, order and types for every datastore."""
    return columns.build_bulk_schemas(_read_source_columns(spark, folder))


def enrich_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each bulk column with its database columns from the data dictionary, if any."""
    data_dictionary = read_input(spark, folder, "data_dictionary")
    return columns.enrich_columns(_read_source_columns(spark, folder), data_dictionary)


def friendly_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bulk column's view alias from the data dictionary, or a derived fallback."""
    data_dictionary = read_input(spark, folder, "data_dictionary")
    return columns.resolve_friendly_names(
        _read_source_columns(spark, folder), data_dictionary
    )


def key_and_column_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return ordered lists of each source object's columns, primary keys and incremental keys."""
    return columns.column_lists(_read_source_columns(spark, folder))


def restrict_to_delivered_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each datastore's columns to those present in its sample extracts."""
    bulk_columns = columns.filter_by_source_type(
        _read_source_columns(spark, folder), BULK
    ).select("object_name", "ordinal", "column_name", "data_type", "is_primary_key")
    return columns.restrict_to_delivered(
        bulk_columns.distinct(), _read_sample_headers(spark, folder)
    )


def type_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's columns in order, with types resolved from the source catalog."""
    catalog = read_source_catalog(spark, folder)
    return columns.resolve_report_column_types(
        _read_source_columns(spark, folder), catalog
    )


def resolve_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog columns of all report tables, resolving synonyms to their base tables."""
    report_columns = columns.filter_by_source_type(
        _read_source_columns(spark, folder), REPORT
    )
    table_names = report_columns.select(F.col("object_name").alias("name"))
    return catalogs.resolve_synonyms(
        read_source_catalog(spark, folder), _read_synonyms(spark, folder), table_names
    )


def synonym_chain_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each synonym chain to its base table in the source."""
    return catalogs.resolve_synonym_targets(
        read_source_catalog(spark, folder), _read_synonyms(spark, folder)
    )


def warehouse_column_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Return each datastore's default warehouse column mapping, with audit columns first."""
    return columns.build_warehouse_mappings(_read_source_columns(spark, folder))


def schema_diff_environments(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the development and test warehouse schemas column by column."""
    return catalogs.schema_diff(
        read_input(spark, folder, "catalog_columns"), "dev", "sit"
    )


def metadata_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns added, dropped or changed in the source's next release."""
    metadata_files = read_support_documents(spark, folder, "columns_json")
    latest_metadata = materialize(
        documents.get_latest_metadata_documents(metadata_files), "descriptions"
    )
    return columns.release_diff(
        _read_source_columns(spark, folder),
        documents.read_column_metadata_json(latest_metadata),
        latest_metadata.select("datastore_name"),
    )
