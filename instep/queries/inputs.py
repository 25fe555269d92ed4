"""Readers for the tables in an input folder, and specs for its source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.functions.keys import integration_id, row_text
from instep.functions.types import BIGNUMERIC, NUMERIC, WIDE_NUMBER, to_struct_field
from instep.model import DATA, INSERT_TIME, RECORD_ID, RUN_ID, Layer, TableSpec
from instep.operators.catalogs import filter_by_environment
from instep.operators.layers import union_with_defaults
from instep.operators.registry import get_table_specs
from instep.operators.routing import files_of, route_files
from instep.operators.warehouse import INTEGRATION_ID, WarehouseMapping
from instep.plans.module_load import read_layer_tables
from instep.runtime import create_empty_df
from instep.sources.store import Store
from instep.sources.table import Table

JOURNAL_LINES = TableSpec(
    name="JOURNAL_LINES",
    module="GL",
    keys=("je_header_id", "je_line_num"),
    order_by="last_update_date",
    columns=StructType()
    .add("je_header_id", "long")
    .add("je_line_num", "long")
    .add("ledger_id", "long")
    .add("account_id", "long")
    .add("period_name", "string")
    .add("effective_date", "date")
    .add("currency_code", "string")
    .add("entered_dr", NUMERIC)
    .add("entered_cr", NUMERIC)
    .add("status", "string")
    .add("description", "string")
    .add("last_updated_by", "string")
    .add("last_update_date", "timestamp"),
)

INVOICES = TableSpec(
    name="INVOICES",
    module="AR",
    keys=("invoice_id",),
    order_by="last_update_date",
    columns=StructType()
    .add("invoice_id", "long")
    .add("invoice_number", "string")
    .add("customer_id", "long")
    .add("invoice_date", "timestamp")
    .add("currency_code", "string")
    .add("invoice_amount", NUMERIC)
    .add("exchange_rate", "string")
    .add("status", "string")
    .add("comments", "string")
    .add("last_update_date", "timestamp"),
)

EXCHANGE_RATES = TableSpec(
    name="EXCHANGE_RATES",
    module="GL",
    keys=("rate_id",),
    order_by="last_update_date",
    columns=StructType()
    .add("rate_id", "long")
    .add("from_currency", "string")
    .add("to_currency", "string")
    .add("rate_type", "string")
    .add("rate_date", "date")
    .add(to_struct_field("conversion_rate", WIDE_NUMBER))
    .add("last_update_date", "timestamp"),
)

INVOICE_BATCH = "AR_INVOICE_LOAD"
INVOICE_WAREHOUSE_TABLE = "DW_AR_INVOICES"
INVOICE_MAPPING = WarehouseMapping(
    keys=INVOICES.keys,
    columns={
        "invoice_id": "invoice_id",
        "invoice_number": "invoice_number",
        "customer_id": "customer_id",
        "invoice_date": "invoice_date",
        "currency_code": "currency_code",
        "invoice_amount": "invoice_amount",
        "status": "status",
    },
)

# Registered tables used by specific queries, with the columns those queries require.
ORG_LINKS = TableSpec(
    name="ORG_LINKS",
    table_id="MD_001",
    keys=("LINKID",),
    order_by="LINKLASTUPDATEDATE",
    columns=StructType()
    .add("LINKCHILDID", NUMERIC)
    .add("LINKCODE", "string")
    .add("LINKCOMMENTS", "string")
    .add("LINKENDDATE", "date")
    .add("LINKID", NUMERIC)
    .add("LINKLASTUPDATEDATE", "timestamp")
    .add("LINKPARENTID", NUMERIC)
    .add("LINKSHARE", NUMERIC)
    .add("LINKSTARTDATE", "date"),
)
SITES = TableSpec(
    name="SITES",
    table_id="HR_BIP_005",
    columns=StructType()
    .add("SITE_CODE", "string")
    .add("SITE_NAME", "string")
    .add("REGION_NAME", "string")
    .add("FLOOR_AREA", NUMERIC),
)
HOLDINGS = TableSpec(
    name="HOLDINGS",
    table_id="FA_001",
    keys=("ASSETNO",),
    columns=StructType()
    .add("ASSETNO", NUMERIC)
    .add("COST", NUMERIC)
    .add("DESCRIPTION", "string")
    .add("INSERVICEDATE", "date"),
)
WRITE_DOWNS = TableSpec(
    name="WRITE_DOWNS",
    table_id="FA_003",
    keys=("ASSETNO", "BOOKCODE", "CYCLENO", "PERIODNO"),
    columns=StructType()
    .add("AMOUNT", NUMERIC)
    .add("ASSETNO", NUMERIC)
    .add("BOOKCODE", "string")
    .add("CYCLENO", BIGNUMERIC)
    .add("PERIODNO", NUMERIC)
    .add("POSTEDDATE", "date"),
)

# Maps input table column names to the loader's audit column names.
LOADER_COLUMNS = {"record_id": RECORD_ID, "run_id": RUN_ID, "loaded_at": INSERT_TIME}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_journal_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read all journal line change records, renaming the loader columns to audit columns."""
    return read_input(spark, folder, "journal_line_changes").withColumnsRenamed(
        LOADER_COLUMNS
    )


def invoice_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read all invoice change records, renaming the loader columns to audit columns."""
    return read_input(spark, folder, "invoice_changes").withColumnsRenamed(
        LOADER_COLUMNS
    )


def read_key_snapshots(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return read_input(spark, folder, "key_snapshots").filter(
        F.col("source_table") == spec.name
    )


def read_support_documents(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return (
        read_input(spark, folder, "support_files")
        .filter(F.col("kind") == kind)
        .drop("kind")
    )


def read_source_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return filter_by_environment(read_input(spark, folder, "catalog_columns"), "source")


def read_routed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed records, each with its target table and column layout."""
    registry = read_input(spark, folder, "table_registry")
    return route_files(read_input(spark, folder, "extract_records"), registry)


def read_data_file_records(
    spark: SparkSession, folder: str, *table_ids: str
) -> DataFrame:
    """Like :func:`read_routed_records`, but only data files for the given tables (default: all)."""
    registry = read_input(spark, folder, "table_registry")
    return files_of(
        read_input(spark, folder, "extract_records"), registry, DATA, table_ids or None
    )


def get_registered_specs(
    registry: DataFrame, *expected_specs: TableSpec
) -> list[TableSpec]:
    """Return the registry's specs for the expected tables, in the order requested.

    A table that is not registered, not deployed or missing a required key has no stored rows. It
    falls back to its expected spec, whose layers read as empty.
    """
    registered = get_table_specs(
        registry, table_ids=[spec.table_id for spec in expected_specs]
    )
    deployed = {spec.table_id: spec for spec in registered if spec.columns.names}
    spec_pairs = [(deployed.get(spec.table_id, spec), spec) for spec in expected_specs]
    return [
        spec if spec.keys or not fallback.keys else fallback
        for spec, fallback in spec_pairs
    ]


def copy_input_to_store(
    store: Store, folder: str, name: str, dataset: str = "control"
) -> Table:
    """Copy an input table into a store so that a job can modify it."""
    table = store.table(dataset, name)
    table.replace(read_input(store.spark, folder, name))
    return table


def copy_warehouse_to_store(store: Store, folder: str) -> Table:
    return copy_input_to_store(store, folder, "warehouse_invoices", "warehouse")


def integration_id_column(spec: TableSpec) -> Column:
    return integration_id(spec.columns, spec.keys).alias(INTEGRATION_ID)


def loader_columns(*names: str) -> list[Column]:
    """Return audit columns aliased to their names in the input tables."""
    return [F.col(LOADER_COLUMNS[name]).alias(name) for name in names]


def union_layer_tables(
    store: Store, specs: Sequence[TableSpec], layer: Layer
) -> DataFrame:
    """Union a layer's tables, of any schema, as ``table_id``, ``row_text`` and audit columns."""
    placeholder_spec = TableSpec("none", StructType(), table_id="")
    empty_df = create_empty_df(store.spark, placeholder_spec.layer_schema(layer))
    return union_with_defaults(
        df.select(
            F.lit(spec.table_id).alias("table_id"),
            row_text(spec.columns).alias("row_text"),
            *layer.audit_columns,
        )
        for spec, df in [
            (placeholder_spec, empty_df),
            *read_layer_tables(store, specs, layer),
        ]
    )
