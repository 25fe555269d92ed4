"""Table lineage derived from the warehouse load scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from instep.operators import lineage
from instep.queries.inputs import read_support_documents
from instep.runtime import new_scratch_path
from instep.sources.extracts import export_csv, read_extract

WAREHOUSE_SCHEMAS = ("FIN_DM", "FIN_ANALYTICS")


def script_table_references(spark: SparkSession, folder: str) -> DataFrame:
    """Export each script's warehouse table references to CSV and return the exported rows."""
    references = lineage.extract_table_references(
        read_support_documents(spark, folder, "script"), WAREHOUSE_SCHEMAS
    )
    export_path = new_scratch_path(spark, "mentions")
    export_csv(references, export_path)
    return read_extract(spark, export_path, references.schema)


def lineage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the downstream tables that must be reloaded when each warehouse table changes."""
    return lineage.compute_downstream_impact(
        read_support_documents(spark, folder, "script"), WAREHOUSE_SCHEMAS
    )


def transform_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each warehouse table's load wave, or null if a dependency cycle blocks it."""
    return lineage.compute_load_order(
        read_support_documents(spark, folder, "script"), WAREHOUSE_SCHEMAS
    )
