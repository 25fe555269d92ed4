"""Load audit tables from source manifests and status reports, and collect table metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.operators.layers import union_with_defaults
from instep.runtime import create_empty_df
from instep.sources.documents import (
    COLUMN_JSON_LAYOUT,
    STATUS_JSON_LAYOUT,
    JsonLayout,
    flatten_status_json,
    read_column_metadata_json,
    read_manifests,
    unreadable_documents,
)
from instep.sources.store import Store
from instep.sources.table import Transform, Table


def _append_new_documents(
    table: Table, documents: DataFrame, transform: Transform
) -> Table:
    """Transform and append the documents whose ``file_path`` is not already in the table."""
    if table.exists():
        loaded_paths = table.read().select("file_path").distinct()
        documents = documents.join(loaded_paths, "file_path", "left_anti")
    table.append(transform(documents))
    return table


def quarantine_unreadable(
    store: Store, documents: DataFrame, layout: JsonLayout
) -> Table:
    """Quarantine malformed JSON documents that yield no rows, skipping any already quarantined."""
    return _append_new_documents(
        store.table("audit", "unreadable_documents"),
        documents.select("file_path", "content"),
        lambda new_documents: unreadable_documents(new_documents, layout),
    )


def load_file_manifests(store: Store, documents: DataFrame) -> Table:
    """Append the rows of new manifests (``file_path``, ``run_id``, ``content``) to their table."""
    manifests = documents.select("file_path", "run_id", "content")
    return _append_new_documents(
        store.table("audit", "file_manifests"), manifests, read_manifests
    )


def load_extract_status(store: Store, documents: DataFrame) -> Table:
    """Append the entries of new status documents to their table, casting each field to string."""

    def parse_as_strings(new_documents: DataFrame) -> DataFrame:
        fields = {
            name: F.col(name).cast("string") for name in STATUS_JSON_LAYOUT.columns
        }
        return flatten_status_json(new_documents).withColumns(fields)

    quarantine_unreadable(store, documents, STATUS_JSON_LAYOUT)
    statuses = documents.select("file_path", "run_id", "content")
    return _append_new_documents(
        store.table("audit", "extract_status"), statuses, parse_as_strings
    )


def describe_datastores(store: Store, documents: DataFrame) -> DataFrame:
    """Return the column metadata from saved JSON documents, quarantining unreadable ones."""
    quarantine_unreadable(store, documents, COLUMN_JSON_LAYOUT)
    return read_column_metadata_json(documents)


def _measure(
    spark: SparkSession,
    tables: Mapping[str, Table],
    metric_names: tuple[str, ...],
    compute_metrics: Callable[[Table], DataFrame],
) -> DataFrame:
    """Compute one row of metrics per table in a single query plan, so the scans run in parallel."""
    schema = StructType().add("table_name", "string")
    for metric_name in metric_names:
        schema.add(metric_name, "long")
    table_metrics = [
        compute_metrics(table).toDF(*metric_names).withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    ]
    return union_with_defaults([create_empty_df(spark, schema), *table_metrics]).fillna(
        0
    )


def count_dataset_rows(store: Store, dataset: str, condition: Column) -> DataFrame:
    """Count the total rows and the rows matching ``condition`` for each table in a dataset."""

    def count_rows(table: Table) -> DataFrame:
        return table.read().agg(F.count("*"), F.count_if(condition))

    return _measure(
        store.spark, store.tables(dataset), ("total_rows", "matching_rows"), count_rows
    )


def get_table_sizes(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """Return each table's row count and size in bytes, reading only file metadata."""

    def compute_size(table: Table) -> DataFrame:
        per_file = table.read_with_files().groupBy("_file", "_file_size").count()
        return per_file.agg(F.sum("count"), F.sum("_file_size"))

    return _measure(spark, tables, ("row_count", "size_bytes"), compute_size)
