"""Data quality checks on landed files and the source's manifests and status documents."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.model import Layer
from instep.operators import durations, reconciliation, records, routing
from instep.operators.ranking import get_top_rows
from instep.operators.registry import get_table_specs
from instep.plans import audit
from instep.plans.module_load import ModuleLoad
from instep.queries.inputs import (
    SITES,
    read_data_file_records,
    read_support_documents,
    read_input,
    read_routed_records,
)
from instep.runtime import run_in_parallel, materialize, new_scratch_path
from instep.sources.documents import (
    MANIFEST_COLUMNS,
    STATUS_JSON_LAYOUT,
    flatten_status_json,
    read_manifests,
)
from instep.sources.extracts import export_csv, read_extract
from instep.sources.store import Store

# Target layout of the site report: maps each output column to its header name.
SITE_REPORT_COLUMNS = {
    "site_code": "SITE_CODE",
    "site_name": "SITE_NAME",
    "region_name": "REGION_NAME",
    "floor_area": "FLOOR_AREA",
    "run_date": "RUN_DATE",
    "report_key": "KEY",
}

TRAINING_CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)


def manifest_audit_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append every run's file manifests to the audit table and return its rows."""
    manifests_df = read_support_documents(spark, folder, "manifest")
    table = audit.load_file_manifests(Store.scratch(spark, "manifests"), manifests_df)
    return table.read().select("file_path", "row_no", "run_id", *MANIFEST_COLUMNS)


def extract_status_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the source's flattened status documents to the status table and return its rows."""
    statuses_df = read_support_documents(spark, folder, "status")
    table = audit.load_extract_status(Store.scratch(spark, "statuses"), statuses_df)
    return table.read().select(
        "file_path", "entry_no", "run_id", *STATUS_JSON_LAYOUT.columns
    )


def route_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every landed file with its target table, if any, and its file kind (data or keys)."""
    files_df = routing.summarize_landed_files(
        read_input(spark, folder, "extract_records")
    )
    routed_df = routing.route_files(
        files_df, read_input(spark, folder, "table_registry")
    )
    return routed_df.select(*routing.FILE_KEYS, "table_id", "file_kind", "record_count")


def validate_extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the records that would fail a typed load and return them with failure reasons."""
    quarantine = Store.scratch(spark, "validation").table("intake", "bad_records")
    quarantine.replace(
        records.bad_records(
            records.validate_records(read_routed_records(spark, folder))
        )
    )
    return quarantine.read().drop("landed_at", "record_text")


def file_soundness(spark: SparkSession, folder: str) -> DataFrame:
    """List every file matched to a table with any validation errors that would quarantine it."""
    matched_df = read_routed_records(spark, folder).filter(
        F.col("table_id").isNotNull()
    )
    return records.summarize_file_validation(records.validate_records(matched_df)).drop(
        "feed"
    )


def header_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find the data files whose header differs from the deployed columns."""
    headers_df = records.extract_file_headers(
        read_input(spark, folder, "extract_records")
    )
    registry_df = read_input(spark, folder, "table_registry")
    return records.detect_header_drift(routing.route_files(headers_df, registry_df))


def optional_extract_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report extract coverage per table and run; missing extracts are listed without failing."""
    registry_df = read_input(spark, folder, "table_registry")
    return routing.compute_delivery_coverage(
        read_input(spark, folder, "extract_records"), registry_df
    )


def conform_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Conform site report files with differing layouts to one schema and export them as CSV."""
    sites_df = read_data_file_records(spark, folder, SITES.table_id)
    conformed_df = records.parse_by_header(sites_df, SITE_REPORT_COLUMNS)
    export_path = new_scratch_path(spark, "conformed")
    export_csv(conformed_df, export_path)
    return read_extract(spark, export_path, conformed_df.schema)


def manifest_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the files listed in each run's manifests with those that landed."""
    landed_df = routing.summarize_landed_files(
        read_input(spark, folder, "extract_records")
    )
    manifests_df = read_manifests(read_support_documents(spark, folder, "manifest"))
    return reconciliation.reconcile_manifests(manifests_df, landed_df)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files already delivered by an earlier run, which would reintroduce stale data."""
    return reconciliation.find_resent_files(
        read_input(spark, folder, "extract_records")
    )


def extract_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the row counts reported by the source with the delivered and loaded counts."""
    return reconciliation.reconcile_row_counts(
        flatten_status_json(read_support_documents(spark, folder, "status")),
        records.summarize_file_validation(
            records.validate_records(read_data_file_records(spark, folder))
        ),
        read_input(spark, folder, "table_registry"),
    )


def integration_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """List every keyed table's integration ids and flag collisions between distinct keys."""
    keyed_df = read_data_file_records(spark, folder).filter(
        F.col("key_positions").isNotNull()
    )
    return records.count_integration_id_collisions(records.sound_records(keyed_df))


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Load all current tables, then rank the tax module's tables by row count, with byte sizes."""
    store = Store.scratch(spark, "sizes")
    registry_df = read_input(spark, folder, "table_registry")
    load = ModuleLoad(store, registry_df, layers=[Layer.CURRENT])
    load.run(read_input(spark, folder, "extract_records"), keyed=True)
    specs = get_table_specs(registry_df, keyed=True)
    run_in_parallel(
        spark, lambda spec: store.layer(spec, Layer.CURRENT).create(), specs
    )

    tables = {
        s.table_id: store.layer(s, Layer.CURRENT) for s in specs if s.module == "TX"
    }
    sizes_df = audit.get_table_sizes(spark, tables).withColumnRenamed(
        "table_name", "table_id"
    )
    named_sizes_df = registry_df.select("table_id", "raw_table_name").join(
        sizes_df, "table_id"
    )
    return get_top_rows(
        named_sizes_df,
        [F.desc("row_count"), F.asc("table_id")],
        len(tables),
        "size_rank",
    )


def extract_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the source-reported extracts, failures, rows, bytes and duration per datastore."""
    return durations.summarize_extracts(
        flatten_status_json(read_support_documents(spark, folder, "status"))
    )


def extract_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on February's status records and predict the durations of later extracts."""
    statuses_df = flatten_status_json(read_support_documents(spark, folder, "status"))
    extracts_df = materialize(durations.filter_valid_extracts(statuses_df), "extracts")
    is_training = F.col("ran_at") < F.lit(TRAINING_CUTOFF)
    predictions_df = durations.DurationModel.fit(
        extracts_df.filter(is_training)
    ).predict(extracts_df.filter(~is_training))
    actual_seconds = F.col("total_duration_in_sec").alias("actual_seconds")
    return predictions_df.select(
        "file_path", "entry_no", actual_seconds, "predicted_seconds"
    )
