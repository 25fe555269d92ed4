"""Reconciliation checks between source-reported, landed and loaded data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.flags import SUCCESS
from instep.functions.names import quoted
from instep.model import BULK, DATA
from instep.operators.registry import select_tables
from instep.operators.routing import FILE_KEYS, is_data_record
from instep.operators.warehouse import INTEGRATION_ID


def reconcile_manifests(manifest_rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare the files required by manifests with the landed files, returning one row per file."""
    expected = (
        manifest_rows.filter(F.col("download_required") == "Y")
        .dropna(subset=[*FILE_KEYS])
        .groupBy(*FILE_KEYS)
        .agg(F.count("*").alias("times_listed"))
    )
    verdict = (
        F.when(F.col("record_count").isNull(), "NOT_LANDED")
        .when(F.col("times_listed").isNull(), "NOT_LISTED")
        .otherwise("OK")
    )
    joined = expected.join(landed, [*FILE_KEYS], "full_outer")
    return joined.withColumn("verdict", verdict).fillna(0, ["times_listed"])


def reconcile_row_counts(
    statuses: DataFrame, files: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compare source-reported, delivered and loaded row counts per bulk table and run.

    ``files`` is the output of :func:`instep.operators.records.summarize_file_validation`.
    """
    tables = select_tables(registry, source_type=BULK).select(
        "table_id", F.col("datastore_name").alias("name")
    )
    reported = (
        statuses.filter((F.col("status") == SUCCESS) & F.col("run_id").isNotNull())
        .groupBy("name", "run_id")
        .agg(F.sum(F.coalesce("row_count", F.lit(0))).alias("reported_rows"))
        .join(tables, "name")
        .drop("name")
    )
    loaded_rows = F.when(F.col("reason").isNull(), F.col("record_count")).otherwise(0)
    delivered = (
        files.filter(F.col("file_kind") == DATA)
        .groupBy("table_id", "run_id")
        .agg(
            F.sum("record_count").alias("delivered_rows"),
            F.sum(loaded_rows).alias("loaded_rows"),
        )
        .join(tables, "table_id", "left_semi")
    )
    verdict = (
        F.when(F.col("reported_rows").isNull(), "NOT_REPORTED")
        .when(F.col("reported_rows") != F.col("delivered_rows"), "DELIVERY_DIFFERS")
        .when(F.col("loaded_rows") < F.col("delivered_rows"), "ROWS_REJECTED")
        .otherwise("OK")
    )
    joined = reported.join(delivered, ["table_id", "run_id"], "full_outer")
    return joined.fillna(0, ["delivered_rows", "loaded_rows"]).withColumn(
        "verdict", verdict
    )


def find_resent_files(records: DataFrame) -> DataFrame:
    """Find files with the same name and data records as a file from an earlier run.

    Later runs take precedence in a merge, so loading such a file reverts every change made since.
    Files are compared by a 128-bit sum of their record hashes, which can be computed in parallel.
    """
    hash_sums = [
        F.sum(
            F.xxhash64(F.lit(seed), "record_no", "record_text").cast("decimal(20, 0)")
        )
        for seed in (0, 1)
    ]
    files = (
        records.filter(is_data_record())
        .groupBy(*FILE_KEYS)
        .agg(F.count("*").alias("record_count"), F.array(*hash_sums).alias("content"))
    )
    first_run = F.min("run_id").over(
        Window.partitionBy("file_name", "record_count", "content")
    )
    with_first_run = files.select(
        *FILE_KEYS, "record_count", first_run.alias("first_run_id")
    )
    return with_first_run.filter(F.col("run_id") > F.col("first_run_id"))


def find_mismatched_rows(
    current: DataFrame, warehouse: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Find integration IDs that exist in only one table or whose values in ``columns`` differ.

    Each side's values are returned in the ``current`` and ``warehouse`` structs.
    """
    values = F.struct(*map(quoted, columns))
    joined = current.select(INTEGRATION_ID, values.alias("current")).join(
        warehouse.select(INTEGRATION_ID, values.alias("warehouse")),
        INTEGRATION_ID,
        "full_outer",
    )
    current_row = F.col("current")
    warehouse_row = F.col("warehouse")
    diffs = [
        F.when(~current_row[name].eqNullSafe(warehouse_row[name]), name)
        for name in columns
    ]
    mismatch_type = (
        F.when(warehouse_row.isNull(), "ONLY_CURRENT")
        .when(current_row.isNull(), "ONLY_WAREHOUSE")
        .otherwise("DIFFERENT")
    )
    return joined.filter(~current_row.eqNullSafe(warehouse_row)).select(
        INTEGRATION_ID,
        mismatch_type.alias("finding"),
        F.when(mismatch_type == "DIFFERENT", F.concat_ws(",", *diffs)).alias(
            "differing_columns"
        ),
        current_row,
        warehouse_row,
    )
