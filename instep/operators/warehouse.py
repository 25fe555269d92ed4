"""Warehouse tables that combine rows from multiple source systems, keyed by integration id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.functions.keys import KEY_SEPARATOR, integration_id
from instep.functions.names import column, quoted
from instep.functions.types import cast_if_changed
from instep.operators.merge import upsert

# The warehouse's source system id for the replicated ERP.
ERP_SOURCE_ID = 34

# The audit columns of every warehouse table.
INTEGRATION_ID = "integration_id"
SOURCE_ID = "data_source_num_id"
DELETE_FLAG = "delete_flag"
WRITTEN_BY_RUN = "etl_proc_wid"
CREATED_AT = "tgt_create_dt"
UPDATED_AT = "tgt_update_dt"
FLAGGED_AT = "plp_tgt_update_dt"

# The audit columns populated by a load, in column mapping order.
LOADED_AUDIT_COLUMNS = (
    INTEGRATION_ID,
    SOURCE_ID,
    DELETE_FLAG,
    WRITTEN_BY_RUN,
    CREATED_AT,
    UPDATED_AT,
)


def warehouse_schema(columns: StructType) -> StructType:
    """Build a warehouse table schema: the integration id, ``columns``, then the audit columns."""
    return (
        StructType([*StructType().add(INTEGRATION_ID, "string"), *columns])
        .add(SOURCE_ID, "integer")
        .add(DELETE_FLAG, "string")
        .add(WRITTEN_BY_RUN, "long")
        .add(CREATED_AT, "timestamp")
        .add(UPDATED_AT, "timestamp")
        .add(FLAGGED_AT, "timestamp")
    )


@dataclass(frozen=True)
class WarehouseMapping:
    """Source-to-target mapping for a warehouse table.

    ``columns`` maps warehouse columns to source columns; a load leaves unmapped columns unchanged.
    Updates also overwrite the creation time unless ``keep_create_time`` is set. Rows are loaded as
    active unless ``delete_flag_from`` names a source column with a ``Y``/``N`` delete flag.
    """

    keys: tuple[str, ...]
    columns: Mapping[str, str]
    source_id: int = ERP_SOURCE_ID
    keep_create_time: bool = False
    delete_flag_from: str | None = None


def project_warehouse(
    df: DataFrame,
    mapping: WarehouseMapping,
    target_schema: StructType,
    run_id: Column,
    load_time: Column,
) -> DataFrame:
    """Rename and cast source columns for a warehouse table and add the run's audit columns."""
    projections = {INTEGRATION_ID: integration_id(df.schema, mapping.keys)}
    for name, source_name in mapping.columns.items():
        source_type = df.schema[source_name].dataType
        target_type = target_schema[name].dataType
        projections[name] = cast_if_changed(
            column(source_name), source_type, target_type
        )
    audit_columns = {
        SOURCE_ID: F.lit(mapping.source_id),
        DELETE_FLAG: F.lit("N"),
        WRITTEN_BY_RUN: run_id,
        CREATED_AT: load_time,
        UPDATED_AT: load_time,
    }
    if mapping.delete_flag_from:
        flag = column(mapping.delete_flag_from)
        audit_columns |= {DELETE_FLAG: flag, FLAGGED_AT: F.when(flag == "Y", load_time)}
    projections |= {
        name: value.cast(target_schema[name].dataType)
        for name, value in audit_columns.items()
    }
    return df.select(*(value.alias(name) for name, value in projections.items()))


def upsert_warehouse(
    target: DataFrame, projected: DataFrame, mapping: WarehouseMapping
) -> DataFrame:
    """Upsert the output of :func:`project_warehouse` by integration id.

    If two source keys have the same id, the job fails instead of overwriting one with the other.
    """
    insert_only = [CREATED_AT] if mapping.keep_create_time else []
    return upsert(
        target, projected, [INTEGRATION_ID], insert_only, kept_if_null=[FLAGGED_AT]
    )


def find_ambiguous_keys(current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of a current table whose integration ids collide, along with those ids.

    Keys can only collide if a component contains the separator, so only those are shuffled.
    """
    row_id = integration_id(current.schema, keys).alias(INTEGRATION_ID)
    keys_with_id = current.select(*map(quoted, dict.fromkeys(keys)), row_id)
    candidates = keys_with_id.filter(
        F.regexp_count(INTEGRATION_ID, F.lit(KEY_SEPARATOR)) >= len(keys)
    )
    keys_per_id = F.count("*").over(Window.partitionBy(INTEGRATION_ID))
    return (
        candidates.withColumn("_sharing", keys_per_id)
        .filter(F.col("_sharing") > 1)
        .drop("_sharing")
    )
