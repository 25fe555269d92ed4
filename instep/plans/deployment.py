"""Schema deployment: create and migrate the layers of tables with a pending schema refresh."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.functions.flags import is_true
from instep.functions.types import WIDE_NUMBER
from instep.model import BULK, LAYER_NAME_COLUMNS, REPORT, Layer, TableSpec
from instep.operators.columns import (
    COLUMN_KEY,
    get_datastore_keys,
    order_columns,
    resolve_friendly_names,
    restrict_to_delivered,
    resolve_bulk_column_types,
    resolve_report_column_types,
)
from instep.operators.merge import merge_update, update_where
from instep.operators.migration import (
    SchemaMigrationError,
    migrate_schema,
    diff_schemas,
)
from instep.operators.registry import (
    select_tables,
    build_deployed_schema,
    get_table_specs,
)
from instep.plans.module_load import loaded_receipt
from instep.plans.writes import merge_current
from instep.runtime import run_in_parallel, create_local_df, materialize
from instep.sources.store import Store
from instep.sources.table import Table

VIEW_SUFFIX = "_V"

_SKIPPED_SCHEMA = "table_id string, reason string, reported_at timestamp"


@dataclass(frozen=True)
class Deployment:
    """Deployment result: the planned source ``columns`` of every layer table and the reason for each
    ``skipped`` table. The reasons are also appended to the store's ``audit.skipped_tables``.
    """

    columns: DataFrame
    skipped: Mapping[str, str]


def migrate_table(
    table: Table, schema: StructType, details: Mapping[str, Column] | None = None
) -> bool:
    """Migrate a table to a new schema and return whether it changed.

    The old version stays readable until the new one is complete, and is left unchanged if
    :class:`~instep.operators.migration.SchemaMigrationError` is raised.
    """
    return migrate_tables([(table, schema)], details) > 0


def migrate_tables(
    targets: Sequence[tuple[Table, StructType]],
    details: Mapping[str, Column] | None = None,
) -> int:
    """Migrate related tables, validating all before writing any, and return how many changed."""
    migrations = []
    for table, schema in targets:
        version = table.version()
        if diff_schemas(version.schema, schema).identical:
            continue
        if version.paths:
            migrated_df = migrate_schema(table.read(), schema, details)
            migrations.append(partial(table.replace, migrated_df, schema))
        else:
            migrations.append(partial(table.truncate, schema))
    for apply_migration in migrations:
        apply_migration()
    return len(migrations)


def create_layer_tables(store: Store, spec: TableSpec) -> None:
    """Create a table's missing layers and migrate only those whose schema has changed."""
    targets = [(store.layer(spec, layer), spec.layer_schema(layer)) for layer in Layer]
    migrate_tables(targets)
    for table, _ in targets:
        table.create()


def deploy_bulk_schemas(
    store: Store,
    registry: Table,
    columns_df: DataFrame,
    samples_df: DataFrame,
    dictionary_df: DataFrame,
) -> Deployment:
    """Deploy schemas for pending bulk tables from column metadata and publish a view of each.

    ``samples_df`` holds the header names of sample extracts; tables marked ``specific_cols`` are
    restricted to those columns. Empty key lists in the registry are populated.
    """
    pending_df = select_tables(registry.read(), source_type=BULK, pending=True).select(
        "table_id", F.col("datastore_name").alias("object_name"), "specific_cols"
    )
    columns_df = materialize(
        columns_df.join(pending_df, "object_name", "left_semi"), "columns"
    )
    entries_df = dictionary_df.join(
        pending_df, F.col("view_object") == F.col("object_name"), "left_semi"
    )
    typed_df = resolve_bulk_column_types(columns_df).join(pending_df, "object_name")
    uses_sample = is_true(F.col("specific_cols"))
    selected_df = typed_df.filter(~uses_sample).unionByName(
        restrict_to_delivered(typed_df.filter(uses_sample), samples_df)
    )
    view_names_df = resolve_friendly_names(columns_df, entries_df).select(
        *COLUMN_KEY, "view_name"
    )
    named_df = materialize(selected_df.join(view_names_df, COLUMN_KEY), "columns")
    planned_df = order_columns(named_df, ["table_id"], "column_name").select(
        "table_id",
        "column_no",
        F.col("stored_name").alias("name"),
        F.col("column_type").alias("type"),
        F.col("is_primary_key").alias("in_key_stage"),
        "view_name",
    )
    return deploy_schemas(
        store, registry, planned_df, get_datastore_keys(columns_df), source_type=BULK
    )


def deploy_report_schemas(
    store: Store, registry: Table, columns_df: DataFrame, catalog_df: DataFrame
) -> Deployment:
    """Deploy schemas for pending report tables, resolving column types from the source catalog."""
    pending_df = select_tables(
        registry.read(), source_type=REPORT, pending=True
    ).select("table_id", F.col("source_table_name").alias("object_name"))
    columns_df = columns_df.join(pending_df, "object_name", "left_semi")
    entries_df = catalog_df.join(
        pending_df, F.col("table_name") == F.col("object_name"), "left_semi"
    )
    typed_df = resolve_report_column_types(columns_df, entries_df).join(
        pending_df, "object_name"
    )
    planned_df = typed_df.select(
        "table_id",
        "column_no",
        F.col("column_name").alias("name"),
        F.col("column_type").alias("type"),
        F.lit(True).alias("in_key_stage"),
    )
    return deploy_schemas(store, registry, planned_df, source_type=REPORT)


def skipped_tables(store: Store) -> Table:
    """Return the audit table of skipped schema deployments."""
    return store.table("audit", "skipped_tables", StructType.fromDDL(_SKIPPED_SCHEMA))


def deploy_schemas(
    store: Store,
    registry: Table,
    planned_df: DataFrame,
    keys_df: DataFrame | None = None,
    **criteria,
) -> Deployment:
    """Deploy the planned columns to pending tables and record the result in the registry.

    Each planned column has a ``table_id``, ``column_no``, ``name``, ``type``, ``in_key_stage`` flag
    and optional ``view_name``. Numeric columns registered as wide keep that type. ``keys_df``
    populates empty key lists. A table that gains a key has its current layer backfilled from
    history.
    """
    registry_df = registry.read()
    specs = get_table_specs(registry_df, pending=True, **criteria)
    planned_df = _preserve_wide_number_types(planned_df, registry_df)
    sorted_columns = F.sort_array(
        F.collect_list(F.struct(*planned_df.columns[1:]))
    ).alias("planned")
    schemas_df = materialize(
        planned_df.groupBy("table_id").agg(sorted_columns), "schemas"
    )

    def deploy(spec: TableSpec) -> str | None:
        schema_row = schemas_df.filter(F.col("table_id") == spec.table_id).first()
        return _deploy_table(store, spec, schema_row.planned if schema_row else [])

    results = zip(specs, run_in_parallel(store.spark, deploy, specs))
    skipped = {spec.table_id: reason for spec, reason in results if reason}
    now = datetime.now(timezone.utc)
    audit_rows = [
        {"table_id": table_id, "reason": reason, "reported_at": now}
        for table_id, reason in skipped.items()
    ]
    skipped_tables(store).append(
        create_local_df(store.spark, audit_rows, _SKIPPED_SCHEMA)
    )

    supported_df = schemas_df.filter(
        F.forall("planned.type", lambda dtype: dtype.isNotNull())
    )
    supported_df = supported_df.withColumn(
        "new_schema", F.arrays_zip("planned.name", "planned.type")
    )
    table_ids = [spec.table_id for spec in specs if spec.table_id not in skipped]
    is_deployed = F.col("table_id").isin(table_ids)

    def record_deployment(df: DataFrame) -> DataFrame:
        df = merge_update(
            df, supported_df, ["table_id"], {"stage_schema": "new_schema"}, is_deployed
        )
        if keys_df is not None:
            key_updates = {name: name for name in ("primary_key", "incremental_key")}
            is_missing_key = is_deployed & ~is_true(F.col("primary_key") != "")
            df = merge_update(
                df, keys_df, ["datastore_name"], key_updates, is_missing_key
            )
        return update_where(df, is_deployed, {"run_ddl_flag": F.lit(False)})

    updated_df = materialize(record_deployment(registry_df), "registry")
    keyed_specs = (
        get_table_specs(updated_df, table_ids=table_ids, keyed=True)
        if table_ids
        else []
    )
    run_in_parallel(store.spark, partial(_backfill_from_history, store), keyed_specs)
    registry.replace(updated_df)
    return Deployment(
        _describe_layer_columns(registry_df.join(supported_df, "table_id")), skipped
    )


def _preserve_wide_number_types(
    planned_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    deployed_df = registry_df.select("table_id", F.inline("stage_schema"))
    wide_df = deployed_df.filter(F.col("type") == WIDE_NUMBER).withColumnRenamed(
        "type", "wide"
    )
    joined_df = planned_df.join(wide_df, ["table_id", "name"], "left")
    resolved_type = F.coalesce(
        F.when(F.col("type").endswith("NUMERIC"), F.col("wide")), "type"
    )
    return joined_df.withColumn("type", resolved_type).select(*planned_df.columns)


def _backfill_from_history(store: Store, spec: TableSpec) -> None:
    """Backfill the current table from history, as archived files may no longer match the schema."""
    history, current = (
        store.layer(spec, layer) for layer in (Layer.HISTORY, Layer.CURRENT)
    )
    if (receipt := loaded_receipt(history)) > loaded_receipt(current):
        merge_current(current, history.read(), spec, receipt=receipt)


def _deploy_table(store: Store, spec: TableSpec, columns: Sequence[Row]) -> str | None:
    """Deploy the planned columns to one table's layers, or return the reason for skipping it."""
    if not columns:
        return "the metadata lists no columns"
    if unsupported := [column.name for column in columns if column.type is None]:
        return f"unsupported source type in {', '.join(unsupported)}"
    if duplicates := _find_duplicate_names([column.name for column in columns]):
        return f"several columns would be named {', '.join(sorted(duplicates))}"
    spec = replace(
        spec,
        columns=build_deployed_schema(
            [(column.name, column.type) for column in columns]
        ),
        keys=tuple(column.name for column in columns if column.in_key_stage),
    )
    try:
        create_layer_tables(store, spec)
    except SchemaMigrationError as exc:
        return str(exc)
    if spec.source_type == BULK and "view_name" in columns[0]:
        aliases = resolve_view_name_conflicts(
            {column.name: column.view_name for column in columns}
        )
        view = spec.layer_name(Layer.CURRENT) + VIEW_SUFFIX
        store.layer(spec, Layer.CURRENT).publish_view(view, aliases)
    return None


def resolve_view_name_conflicts(aliases: Mapping[str, str]) -> dict[str, str]:
    """Drop conflicting view aliases so the affected columns keep their stored names."""
    duplicates = _find_duplicate_names(list(aliases.values()))
    return {
        name: alias
        for name, alias in aliases.items()
        if alias.upper() not in duplicates
    }


def _find_duplicate_names(names: Sequence[str]) -> set[str]:
    return {name for name, count in Counter(map(str.upper, names)).items() if count > 1}


def _describe_layer_columns(tables_df: DataFrame) -> DataFrame:
    """Return one row per table, layer and source column, with the table's schema change status."""
    layers = [
        F.struct(F.lit(layer.name).alias("layer"), F.col(name).alias("table_name"))
        for layer, name in LAYER_NAME_COLUMNS.items()
    ]
    change = (
        F.when(F.col("stage_schema").isNull(), "NEW")
        .when(F.col("stage_schema") == F.col("new_schema"), "SAME")
        .otherwise("CHANGED")
    )
    layer_columns = F.filter(
        "planned",
        lambda column: column["in_key_stage"]
        | (F.col("layer") != Layer.KEY_STAGE.name),
    )
    return (
        tables_df.select(
            "table_id", change.alias("change"), "planned", F.inline(F.array(*layers))
        )
        .select("*", F.posexplode(layer_columns).alias("at", "entry"))
        .select(
            "table_id",
            "layer",
            (F.col("at") + 1).alias("column_no"),
            "table_name",
            F.col("entry.name").alias("column_name"),
            F.col("entry.type").alias("column_type"),
            F.col("change").alias("schema_change"),
        )
    )
