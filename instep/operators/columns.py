"""Column metadata for all source objects: stored names, ordering, types and view names.

``columns`` DataFrames contain ``object_name``, ``source_type``, ``ordinal``, ``column_name`` and
the source's data type and flags. Per-object metrics use an aggregate and a join instead of a
window, so an object with very many rows never ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.flags import is_true
from instep.functions.names import snake_name
from instep.functions.types import (
    DEFAULT_SOURCE_TYPE,
    bulk_column_type,
    report_column_type,
)
from instep.model import BULK, REPORT
from instep.operators.layers import union_with_defaults
from instep.operators.lookups import join_lookup
from instep.operators.ranking import add_row_numbers
from instep.operators.warehouse import LOADED_AUDIT_COLUMNS
from instep.runtime import materialize

COLUMN_KEY = ["object_name", "column_name"]

# Dictionary names that are SQL reserved words and cannot be used in a view.
RESERVED_NAMES = ("INTERVAL",)


def filter_by_source_type(columns: DataFrame, source_type: str) -> DataFrame:
    return columns.filter(F.col("source_type") == source_type)


def deduplicate_columns(columns: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Deduplicate by object and column name, keeping the attributes of the lowest ordinal."""
    deduped = columns.groupBy(*COLUMN_KEY).agg(
        F.min(F.struct("ordinal", *attributes)).alias("first")
    )
    return deduped.select(*COLUMN_KEY, "first.*")


def order_columns(
    columns: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``column_no``, the position of each column in its table.

    A bulk extract orders its columns by their mixed-case names. Files load by position, so names
    must be sorted before they are upper-cased: ``ShipTo`` precedes ``ShipmentRef``.
    """
    numbered = add_row_numbers(columns, partition_by, [order_by], "column_no")
    return numbered.withColumn("column_no", F.col("column_no").cast("int"))


def resolve_bulk_column_types(columns: DataFrame) -> DataFrame:
    """Resolve each bulk column's ``stored_name`` and ``column_type`` (null if unsupported)."""
    bulk_columns = deduplicate_columns(
        filter_by_source_type(columns, BULK),
        ["data_type", "data_scale", "is_primary_key"],
    )
    return bulk_columns.select(
        *COLUMN_KEY,
        F.upper("column_name").alias("stored_name"),
        bulk_column_type(F.col("data_type"), F.col("data_scale")).alias("column_type"),
        is_true(F.col("is_primary_key")).alias("is_primary_key"),
    )


def build_bulk_schemas(columns: DataFrame) -> DataFrame:
    """Build each datastore's stored schema, marked ``deployable`` if all types are supported."""
    typed = materialize(resolve_bulk_column_types(columns), "columns")
    all_supported = F.bool_and(F.col("column_type").isNotNull()).alias("deployable")
    ordered = order_columns(typed, ["object_name"], "column_name")
    flagged = join_lookup(
        ordered, typed.groupBy("object_name").agg(all_supported), ["object_name"]
    )
    return flagged.select(
        *COLUMN_KEY, "stored_name", "column_no", "column_type", "deployable"
    )


def resolve_report_column_types(
    columns: DataFrame, source_catalog: DataFrame
) -> DataFrame:
    """Resolve report column types from the source catalog, preserving each report's order."""
    report_columns = (
        filter_by_source_type(columns, REPORT)
        .groupBy(*COLUMN_KEY)
        .agg(F.min("ordinal").alias("ordinal"))
    )
    entries = source_catalog.groupBy(
        F.col("table_name").alias("object_name"), "column_name"
    ).agg(F.min(F.struct("owner_name", "data_type", "data_length")).alias("entry"))
    column_type = report_column_type(F.col("column_name"), F.col("entry.data_type"))
    return (
        order_columns(report_columns, ["object_name"], "ordinal")
        .join(entries, COLUMN_KEY, "left")
        .select(
            *COLUMN_KEY,
            "column_no",
            "entry.data_type",
            "entry.data_length",
            column_type.alias("column_type"),
        )
    )


def enrich_columns(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join the dictionary's ``database_column`` names to bulk columns (null if unmatched).

    Both sides are pre-aggregated so that duplicates do not fan out the join. ``pairings`` is the
    number of input row pairs that each output row represents.
    """
    bulk_columns = (
        filter_by_source_type(columns, BULK)
        .groupBy(*COLUMN_KEY)
        .agg(F.count("*").alias("listings"))
    )
    entries = dictionary.groupBy(
        F.col("view_object").alias("object_name"),
        F.col("view_attribute").alias("column_name"),
        "database_column",
    ).agg(F.count("*").alias("entries"))
    pair_count = F.col("listings") * F.coalesce("entries", F.lit(1))
    joined = bulk_columns.join(entries, COLUMN_KEY, "left")
    return joined.select(*COLUMN_KEY, "database_column", pair_count.alias("pairings"))


def resolve_friendly_names(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Resolve each bulk column's ``view_name``.

    Use the dictionary name if it is not reserved and maps one-to-one to the column. Otherwise,
    fall back to the column's own name in snake case.
    """
    name = F.col("database_column")
    candidate = F.when(~name.isin(*RESERVED_NAMES), name).alias("database_column")
    pairs = materialize(
        enrich_columns(columns, dictionary).select(*COLUMN_KEY, candidate, "pairings"),
        "pairs",
    )
    is_unique = (F.sum("pairings") == 1).alias("once")
    by_name = pairs.filter(name.isNotNull()).groupBy("object_name", "database_column")
    unique_names = by_name.agg(
        is_unique, F.max("column_name").alias("column_name")
    ).filter("once")
    is_usable = F.col("once") & name.isNotNull()
    view_name = F.when(is_usable, name).otherwise(snake_name(F.col("column_name")))
    return (
        union_with_defaults([pairs.drop("database_column"), unique_names.drop("once")])
        .groupBy(*COLUMN_KEY)
        .agg(is_unique, F.max(name).alias("database_column"))
        .select(
            *COLUMN_KEY,
            F.upper("column_name").alias("stored_name"),
            view_name.alias("view_name"),
            F.when(is_usable, "DICTIONARY").otherwise("DERIVED").alias("name_source"),
        )
    )


def column_lists(columns: DataFrame) -> DataFrame:
    """List each object's columns, keys and last-update columns as comma-separated strings."""
    roles = {
        "column_list": F.lit(True),
        "primary_key": F.col("is_primary_key"),
        "incremental_key": F.col("is_last_update"),
    }
    ordinals = columns.groupBy(
        "source_type", "object_name", F.upper("column_name").alias("name")
    ).agg(
        *(
            F.min(F.when(has_role, F.col("ordinal"))).alias(role)
            for role, has_role in roles.items()
        )
    )

    def concat_names(role: str) -> Column:
        members = F.collect_list(
            F.when(F.col(role).isNotNull(), F.struct(role, "name"))
        )
        return F.array_join(F.sort_array(members)["name"], ",").alias(role)

    by_object = ordinals.groupBy("source_type", "object_name")
    return by_object.agg(*map(concat_names, roles), F.count("*").alias("column_count"))


def get_datastore_keys(columns: DataFrame) -> DataFrame:
    """Return the ``primary_key`` and ``incremental_key`` of each datastore that has either."""
    key_columns = filter_by_source_type(columns, BULK).filter(
        F.col("is_primary_key") | F.col("is_last_update")
    )
    return column_lists(key_columns).select(
        F.col("object_name").alias("datastore_name"), "primary_key", "incremental_key"
    )


def restrict_to_delivered(columns: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep the columns whose upper-cased name is a ``header_name`` of their ``datastore_name``."""
    delivered = headers.select(
        F.col("datastore_name").alias("_object"), "header_name"
    ).distinct()
    same_object = F.col("object_name") == F.col("_object")
    same_name = F.upper("column_name") == F.col("header_name")
    return columns.join(delivered, same_object & same_name, "left_semi")


def build_warehouse_mappings(columns: DataFrame) -> DataFrame:
    """Build each datastore's default warehouse mapping: audit columns, then source columns."""
    source_columns = (
        filter_by_source_type(columns, BULK)
        .groupBy(*COLUMN_KEY)
        .agg(is_true(F.bool_or("is_primary_key")).alias("is_primary_key"))
    )
    source_mappings = order_columns(
        source_columns, ["object_name"], "column_name"
    ).select(
        "object_name",
        (F.col("column_no") + len(LOADED_AUDIT_COLUMNS)).alias("mapping_no"),
        F.upper("column_name").alias("source_column"),
        F.upper("column_name").alias("target_column"),
        "is_primary_key",
    )
    audit_names = F.lit([name.upper() for name in LOADED_AUDIT_COLUMNS])
    audit_mappings = (
        source_columns.select("object_name")
        .distinct()
        .select("object_name", F.posexplode(audit_names).alias("at", "target_column"))
        .select("object_name", (F.col("at") + 1).alias("mapping_no"), "target_column")
    )
    return union_with_defaults([source_mappings, audit_mappings]).fillna(
        {"source_column": "", "is_primary_key": False}
    )


def release_diff(
    columns: DataFrame, next_columns: DataFrame, datastores: DataFrame
) -> DataFrame:
    """Return the columns whose presence, type or key flag changes in the next source release.

    Only ``datastores`` are compared, because the next release's schema is unknown for the rest.
    """
    attributes = ["data_type", "is_primary_key"]
    renames = {"datastore_name": "object_name"}

    def pack_attributes(df: DataFrame, alias: str) -> DataFrame:
        named = df.filter(F.col("column_name").isNotNull())
        return deduplicate_columns(named, attributes).select(
            *COLUMN_KEY, F.struct(*attributes).alias(alias)
        )

    objects = datastores.withColumnsRenamed(renames)
    in_scope = join_lookup(
        filter_by_source_type(columns, BULK), objects, ["object_name"], "left_semi"
    )
    joined = pack_attributes(in_scope, "old").join(
        pack_attributes(next_columns.withColumnsRenamed(renames), "new"),
        COLUMN_KEY,
        "full_outer",
    )
    old, new = F.col("old"), F.col("new")
    old_type, new_type = (
        F.coalesce(entry["data_type"], F.lit(DEFAULT_SOURCE_TYPE))
        for entry in (old, new)
    )
    change_kind = (
        F.when(old.isNull(), "ADDED")
        .when(new.isNull(), "DROPPED")
        .when(old_type != new_type, "RETYPED")
        .when(
            is_true(old["is_primary_key"]) != is_true(new["is_primary_key"]),
            "KEY_CHANGED",
        )
    )
    return joined.filter(change_kind.isNotNull()).select(
        F.col("object_name").alias("datastore_name"),
        "column_name",
        change_kind.alias("change_kind"),
        old["data_type"].alias("old_type"),
        new["data_type"].alias("new_type"),
    )
