"""Source synonym resolution and cross-environment schema drift detection on column catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.operators.graph import nearest_targets
from instep.operators.lookups import join_lookup
from instep.runtime import materialize

TABLE = ["owner_name", "table_name"]
CATALOG_ENTRY_COLUMNS = [
    *TABLE,
    "column_name",
    "data_type",
    "data_length",
    "nullable_flag",
]


def filter_by_environment(catalog: DataFrame, environment: str) -> DataFrame:
    return catalog.filter(F.col("environment") == environment)


def resolve_synonyms(
    catalog: DataFrame, synonyms: DataFrame, names: DataFrame
) -> DataFrame:
    """Return the catalog columns for each requested ``name``, which may be a table or a synonym.

    Columns resolved through a synonym are listed under the synonym name. Only one hop is followed.
    """
    requested = names.select("name").distinct()
    aliases = synonyms.select(F.col("synonym_name").alias("name"), "table_name")
    name_to_table = (
        requested.withColumn("table_name", F.col("name"))
        .unionByName(aliases.join(requested, "name", "left_semi"))
        .distinct()
    )
    matched = (
        catalog.select(*CATALOG_ENTRY_COLUMNS)
        .distinct()
        .join(name_to_table, "table_name")
    )
    return (
        matched.withColumn("table_name", F.col("name"))
        .select(*CATALOG_ENTRY_COLUMNS)
        .distinct()
    )


def resolve_synonym_targets(catalog: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Resolve each synonym transitively to its base table, or to null if there is none."""
    edges = synonyms.select("synonym_name", "table_name").dropna().toDF("src", "dst")
    nearest = nearest_targets(
        edges, catalog.select(F.col("table_name").alias("target"))
    )
    synonym_names = synonyms.select("synonym_name").dropna().distinct()
    resolved = nearest.toDF("synonym_name", "base_table", "step_count")
    return synonym_names.join(resolved, "synonym_name", "left")


def schema_diff(catalog: DataFrame, left: str, right: str) -> DataFrame:
    """Compare columns between two environments and flag tables with any difference."""
    entry = F.struct("data_type", "ordinal")
    side_aggs = {
        side: F.max(F.when(F.col("environment") == environment, entry)).alias(side)
        for side, environment in (("one", left), ("other", right))
    }
    left_entry, right_entry = map(F.col, side_aggs)
    difference = (
        F.when(right_entry.isNull(), f"ONLY_{left.upper()}")
        .when(left_entry.isNull(), f"ONLY_{right.upper()}")
        .when(~left_entry["data_type"].eqNullSafe(right_entry["data_type"]), "TYPE")
        .when(~left_entry["ordinal"].eqNullSafe(right_entry["ordinal"]), "POSITION")
        .otherwise("SAME")
    )
    column_diffs = (
        catalog.filter(F.col("environment").isin(left, right))
        .groupBy(*TABLE, "column_name")
        .agg(*side_aggs.values())
        .select(
            *TABLE,
            "column_name",
            left_entry["data_type"].alias(f"{left}_type"),
            right_entry["data_type"].alias(f"{right}_type"),
            difference.alias("difference"),
        )
    )
    column_diffs = materialize(column_diffs, "columns")
    table_changed = F.bool_or(F.col("difference") != "SAME").alias("table_changed")
    return join_lookup(
        column_diffs, column_diffs.groupBy(*TABLE).agg(table_changed), TABLE
    )
