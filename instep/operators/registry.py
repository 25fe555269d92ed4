"""The table registry: one row per replicated table, with its names, keys and deployed columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.functions.flags import is_true
from instep.functions.names import (
    feed_name,
    file_pattern,
    format_table_id,
    table_number,
)
from instep.functions.types import to_struct_field
from instep.model import DATA, KEYS, LAYER_NAME_COLUMNS, TableSpec
from instep.operators.ranking import add_row_numbers

ID_SEQUENCE_KEYS = ("module_code", "source_type")


def file_name_parts() -> list[Column]:
    """Return the columns used to build a table's file names."""
    return [F.col("source_type"), F.col("datastore_name"), F.col("source_table_name")]


def key_names() -> Column:
    return F.split("primary_key", ",")


def is_keyed() -> Column:
    """Check whether a table can be merged: it has a primary key whose columns are all deployed."""
    missing_keys = F.array_except(key_names(), F.col("stage_schema")["name"])
    return is_true((F.col("primary_key") != "") & (F.array_size(missing_keys) == 0))


def has_warehouse_table() -> Column:
    return is_true(F.col("dw_table_name") != "")


def build_table_filter(
    modules: Sequence[str] = (),
    table_ids: Sequence[str] = (),
    source_type: str | None = None,
    keyed: bool = False,
    pending: bool = False,
    with_warehouse: bool = False,
) -> Column:
    """Build a registry filter matching either ``modules`` or ``table_ids``, and all other criteria.

    If both are empty, only the other criteria apply. ``pending`` tables await a schema refresh.
    """
    condition = F.lit(not (modules or table_ids))
    condition |= F.col("module_code").isin(list(modules)) | F.col("table_id").isin(
        list(table_ids)
    )
    if source_type is not None:
        condition &= F.col("source_type") == source_type
    if keyed:
        condition &= is_keyed()
    if pending:
        condition &= is_true(F.col("run_ddl_flag"))
    if with_warehouse:
        condition &= has_warehouse_table()
    return condition


def select_tables(registry: DataFrame, **criteria) -> DataFrame:
    """Return the registry rows that match the :func:`build_table_filter` criteria."""
    return registry.filter(build_table_filter(**criteria))


def build_deployed_schema(columns: Sequence[Sequence[str]] | None) -> StructType:
    """Build a Spark schema from a registry row's (name, type name) pairs."""
    return StructType(
        [to_struct_field(name, type_name) for name, type_name in columns or ()]
    )


def get_table_specs(registry: DataFrame, **criteria) -> list[TableSpec]:
    """Return specs for the tables matching the :func:`build_table_filter` criteria, ordered by ID.

    A stored name that is empty or used by an earlier table is suffixed with the table ID, since
    two tables must never write to the same directory. Each feed is assigned only to its first table.
    """
    annotated = registry.select(
        "*",
        build_table_filter(**criteria).alias("chosen"),
        is_keyed().alias("keyed"),
        feed_name(*file_name_parts()).alias("feed"),
    )
    owners: dict[tuple, str] = {}

    def try_claim(row: Row, *claim_key: object) -> bool:
        return owners.setdefault(claim_key, row.table_id) == row.table_id

    def resolve_name(row: Row, name: str | None, *scope: object) -> str:
        return (
            name if name and try_claim(row, name, *scope) else f"{name}@{row.table_id}"
        )

    def build_spec(row: Row) -> TableSpec:
        schema = build_deployed_schema(row.stage_schema)
        order_by = (row.incremental_key or "").split(",")[0]
        return TableSpec(
            name=row.raw_table_name,
            columns=schema,
            keys=tuple(row.primary_key.split(",")) if row.keyed else (),
            order_by=order_by if order_by in schema.names else None,
            module=row.module_code,
            source_type=row.source_type,
            table_id=row.table_id,
            feed=row.feed if try_claim(row, row.feed, "feed") else None,
            layer_names={
                layer: resolve_name(row, row[name_column], row.module_code, layer)
                for layer, name_column in LAYER_NAME_COLUMNS.items()
            },
            warehouse_name=(
                resolve_name(row, row.dw_table_name) if row.dw_table_name else None
            ),
        )

    # Unselected tables also claim their names, so resolved names never depend on the filter.
    row_specs = ((row, build_spec(row)) for row in iter_tables_by_id(annotated))
    return [spec for row, spec in row_specs if row.chosen]


def iter_tables_by_id(tables: DataFrame) -> Iterator[Row]:
    """Iterate over registry rows in ID order on the driver, which runs jobs per table."""
    return tables.coalesce(1).sortWithinPartitions("table_id").toLocalIterator()


def build_table_tasks(registry: DataFrame) -> DataFrame:
    """List each table's load, delete and transform tasks with file pattern, source and target."""

    def build_task(
        kind: str, file_kind: str | None, source: str, target: str
    ) -> Column:
        null_pattern = F.lit(None).cast("string")
        pattern = (
            file_pattern(*file_name_parts(), file_kind) if file_kind else null_pattern
        )
        return F.struct(
            F.lit(kind).alias("task_kind"),
            pattern.alias("file_pattern"),
            F.col(source).alias("from_table"),
            F.col(target).alias("to_table"),
        )

    tasks = F.array(
        build_task("DATA", DATA, "stg_table_name", "raw_table_name"),
        build_task("DELETE", KEYS, "stg_del_table_name", "raw_table_name"),
        F.when(
            has_warehouse_table(),
            build_task("TRANSFORM", None, "raw_table_name", "dw_table_name"),
        ),
    )
    exploded_tasks = F.inline(F.array_compact(tasks))
    return registry.select("table_id", exploded_tasks, "primary_key", "incremental_key")


def summarize_modules(registry: DataFrame) -> DataFrame:
    """Return table count, pending refresh count and max table number per module and source type."""
    max_number = F.coalesce(F.max(table_number(F.col("table_id"))), F.lit(0))
    return registry.groupBy(*ID_SEQUENCE_KEYS).agg(
        F.count("*").alias("table_count"),
        F.count_if("run_ddl_flag").alias("pending_count"),
        max_number.alias("highest_number"),
    )


def assign_table_ids(
    new_tables: DataFrame, registry: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign each new table the next ``table_id`` in its module's sequence, in the given order."""
    max_numbers = summarize_modules(registry).select(
        *ID_SEQUENCE_KEYS, "highest_number"
    )
    next_number = F.coalesce("highest_number", F.lit(0)) + F.col("_place")
    table_id = format_table_id(F.col("module_code"), F.col("source_type"), next_number)
    numbered = add_row_numbers(new_tables, ID_SEQUENCE_KEYS, order_by, "_place")
    joined = numbered.join(max_numbers, [*ID_SEQUENCE_KEYS], "left")
    return joined.select(table_id.alias("table_id"), *new_tables.columns)


def renumber_ids(registry: DataFrame) -> DataFrame:
    """Add a ``new_table_id`` that numbers each module's tables from 1 in order of their old IDs."""
    numbered = add_row_numbers(registry, ID_SEQUENCE_KEYS, ["table_id"], "_place")
    new_id = format_table_id(
        F.col("module_code"), F.col("source_type"), F.col("_place")
    )
    return numbered.select(*registry.columns, new_id.alias("new_table_id"))
