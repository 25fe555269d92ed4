"""Table appends, merges and updates whose cost scales with the size of the change."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.names import quoted
from instep.model import LOAD_ID, Layer, TableSpec
from instep.operators.layers import add_audit_columns
from instep.operators.merge import KeySet, changed_rows, merge_update, upsert_current
from instep.operators.migration import diff_schemas
from instep.runtime import materialize
from instep.sources import files
from instep.sources.table import Transform, Table

# Maximum number of key values (keys times key columns) that a merge may broadcast.
MAX_BROADCAST_KEY_VALUES = 5_000_000
# Broadcasts pass through the driver, so above the minimum each broadcast value must save
# ROWS_PER_BROADCAST_VALUE target rows from being shuffled.
MIN_BROADCAST_KEY_VALUES = 50_000
ROWS_PER_BROADCAST_VALUE = 100
# A source above this size produces enough files to justify an extra shuffle to sort by key.
BULK_LOAD_BYTES = 2 << 30

# Table property that records the last source version applied to a derived table.
SOURCE_VERSION = "source_version"


def append_history(
    history: Table,
    stage: DataFrame,
    spec: TableSpec,
    load_ids: Iterable[int | str],
    **properties,
) -> None:
    """Append all staged rows to history. Retrying a load replaces the rows it wrote earlier.

    A row's load id defaults to its run id unless the stage provides one. Each write is labelled
    with its load ids, so only a retry reads existing data, and only its earlier attempt's files.
    """
    load_labels = [str(load_id) for load_id in load_ids]
    history_df = add_audit_columns(stage, spec, Layer.HISTORY)
    history.replace_where(
        F.col(LOAD_ID).isin(load_labels), history_df, labels=load_labels, **properties
    )


def merge_into(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Transform,
    **properties,
) -> None:
    """Rewrite the table with ``merge_fn``, which must not change rows whose key is not in the source.

    For a large table, a scan of the key columns finds the files that contain a source key, and only
    those are rewritten. Their rows are shuffled at most once. If the key set is small relative to
    the table, it is broadcast and only the matching rows are shuffled.

    A bulk load into a small table is sorted by key. Changes tend to affect adjacent keys, such as
    the lines of recent journals, so this clustering lets later merges touch fewer files.
    """
    if table.is_small():
        sort_cols = [quoted(name) for name in (*table.version().partition_by, *keys)]

        def merge_and_sort(df: DataFrame) -> DataFrame:
            return (
                merge_fn(df)
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
            )

        is_bulk = files.input_size_exceeds(source_df, BULK_LOAD_BYTES)
        table.rewrite(merge_and_sort if is_bulk else merge_fn, **properties)
        return
    source_keys = KeySet(
        source_df, keys, broadcast_up_to=_broadcast_value_limit(table) // len(keys)
    )

    def merge_matching(df: DataFrame) -> DataFrame:
        return source_keys.others(df).unionByName(merge_fn(source_keys.matching(df)))

    rewrite_fn = merge_matching if source_keys.is_broadcast else merge_fn
    table.rewrite(rewrite_fn, affected=source_keys.matching, **properties)


def _broadcast_value_limit(table: Table) -> int:
    scaled_limit = table.read().count() // ROWS_PER_BROADCAST_VALUE
    return min(max(MIN_BROADCAST_KEY_VALUES, scaled_limit), MAX_BROADCAST_KEY_VALUES)


def merge_current(
    current: Table,
    stage: DataFrame,
    spec: TableSpec,
    only_if_newer: bool = False,
    **properties,
) -> None:
    """Upsert staged rows into a current-layer table."""

    def upsert(current_df: DataFrame) -> DataFrame:
        return upsert_current(current_df, stage, spec, only_if_newer)

    merge_into(current, stage, spec.keys, upsert, **properties)


def get_pending_changes(
    current: Table, spec: TableSpec, derived_table: Table
) -> tuple[DataFrame, int]:
    """Return the current rows not yet applied to a derived table, and their version number.

    These are the rows loaded, soft-deleted or restored since its :data:`SOURCE_VERSION`, or all
    rows after a schema change. Unlike a filter on update time, this also finds new soft deletes.
    """
    applied = current.version(source_version(derived_table))
    latest = current.version()
    start_version = (
        applied.number if diff_schemas(applied.schema, latest.schema).identical else 0
    )
    return (
        changed_rows(*current.changes_between(start_version, latest.number), spec),
        latest.number,
    )


def source_version(derived_table: Table) -> int:
    return derived_table.version().properties.get(SOURCE_VERSION, 0)


def update_columns(
    table: Table,
    keys: Sequence[str],
    columns: Sequence[str],
    update_fn: Transform,
    extra_input_cols: Sequence[str] = (),
    **properties,
) -> None:
    """Update the table with ``update_fn``, which reads every row but modifies only ``columns``.

    For a large table, the input is pruned to ``keys``, ``columns`` and ``extra_input_cols``, and
    only changed rows are merged back, so ``keys`` must uniquely identify a row. Soft deletes thus
    avoid shuffling the full-width table.
    """
    if table.is_small():
        table.rewrite(update_fn, **properties)
        return
    values = F.struct(*map(quoted, columns))
    pruned_df = table.read().select(
        *map(quoted, dict.fromkeys([*keys, *columns, *extra_input_cols]))
    )
    updated_df = update_fn(pruned_df.withColumn("_before", values))
    changed_df = materialize(
        updated_df.filter(values != F.col("_before")).drop("_before"), "updates"
    )

    def apply_updates(target_df: DataFrame) -> DataFrame:
        return merge_update(
            target_df, changed_df, keys, {name: name for name in columns}
        )

    merge_into(table, changed_df, keys, apply_updates, **properties)
