"""Deduplicate row versions by key and merge changed rows into a table.

Deduplication uses aggregates, so each task shuffles one row per key regardless of how many
versions of a hot key it reads. Every join has one side that is unique per key, which prevents
fan-out, and a side is broadcast only once its size is known.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.keys import integration_id, key_columns, normalize_key_parts
from instep.functions.names import column, quoted
from instep.model import (
    DELETED,
    FIRST_RUN_ID,
    INSERT_TIME,
    RECORD_ID,
    RUN_ID,
    Layer,
    TableSpec,
)
from instep.operators.layers import add_audit_columns
from instep.operators.lookups import is_broadcastable
from instep.runtime import materialize


def max_row_by(order_by: Sequence[str], columns: Iterable[str] = ()) -> Column:
    """Build an aggregate that returns the maximum row by ``order_by`` as a struct.

    Nulls sort lowest. The remaining columns break ties, so task retries pick the same row.
    """
    return F.max(F.struct(*map(quoted, dict.fromkeys([*order_by, *columns]))))


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the entire latest row per key by ``order_by``, preserving its null values.

    ``aggregates`` are computed over all rows of the key in the same shuffle; they add columns or
    replace those of the same name.
    """
    aggregates = aggregates or {}
    row_cols = dict.fromkeys(
        [*order_by, *(name for name in df.columns if name not in aggregates)]
    )
    # Read the key from the packed struct so that Spark builds the struct once per row, in
    # generated code before the sort, and the aggregate copies it as raw bytes.
    packed = df.withColumn("_row", F.struct(*map(quoted, row_cols)))
    latest = packed.groupBy(*key_columns(df.schema, keys, F.col("_row"))).agg(
        F.max("_row").alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    names = dict.fromkeys([*df.columns, *aggregates])
    return latest.select(
        *(quoted(n) if n in aggregates else f"_row.{quoted(n)}" for n in names)
    )


def key_join_condition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a null-safe condition joining ``df`` to a DataFrame with normalized key columns."""
    parts = normalize_key_parts(df.schema, keys)
    return reduce(
        operator.and_, (part.eqNullSafe(F.col(name)) for name, part in parts.items())
    )


def select_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct normalized keys of ``df``."""
    return df.select(*key_columns(df.schema, keys)).distinct()


class KeySet:
    """The distinct keys of a DataFrame, used to filter another table by semi or anti join.

    The keys are materialized once so that Spark knows their size. A small set is broadcast, which
    avoids shuffling the other table; otherwise Spark can still split a hot key across tasks.
    If ``broadcast_up_to`` is set, the key count determines the join strategy instead: keys
    compress so well that Spark would consider millions of them small enough to broadcast.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], broadcast_up_to: int | None = None
    ):
        keys_df = materialize(select_distinct_keys(df, keys), "keys")
        self.is_broadcast = bool(broadcast_up_to) and is_broadcastable(
            keys_df, broadcast_up_to
        )
        if broadcast_up_to is not None:
            keys_df = keys_df.hint("broadcast" if self.is_broadcast else "shuffle_hash")
        self._keys = keys
        self._members = keys_df

    def matching(self, df: DataFrame) -> DataFrame:
        return df.join(self._members, key_join_condition(df, self._keys), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(self._members, key_join_condition(df, self._keys), "left_anti")


def current_rows(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """Build the current table that results from loading all delivered rows into an empty one."""
    versions = add_audit_columns(delivered, spec, Layer.CURRENT)
    return get_latest_per_key(
        versions, spec.keys, spec.delivery_order, _first_load_aggregates()
    )


def upsert_current(
    current: DataFrame, stage: DataFrame, spec: TableSpec, only_if_newer: bool = False
) -> DataFrame:
    """Upsert staged rows from any number of runs into the current rows in one shuffle.

    The existing row is treated as another version of its key. The latest version supplies all
    values, including nulls, and clears the delete flag if it is staged. Each key keeps the insert
    time and run ID of its first load. The result therefore equals merging run by run, regardless
    of how the runs are batched, ordered or replayed.

    A later run takes precedence even with older data, unless ``only_if_newer`` is set.
    """
    staged = add_audit_columns(stage, spec, Layer.CURRENT).withColumn(
        "_staged", F.lit(True)
    )
    versions = current.withColumn("_staged", F.lit(False)).unionByName(staged)
    order = spec.recency_order if only_if_newer else spec.delivery_order
    latest = get_latest_per_key(
        versions, spec.keys, [*order, "_staged"], _first_load_aggregates()
    )
    return latest.drop("_staged")


def _first_load_aggregates() -> dict[str, Column]:
    return {INSERT_TIME: F.min(INSERT_TIME), FIRST_RUN_ID: F.min(FIRST_RUN_ID)}


def changed_rows(added: DataFrame, removed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows in a current table's added files that were not merely copied from removed files.

    Key, run ID and record ID identify a version, so only these and the delete flag are compared.
    """
    if removed.isEmpty():
        return added
    cols = [*map(quoted, dict.fromkeys(spec.keys)), RUN_ID, RECORD_ID, DELETED]
    return KeySet(
        added.select(*cols).subtract(removed.select(*cols)), spec.keys
    ).matching(added)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    kept_if_null: Sequence[str] = (),
) -> DataFrame:
    """Update target rows that match a source key and insert the unmatched source rows.

    Columns missing from the source are preserved on update and null on insert. ``insert_only``
    columns are never updated, and ``kept_if_null`` columns are never overwritten with null.
    Duplicate source keys fail the job.
    """
    joined = target.withColumn("_stored", F.lit(True)).join(
        _require_unique_keys(source, keys),
        key_join_condition(target, keys),
        "full_outer",
    )
    source_row = F.col("_source")

    def merge_column(name: str) -> Column:
        if name in insert_only:
            use_source = F.col("_stored").isNull()
        else:
            use_source = (
                source_row[name] if name in kept_if_null else source_row
            ).isNotNull()
        return F.when(use_source, source_row[name]).otherwise(column(name))

    updates = {name: merge_column(name) for name in source.columns}
    return joined.withColumns(updates).select(*map(quoted, target.columns))


def merge_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, str],
    condition: Column | None = None,
) -> DataFrame:
    """Update target columns from the source columns mapped in ``assignments``, without inserting.

    Only rows that match a source key and satisfy ``condition`` are updated. Duplicate source keys
    fail the job.
    """
    source_cols = dict.fromkeys([*keys, *assignments.values()])
    unique_source = _require_unique_keys(source.select(*map(quoted, source_cols)), keys)
    is_matched = F.col("_source").isNotNull()
    updated = update_where(
        target.join(unique_source, key_join_condition(target, keys), "left"),
        is_matched if condition is None else is_matched & condition,
        {
            name: F.col("_source")[source_col]
            for name, source_col in assignments.items()
        },
    )
    return updated.select(*map(quoted, target.columns))


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style ``UPDATE``, evaluating the condition and new values on the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(column(name))
            for name, value in values.items()
        }
    )


def _require_unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key parts and the full row as ``_source``. Duplicate keys fail the job."""
    row = F.first(F.struct(*map(quoted, source.columns)))
    error_message = F.concat(
        F.lit("several source rows have the key "),
        F.first(integration_id(source.schema, keys)),
    )
    unique_row = F.when(F.count("*") == 1, row).otherwise(F.raise_error(error_message))
    return source.groupBy(*key_columns(source.schema, keys)).agg(
        unique_row.alias("_source")
    )
