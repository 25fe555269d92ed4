"""Delete detection. The source emits no deletes, so they are inferred from key snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.flags import delete_flag
from instep.functions.keys import integration_id
from instep.functions.names import quoted
from instep.functions.times import timestamp_literal
from instep.model import DELETED, RUN_ID, UPDATE_TIME, TableSpec
from instep.operators.layers import select_key_columns
from instep.operators.merge import (
    select_distinct_keys,
    key_join_condition,
    update_where,
)
from instep.operators.warehouse import (
    DELETE_FLAG,
    FLAGGED_AT,
    INTEGRATION_ID,
    SOURCE_ID,
)


class EmptySnapshotError(ValueError):
    """Raised for an empty key snapshot, which usually means a failed extract, not an empty table."""


def require_non_empty_snapshot(snapshot: DataFrame) -> None:
    """Raise if the snapshot is empty, since applying it would soft-delete every row."""
    if snapshot.isEmpty():
        raise EmptySnapshotError(
            "the key snapshot is empty; pass allow_empty if the table really is"
        )


def soft_delete(
    current: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    as_of: datetime | int | None = None,
) -> DataFrame:
    """Soft-delete rows whose key is missing from the snapshot, and restore those present in it.

    No rows are added or removed, and timestamps are unchanged. If ``as_of`` (the snapshot's time
    or run id) is given, rows loaded after it are left unchanged because the snapshot predates them.
    """
    if isinstance(as_of, datetime):
        in_scope = F.col(UPDATE_TIME) <= timestamp_literal(as_of)
    else:
        in_scope = F.lit(True) if as_of is None else F.col(RUN_ID) <= as_of
    marked = _mark_absent(current, snapshot, keys)
    return update_where(
        marked, in_scope, {DELETED: delete_flag(F.col("_absent"))}
    ).drop("_absent")


def soft_delete_scoped(
    target: DataFrame, key_table: DataFrame, source_id: int, flagged_at: datetime
) -> DataFrame:
    """Soft-delete and restore one source system's warehouse rows, leaving the others unchanged.

    Absent rows get the ``flagged_at`` timestamp on every call; restored rows keep their last one.
    """
    is_absent = F.col("_absent")
    updates = {
        DELETE_FLAG: delete_flag(is_absent),
        FLAGGED_AT: F.when(is_absent, timestamp_literal(flagged_at)).otherwise(
            F.col(FLAGGED_AT)
        ),
    }
    marked = _mark_absent(target, key_table, [INTEGRATION_ID])
    return update_where(marked, F.col(SOURCE_ID) == source_id, updates).drop("_absent")


def refresh_key_table(
    snapshot: DataFrame, spec: TableSpec, snapshot_time: datetime | None
) -> DataFrame:
    """Return the snapshot's distinct raw keys with their integration id and the snapshot time."""
    active_keys = select_key_columns(snapshot, spec).distinct()
    return active_keys.withColumns(
        {
            INTEGRATION_ID: integration_id(active_keys.schema, spec.keys),
            "createdate": timestamp_literal(snapshot_time),
        }
    )


def _mark_absent(df: DataFrame, snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    snapshot_keys = select_distinct_keys(snapshot, keys).withColumn(
        "_present", F.lit(True)
    )
    joined = df.join(snapshot_keys, key_join_condition(df, keys), "left")
    return joined.select(
        *map(quoted, df.columns), F.col("_present").isNull().alias("_absent")
    )
