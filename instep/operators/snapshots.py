"""Reports on series of full key snapshots. A snapshot is the set of rows sharing a ``taken_at``.

The sets collected per key have one element per snapshot rather than per row, so their size is
bounded by the snapshot schedule.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.flags import delete_flag
from instep.functions.keys import integration_id, key_columns, normalize_key
from instep.functions.names import column, quoted
from instep.functions.times import timestamp_literal
from instep.model import DELETED, INSERT_TIME, TableSpec
from instep.operators.deletes import soft_delete
from instep.operators.merge import current_rows
from instep.operators.warehouse import INTEGRATION_ID
from instep.operators.windows import (
    assign_windows,
    build_consecutive_windows,
    windows_to_dataframe,
)
from instep.runtime import distinct_values

TAKEN_AT = "taken_at"


def list_snapshot_times(snapshots: DataFrame) -> list[datetime]:
    """Return the distinct snapshot timestamps in UTC, oldest first."""
    return sorted(
        time.astimezone(timezone.utc) for time in distinct_values(snapshots, TAKEN_AT)
    )


def get_latest_snapshot_time(snapshots: DataFrame) -> datetime | None:
    latest_time = snapshots.agg(F.max(TAKEN_AT)).first()[0]
    return latest_time and latest_time.astimezone(timezone.utc)


def get_snapshot_at(snapshots: DataFrame, taken_at: datetime | None) -> DataFrame:
    """Return the rows of one snapshot, or no rows if ``taken_at`` is ``None``."""
    return snapshots.filter(F.col(TAKEN_AT) == timestamp_literal(taken_at))


def get_current_as_of(
    history: DataFrame, snapshots: DataFrame, spec: TableSpec, as_of: datetime
) -> DataFrame:
    """Reconstruct the current table, including delete flags, as it was just before ``as_of``."""
    current = current_rows(
        history.filter(F.col(INSERT_TIME) < timestamp_literal(as_of)), spec
    )
    taken_at = get_latest_snapshot_time(
        snapshots.filter(F.col(TAKEN_AT) < timestamp_literal(as_of))
    )
    if taken_at is None:
        return current
    return soft_delete(
        current, get_snapshot_at(snapshots, taken_at), spec.keys, as_of=taken_at
    )


def compute_key_churn(
    snapshots: DataFrame, table_column: str, keys: Sequence[str]
) -> DataFrame:
    """Count the total, new, returning and dropped keys in each snapshot of each table."""
    per_key = snapshots.groupBy(table_column, *key_columns(snapshots.schema, keys))
    counts_by_last_seen = (
        per_key.agg(F.sort_array(F.collect_set(TAKEN_AT)).alias("seen"))
        .select(table_column, "seen", F.posexplode("seen").alias("at", TAKEN_AT))
        .groupBy(
            table_column, TAKEN_AT, F.get("seen", F.col("at") - 1).alias("last_seen")
        )
        .count()
    )
    counts = counts_by_last_seen.groupBy(table_column, TAKEN_AT).agg(
        F.sum("count").alias("key_count"),
        F.sum(F.when(F.col("last_seen").isNull(), F.col("count")).otherwise(0)).alias(
            "new_keys"
        ),
        F.max(F.struct("last_seen", "count")).alias("freshest"),
    )
    window_spec = Window.partitionBy(table_column).orderBy(TAKEN_AT)
    in_previous_snapshot = F.col("freshest.last_seen") == F.lag(TAKEN_AT).over(
        window_spec
    )
    retained_count = F.when(in_previous_snapshot, F.col("freshest.count")).otherwise(0)
    return counts.select(
        table_column,
        TAKEN_AT,
        "key_count",
        "new_keys",
        (F.col("key_count") - F.col("new_keys") - retained_count).alias(
            "returned_keys"
        ),
        (F.lag("key_count", default=0).over(window_spec) - retained_count).alias(
            "dropped_keys"
        ),
    )


def find_unloaded_keys(
    snapshots: DataFrame, delivered: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys in the latest snapshot that had not been loaded when it was taken."""
    latest_time = timestamp_literal(get_latest_snapshot_time(snapshots))
    events = _select_key_and_time(snapshots, spec, TAKEN_AT).unionByName(
        _select_key_and_time(delivered, spec, INSERT_TIME), allowMissingColumns=True
    )
    key_history = events.groupBy(*map(quoted, spec.keys)).agg(
        F.collect_set(TAKEN_AT).alias("_seen"),
        F.min(INSERT_TIME).alias("loaded_later_at"),
    )
    loaded_at = F.col("loaded_later_at")
    is_unloaded = (F.array_max("_seen") == latest_time) & (
        loaded_at.isNull() | (loaded_at > latest_time)
    )
    return key_history.filter(is_unloaded).select(
        integration_id(spec.columns, spec.keys).alias(INTEGRATION_ID),
        F.array_min("_seen").alias("first_seen_at"),
        F.array_size("_seen").cast("long").alias("snapshots_seen"),
        "loaded_later_at",
    )


def build_delete_timeline(
    delivered: DataFrame, snapshots: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count how often each loaded key was soft-deleted and restored across loads and snapshots.

    The history is not replayed. With snapshots indexed from 0, a key is active just before snapshot
    n if it was loaded since snapshot n - 1, or was loaded earlier and appears in n - 1. A snapshot
    soft-deletes a key exactly when the key is active just before it and missing from it. The index
    after the last snapshot represents the current state.
    """
    snapshot_times = list_snapshot_times(snapshots)
    current_index = len(snapshot_times)
    end_times = [*snapshot_times, datetime.max.replace(tzinfo=timezone.utc)]
    windows = build_consecutive_windows(
        [(end, window_id) for window_id, end in enumerate(end_times)]
    )
    windows_df = windows_to_dataframe(delivered.sparkSession, windows)
    window_id = F.col("window_id")
    load_events = assign_windows(
        _select_key_and_time(delivered, spec, INSERT_TIME), INSERT_TIME, windows_df
    )
    snapshot_events = assign_windows(
        _select_key_and_time(snapshots, spec, TAKEN_AT), TAKEN_AT, windows_df
    )
    events = load_events.withColumn("_loaded", window_id).unionByName(
        snapshot_events.withColumn("_held", window_id), allowMissingColumns=True
    )
    key_history = events.groupBy(*map(quoted, spec.keys)).agg(
        F.min("_loaded").alias("_first"),
        F.collect_set("_loaded").alias("_loaded"),
        F.collect_set("_held").alias("_held"),
    )

    retained_indices = F.transform(
        F.filter("_held", lambda n: n >= F.col("_first")), lambda n: n + 1
    )
    delete_indices = F.array_remove(F.array_except("_live", "_held"), current_index)
    is_deleted = ~F.array_contains("_live", current_index)
    delete_stats = (
        key_history.filter(F.col("_first").isNotNull())
        .withColumn("_live", F.array_union("_loaded", retained_indices))
        .select(
            integration_id(spec.columns, spec.keys).alias(INTEGRATION_ID),
            delete_flag(is_deleted).alias(DELETED),
            F.array_size(delete_indices).cast("long").alias("times_flagged"),
            (F.array_size(delete_indices) - is_deleted.cast("long")).alias(
                "times_restored"
            ),
            F.when(is_deleted, F.array_max(delete_indices)).alias("window_id"),
        )
    )
    delete_times = windows_df.select(
        "window_id", F.col("window_to").alias("deleted_since")
    )
    return delete_stats.join(delete_times, "window_id", "left").drop("window_id")


def _select_key_and_time(df: DataFrame, spec: TableSpec, time_column: str) -> DataFrame:
    """Select the normalized key columns, keeping their original names, and ``time_column``."""
    normalized_keys = [
        normalize_key(column(k), spec.columns[k].dataType).alias(k) for k in spec.keys
    ]
    return df.select(*normalized_keys, time_column)
