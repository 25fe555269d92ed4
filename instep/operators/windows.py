"""Delta windows: the time range of changes that each run of a transform must process.

A window extends from the start of the previous successful run to the start of the current run.
Start times are used instead of end times because a run may miss rows that arrive while it runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.functions.flags import SUCCESS, is_true
from instep.functions.keys import key_columns
from instep.functions.times import subtract_minutes, timestamp_literal, utc_date
from instep.model import INSERT_TIME, RECORD_ID, DeltaWindow, TableSpec, make_run_id
from instep.operators.lookups import join_lookup
from instep.operators.runs import RUN_KEYS, get_run_states, get_successful_runs
from instep.runtime import (
    distinct_values,
    create_empty_df,
    create_local_df,
    materialize,
)

WINDOW_SCHEMA = (
    StructType()
    .add("window_id", "long")
    .add("window_from", "timestamp")
    .add("window_to", "timestamp")
)

# Lower bound for windows with no start, in epoch microseconds (about 16,000 years before year 1).
_EARLIEST = -(1 << 59)

# The statuses of an ad hoc replay request.
NOT_EXECUTED = "NOT EXECUTED"
EXECUTED = "EXECUTED"


def filter_delta(
    df: DataFrame,
    time_column: str,
    window: DeltaWindow,
    partition_column: str | None = None,
) -> DataFrame:
    """Filter to the rows whose timestamp falls within ``window``.

    Pass the table's date ``partition_column`` to enable partition pruning.
    """
    if window.start is not None:
        df = df.filter(F.col(time_column) > timestamp_literal(window.start))
        if partition_column:
            df = df.filter(
                F.col(partition_column) >= utc_date(timestamp_literal(window.start))
            )
    if window.end is not None:
        df = df.filter(F.col(time_column) <= timestamp_literal(window.end))
        if partition_column:
            df = df.filter(
                F.col(partition_column) <= utc_date(timestamp_literal(window.end))
            )
    return df


def filter_custom(df: DataFrame, condition: str | None) -> DataFrame:
    """Apply a SQL condition from a control table. A null or blank condition keeps every row."""
    return df.filter(condition) if condition and condition.strip() else df


def build_delta_windows(log: DataFrame, control: DataFrame) -> DataFrame:
    """Build each run's window, moving its start back by the ``lag_minutes`` in ``control``.

    The previous successful run is looked up within the same hour, falling back to an aggregate of
    earlier hours, so each sort covers at most one hour of one batch's runs.
    """
    succeeded = is_true(F.col("last.status") == SUCCESS)
    runs = get_run_states(log).select(
        *RUN_KEYS,
        "started_at",
        succeeded.alias("succeeded"),
        F.when(succeeded, F.col("started_at")).alias("good_start"),
        F.floor(F.unix_seconds("started_at") / 3600).alias("hour"),
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    earlier_hours = (
        Window.partitionBy("batch_name").orderBy("hour").rowsBetween(*preceding_frame)
    )
    hourly_summary = (
        runs.groupBy("batch_name", "hour")
        .agg(F.max("good_start").alias("good_start"))
        .select(
            "batch_name",
            "hour",
            F.max("good_start").over(earlier_hours).alias("carried"),
        )
        .join(control.select("batch_name", "lag_minutes"), "batch_name", "left")
    )
    same_hour = Window.partitionBy("batch_name", "hour").orderBy(
        F.unix_micros("started_at")
    )
    previous_start = F.coalesce(
        F.max("good_start").over(same_hour.rangeBetween(*preceding_frame)), "carried"
    )
    return runs.join(hourly_summary, ["batch_name", "hour"]).select(
        *RUN_KEYS,
        "succeeded",
        subtract_minutes(previous_start, F.col("lag_minutes")).alias("window_from"),
        F.col("started_at").alias("window_to"),
    )


def get_successful_windows(log: DataFrame, batch_name: str) -> DataFrame:
    """Return a batch's contiguous, non-overlapping windows, one per distinct successful run start.

    ``window_id`` is the run id, or the lowest run id if several runs share a start time.
    """
    empty_control = create_empty_df(
        log.sparkSession, "batch_name string, lag_minutes int"
    )
    windows = (
        build_delta_windows(
            log.filter(F.col("batch_name") == batch_name), empty_control
        )
        .filter("succeeded")
        .groupBy("window_from", "window_to")
        .agg(F.min("batch_run_id").alias("window_id"))
    )
    return materialize(windows.select(*WINDOW_SCHEMA.names), "windows")


def get_spanning_window(windows: DataFrame) -> DeltaWindow | None:
    """Return one window spanning all ``windows``, with the last run's id, or ``None`` if empty."""
    sort_key = F.struct("window_to", "window_from", "window_id")
    first, last = windows.agg(F.min(sort_key), F.max(sort_key)).first()
    if last is None:
        return None
    bounds = (first.window_from, last.window_to)
    return DeltaWindow(
        last.window_id, *(b and b.astimezone(timezone.utc) for b in bounds)
    )


def build_daily_windows(df: DataFrame, time_column: str) -> list[DeltaWindow]:
    """Build one window for each UTC day that has rows."""
    days = distinct_values(df.select(utc_date(time_column).alias("day")), "day")
    end_times = [datetime.combine(day, time.max, timezone.utc) for day in days]
    return build_consecutive_windows([(end, make_run_id(end)) for end in end_times])


def build_consecutive_windows(
    ends: Sequence[tuple[datetime, int]],
) -> list[DeltaWindow]:
    """Build windows from (end, run id) pairs, each starting at the end of the previous one."""
    sorted_ends = sorted(ends)
    starts = [None, *(end for end, _ in sorted_ends)]
    return [
        DeltaWindow(run_id, start, end)
        for start, (end, run_id) in zip(starts, sorted_ends)
    ]


def windows_to_dataframe(
    spark: SparkSession, windows: Sequence[DeltaWindow]
) -> DataFrame:
    """Convert windows to a DataFrame, assigning any overlap to the window that ends first."""
    rows, previous_end = [], None
    for window in sorted(windows, key=lambda window: (window.end, window.run_id)):
        start = max(filter(None, (window.start, previous_end)), default=None)
        rows.append(
            {"window_id": window.run_id, "window_from": start, "window_to": window.end}
        )
        previous_end = window.end
    return create_local_df(spark, rows, WINDOW_SCHEMA)


def assign_windows(df: DataFrame, time_column: str, windows: DataFrame) -> DataFrame:
    """Join each row to the window that contains its timestamp, dropping unmatched rows.

    A range join would compare every row with every window. Instead, time is divided into buckets
    of 16, 256, 4,096 ... microseconds, and each window is mapped to one or two buckets of the
    smallest size that is at least its length. Rows are equi-joined on their bucket for each size
    in use. Windows do not overlap, so a bucket holds at most 18, regardless of their number or
    density.
    """
    start_micros = F.coalesce(F.unix_micros("window_from") + 1, F.lit(_EARLIEST))
    end_micros = F.unix_micros("window_to")
    row_micros = F.unix_micros(time_column)

    def to_bucket(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("_bits"))

    bucketed_windows = (
        windows.filter(start_micros <= end_micros)
        .withColumn("_bits", 4 * F.length(F.hex(end_micros - start_micros)))
        .withColumn(
            "_bucket",
            F.explode(F.sequence(to_bucket(start_micros), to_bucket(end_micros))),
        )
    )
    bucket_bits = F.lit(distinct_values(bucketed_windows, "_bits")).cast("array<int>")
    bucketed_rows = df.withColumn("_bits", F.explode(bucket_bits)).withColumn(
        "_bucket", to_bucket(row_micros)
    )
    matched = bucketed_rows.join(bucketed_windows, ["_bits", "_bucket"]).filter(
        row_micros.between(start_micros, end_micros)
    )
    return matched.drop("_bits", "_bucket")


def compute_window_coverage(
    delivered: DataFrame, spec: TableSpec, windows: DataFrame
) -> DataFrame:
    """Count the changes in each window and how many of them arrived after it closed.

    A transform that filters on change time would never see the late-arriving ``missed_rows``.
    """
    key = F.struct(*key_columns(delivered.schema, spec.keys)).alias("key")
    changes = delivered.select(RECORD_ID, INSERT_TIME, spec.order_by, key).distinct()
    counts = (
        assign_windows(changes, spec.order_by, windows)
        .groupBy("window_to")
        .agg(
            F.count("*").alias("changed_rows"),
            F.count_distinct("key").alias("changed_keys"),
            F.count_if(F.col(INSERT_TIME) > F.col("window_to")).alias("missed_rows"),
        )
    )
    return windows.drop("window_id").join(counts, "window_to", "left").fillna(0)


def get_pending_replays(control: DataFrame) -> DataFrame:
    """Return pending ad hoc replay requests, each with its 1-based position as ``request_no``."""
    requests = control.select(
        "batch_name", F.posexplode("replay_requests").alias("at", "request")
    )
    return requests.select(
        "batch_name", (F.col("at") + 1).alias("request_no"), "request.*"
    ).filter(
        F.col("is_enabled")
        & (F.col("status") == NOT_EXECUTED)
        & F.col("from_dt").isNotNull()
        & F.col("to_dt").isNotNull()
    )


def resolve_replay_windows(
    log: DataFrame, control: DataFrame, next_start: datetime
) -> DataFrame:
    """Return each task's next window: its oldest pending replay, or else the regular window."""
    task_keys = ["batch_name", "task_name"]
    tasks = log.filter(F.col("task_name").isNotNull()).select(*task_keys).distinct()
    watermarks = (
        get_successful_runs(log)
        .groupBy("batch_name")
        .agg(F.max("started_at").alias("last_start"))
        .join(control.select("batch_name", "lag_minutes"), "batch_name", "left")
    )
    is_undated = F.col("created_at").isNull().alias("undated")
    oldest_request = F.min(
        F.struct(is_undated, "created_at", "request_no", "from_dt", "to_dt")
    )
    requests = (
        get_pending_replays(control)
        .groupBy(*task_keys)
        .agg(oldest_request.alias("asked"))
    )
    default_start = subtract_minutes("last_start", F.col("lag_minutes"))
    return join_lookup(
        tasks.join(requests, task_keys, "left"), watermarks, ["batch_name"], "left"
    ).select(
        *task_keys,
        F.coalesce("asked.from_dt", default_start).alias("window_from"),
        F.coalesce("asked.to_dt", timestamp_literal(next_start)).alias("window_to"),
        F.col("asked").isNotNull().alias("adhoc_flag"),
    )
