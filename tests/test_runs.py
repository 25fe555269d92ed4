import random
from bisect import bisect_left
from datetime import timedelta

from pyspark.sql import functions as F

from instep import DeltaWindow
from instep.operators import runs, schedules, windows
from tests.support import (
    CONTROL_SCHEMA,
    ITEMS,
    at,
    make_df,
    make_item_changes,
    collect_rows,
    run_log,
)


def make_batch_control(spark, **settings):
    return make_df(spark, CONTROL_SCHEMA, [{"batch_name": "B", **settings}])


def test_run_ledger_deduplicates_events_and_keeps_error_of_retried_run(spark):
    log = run_log(
        spark,
        ("B", 1, None, "INPROGRESS", 1),
        ("B", 1, "load", "FAILED", 2, "disk\nfull"),
        ("B", 1, None, "IN_PROGRESS", 3),
        ("B", 1, "load", "COMPLETED", 4),
        ("B", 1, None, "COMPLETED", 4),
        ("B", -1, None, "FAILED", 5),
        ("B", -1, None, None, 5),
        ("B", 2, "task without a run", "FAILED", 6),
    )
    assert collect_rows(runs.run_ledger(log.union(log))) == [
        ("B", -1, None, at(5), None, 0, 0, 0, None),
        ("B", 1, "SUCCESS", at(1), at(4), 2, 1, 0, "diskfull"),
    ]


def test_run_preconditions_count_latest_run_twice(spark):
    log = run_log(spark, ("B", 1, None, None, 1), ("B", 2, None, "INPROGRESS", 2))
    task_specs = [("a", "N"), ("a", "N"), (None, "N"), ("b", "Y")]
    tasks = [{"task_name": name, "skip_task": skip} for name, skip in task_specs]
    assert collect_rows(
        runs.compute_run_preconditions(log, make_batch_control(spark, sync_tasks=tasks))
    ) == [
        ("B", 1, 1, 1, "A", "IN_PROGRESS", 1),
        ("B", 2, 2, 0, "IN_PROGRESS", "A", 1),
    ]


def test_log_search_matches_literal_text_and_returns_latest_entries(spark):
    names = ["A_B", "A_B", "A_B", "AxB"]
    log = run_log(spark, *((name, n, None, None, n) for n, name in enumerate(names)))
    result = runs.search_run_log(log.union(log), name_part="_", limit=2)
    assert collect_rows(result, "line_no", "batch_run_id") == [(1, 2), (2, 1)]
    assert runs.search_run_log(log, level="INFO", run_ids=[0, 3]).count() == 2


def test_delta_windows_start_from_latest_strictly_earlier_successful_run(spark):
    rng = random.Random(5)
    statuses = rng.choices(["SUCCESS", "FAILED", None], k=70)
    run_events = [(rng.randrange(60) / 4, status) for status in statuses]
    log = run_log(
        spark, *(("B", -n, None, status, h) for n, (h, status) in enumerate(run_events))
    )

    def get_window_start(hour):
        prior_successes = [
            run_hour
            for run_hour, status in run_events
            if status == "SUCCESS" and run_hour < hour
        ]
        return at(max(prior_successes) - 0.5) if prior_successes else None

    expected = [
        ("B", -n, status == "SUCCESS", get_window_start(hour), at(hour))
        for n, (hour, status) in enumerate(run_events)
    ]
    assert (
        collect_rows(
            windows.build_delta_windows(log, make_batch_control(spark, lag_minutes=30))
        )
        == expected[::-1]
    )


def test_window_start_is_exclusive_and_end_is_inclusive(spark):
    delta_windows = [DeltaWindow(1, None, at(10)), DeltaWindow(2, at(10), at(100))]
    hours = [None, -5000, 10, 11, 100, 101]
    df = make_df(spark, "moment timestamp", [(at(hour),) for hour in hours])
    assigned = windows.assign_windows(
        df, "moment", windows.windows_to_dataframe(spark, delta_windows)
    )
    window_id_by_ts = dict(collect_rows(assigned, "moment", "window_id"))
    assert [window_id_by_ts.get(at(hour)) for hour in hours] == [None, 1, 1, 2, 2, None]
    assert collect_rows(windows.filter_delta(df, "moment", delta_windows[1])) == [
        (at(11),),
        (at(100),),
    ]


def test_assigns_each_row_once_for_any_window_length_and_density(spark):
    rng = random.Random(9)
    microsecond = timedelta(microseconds=1)
    offsets = (
        rng.choice([-1, 1]) * rng.randrange(2 ** rng.randrange(52)) for _ in range(400)
    )
    end_times = sorted({at(0) + offset * microsecond for offset in offsets})
    timestamps = sorted(
        {end + step * microsecond for end in end_times for step in (-1, 0, 1)}
    )
    delta_windows = windows.build_consecutive_windows(
        [(end, window_id) for window_id, end in enumerate(end_times)]
    )
    df = make_df(spark, "moment timestamp", zip(timestamps))
    assigned = windows.assign_windows(
        df, "moment", windows.windows_to_dataframe(spark, delta_windows)
    )
    expected = [
        (ts, bisect_left(end_times, ts)) for ts in timestamps if ts <= end_times[-1]
    ]
    assert collect_rows(assigned, "moment", "window_id") == expected


def test_window_coverage_counts_late_arriving_changes(spark):
    changes = make_item_changes(
        spark, (1, None, "a", 3), (2, 0, "late", 12), (2, 5, "undated", None)
    )
    windows_df = windows.windows_to_dataframe(
        spark, windows.build_consecutive_windows([(at(24), 2), (at(12), 1)])
    )
    assert collect_rows(
        windows.compute_window_coverage(changes.union(changes), ITEMS, windows_df)
    ) == [
        (at(12), None, 2, 1, 1),
        (at(24), at(12), 0, 0, 0),
    ]


def test_oldest_pending_replay_request_overrides_default_window(spark):
    tasks = [("B", 1, task, "SUCCESS", 2) for task in (None, "asked", "plain")]
    base_request = {
        "task_name": "asked",
        "is_enabled": True,
        "status": "NOT EXECUTED",
        "to_dt": at(9),
    }
    requests = [
        base_request | {"from_dt": at(start), "created_at": at(created)}
        for start, created in [(1, None), (None, 1), (3, 7), (4, 6), (0, 6)]
    ]
    control = make_batch_control(spark, lag_minutes=60, replay_requests=requests)
    assert collect_rows(
        windows.resolve_replay_windows(run_log(spark, *tasks), control, at(50))
    ) == [
        ("B", "asked", at(4), at(9), True),
        ("B", "plain", at(1), at(50), False),
    ]


def test_last_run_active_schedule_sets_start_point_and_records_latest_run(spark):
    schedule_rows = [
        {"schedule_id": name, "is_active": is_active, "last_run_time": last_run_time}
        for name, is_active, last_run_time in [
            ("unreadable", True, "soon"),
            ("first", True, "1/1/24 0:00:00 AM"),
            ("tied", True, "01/01/24 12:00:00 AM"),
            ("undecided", None, "01/02/24 01:00:00 AM"),
        ]
    ]
    control = make_batch_control(spark, tgt_update_dt=at(1), schedules=schedule_rows)
    log = run_log(
        spark, ("B", -5, None, "FAILED", 2), ("ONLY_LOGGED", 1, "task", None, 1)
    )
    assert collect_rows(schedules.get_extract_start_points(control, log)) == [
        ("B", "2023-12-31", "first", None, at(0)),
        ("ONLY_LOGGED", "1900-01-01", None, None, None),
    ]
    updated_df = schedules.with_latest_run(
        schedules.list_schedules(control), log, ran_at=at(14)
    )
    assert collect_rows(
        updated_df.filter(F.col("schedule_no") > 2), "dag_run_id", "last_run_time"
    ) == [
        (None, "01/02/24 01:00:00 AM"),
        ("-5", "01/01/24 02:00:00 PM"),
    ]
