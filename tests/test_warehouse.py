from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep import DeltaWindow, Layer, Store
from instep.functions.types import exact_difference
from instep.operators.merge import current_rows
from instep.operators.warehouse import WarehouseMapping, warehouse_schema
from instep.operators.windows import (
    get_pending_replays,
    get_spanning_window,
    get_successful_windows,
    windows_to_dataframe,
)
from instep.plans import chain
from instep.plans.batches import BatchRunner
from instep.plans.downstream import SyncTask, run_sync_batch
from instep.plans.marts import Mart
from instep.plans.totals import refresh_totals
from instep.plans.transforms import append_per_run, run_transform, run_sql_step
from instep.plans.warehouse import (
    load_warehouse,
    reconcile_warehouse,
    process_replay_requests,
)
from instep.plans.writes import merge_current
from instep.sources.extracts import InboundFolder
from tests.support import (
    CONTROL_SCHEMA,
    ITEMS,
    at,
    make_df,
    make_item_changes,
    collect_rows,
    run_log,
    make_stored_table,
    collect_values,
)

MAPPING = WarehouseMapping(ITEMS.keys, {"label": "value", "day": "changed"})
SCHEMA = warehouse_schema(
    StructType().add("label", "string").add("day", "date").add("own", "string")
)


def fail(*_):
    raise ConnectionError("storage is away")


@pytest.fixture
def warehouse(spark, store):
    rows = [
        ("1", "old", None, "kept", 34, "Y", 0, at(0), at(0), at(1)),
        ("9", "other system", None, None, 7, "N", 0, at(0), at(5), None),
    ]
    return make_stored_table(store, "dw", make_df(spark, SCHEMA, rows))


@pytest.fixture
def current(spark):
    changes_df = make_item_changes(
        spark, (1, 1, "a", 2), (2, None, "b", None), (3, 3, "c", 2)
    )
    return current_rows(changes_df, ITEMS)


def test_each_row_gets_audit_columns_from_its_own_window(
    spark, store, warehouse, current, any_table_size
):
    overlapping_windows = [
        DeltaWindow(101, None, at(12)),
        DeltaWindow(102, at(6), at(30)),
    ]
    backlog_df = windows_to_dataframe(spark, overlapping_windows)
    ledger = store.ledger("B")
    load_warehouse(
        warehouse,
        current,
        MAPPING,
        get_spanning_window(backlog_df),
        ledger,
        backlog=backlog_df,
    )
    load_warehouse(warehouse, current, MAPPING, overlapping_windows[0], ledger)
    assert collect_rows(warehouse.read()) == [
        ("0", "b", None, None, 34, "N", 102, at(30), at(30), None),
        ("1", "a", date(2024, 1, 1), "kept", 34, "N", 101, at(12), at(12), at(1)),
        ("9", "other system", None, None, 7, "N", 0, at(0), at(5), None),
    ]


def test_keep_create_time_preserves_existing_timestamps(store, warehouse, current):
    mapping = replace(MAPPING, keep_create_time=True)
    load_warehouse(
        warehouse, current, mapping, DeltaWindow(1, None, at(24)), store.ledger("B")
    )
    create_times = collect_rows(warehouse.read(), "integration_id", "tgt_create_dt")
    assert create_times == [("0", at(24)), ("1", at(0)), ("9", at(0))]


def test_replay_runs_once_without_advancing_regular_window(
    spark, store, warehouse, current
):
    request = {
        "is_enabled": True,
        "status": "NOT EXECUTED",
        "from_dt": at(12),
        "to_dt": at(24),
    }
    requests = [
        request | {"is_enabled": None},
        request | {"to_dt": None},
        None,
        request,
    ]
    batches = [
        {"batch_name": name, "replay_requests": requests} for name in ("B", "OTHER")
    ]
    control = make_stored_table(
        store, "control", make_df(spark, CONTROL_SCHEMA, batches)
    )
    ledger = store.ledger("B")
    replays_per_run = [
        process_replay_requests(control, warehouse, current, MAPPING, ledger, run_id)
        for run_id in (1, 2)
    ]

    assert [
        [replay.request_no for replay in replays] for replays in replays_per_run
    ] == [[4], []]
    assert collect_values(warehouse.read(), "label") == ["b", "old", "other system"]
    assert max(collect_values(warehouse.read(), "tgt_update_dt")) > at(24)
    assert collect_values(get_pending_replays(control.read()), "batch_name") == [
        "OTHER"
    ]
    assert get_successful_windows(ledger.read(), "B").isEmpty()


def test_post_load_step_waits_for_load_and_rerun_resumes_at_failure(store):
    calls = []
    pending_failures = {("load", 2), ("post", 3)}

    def make_step(name):
        def run_step(window):
            calls.append(f"{name} {window.run_id}")
            if (name, window.run_id) in pending_failures:
                pending_failures.remove((name, window.run_id))
                fail()

        return run_step

    steps, windows = {"load": make_step("load"), "post": make_step("post")}, map(
        DeltaWindow, (1, 2, 3)
    )
    windows = list(windows)
    attempts = [run_transform(store.ledger("B"), steps, windows) for _ in range(4)]
    assert calls == [
        "load 1",
        "post 1",
        "load 2",
        "load 2",
        "post 2",
        "load 3",
        "post 3",
        "post 3",
    ]
    assert [len(statuses) for statuses in attempts] == [3, 4, 1, 0]
    assert attempts[0][-1].message == "ConnectionError: storage is away"
    assert (
        len(run_transform(store.ledger("B"), steps, [DeltaWindow(1, adhoc=True)])) == 2
    )


def test_run_failing_mid_write_commits_no_rows(spark, store):
    def compute_shares(window):
        return spark.range(0, 4, 1, 4).select(
            (6 / (F.col("id") - window.run_id)).alias("share")
        )

    target = store.table("test", "shares")
    windows = [DeltaWindow(3), DeltaWindow(5)]
    for _ in range(2):
        statuses = append_per_run(
            store.ledger("B"), "shares", compute_shares, target, windows
        )
    assert [status.status for status in statuses] == ["FAILED", "SUCCESS"]
    assert "DIVIDE_BY_ZERO" in statuses[0].message
    assert collect_values(target.read(), "share") == [-3, -2, -1.5, -1.2]


@pytest.mark.parametrize("script", ["{}", "BEGIN SELECT 0; {}; END"])
def test_sql_step_binds_window_parameters(spark, current, script):
    query = "SELECT :run_id, :adhoc, value FROM {items} WHERE _metadata_update_time > :window_from"
    result_df = run_sql_step(
        spark, script.format(query), DeltaWindow(7, at(24), adhoc=True), items=current
    )
    assert collect_rows(result_df) == [(7, True, "c")]


def test_totals_update_when_grouping_key_changes(spark, store, any_table_size):
    source = store.layer(ITEMS, Layer.CURRENT)
    totals = store.table("test", "totals")
    batches = [
        [(1, 1, "a", 1), (1, 2, None, 1), (2, 4, "", 1), (2, None, "gone", 1)],
        [(4, 0, None, 1), (4, 8, "a", 1)],
        [(6, 8, "", 1)],
    ]
    for batch in batches:
        merge_current(source, make_item_changes(spark, *batch), ITEMS)
        for _ in range(2):
            refresh_totals(totals, source, ["value"], {"total": "id"})
    assert collect_rows(totals.read()) == [(None, 2, 2), ("", 2, 12), ("a", 1, 1)]


def test_incremental_totals_refresh_reads_only_changed_files(
    spark, store, large_tables
):
    source = store.layer(ITEMS, Layer.CURRENT)
    totals = store.table("test", "totals")
    daily_changes = [(2 * key, key, "ab"[key % 2], 1) for key in range(1, 7)]
    merge_current(
        source, make_item_changes(spark, *daily_changes, (2, 7, "gone", 1)), ITEMS
    )
    refresh_totals(totals, source, ["value"], {"total": "id"})
    merge_current(source, make_item_changes(spark, (20, 7, None, 1)), ITEMS)

    # Deliberately corrupt an unchanged file so the refresh fails if it reads it.
    [unchanged_file] = collect_values(
        source.read_with_files().filter("id = 6"), "_file"
    )
    Path(urlparse(unchanged_file).path).write_text("damaged")
    refresh_totals(totals, source, ["value"], {"total": "id"})
    assert collect_rows(totals.read()) == [(None, 1, 7), ("a", 3, 12), ("b", 3, 9)]


def test_mirror_updates_audit_columns_only_for_changed_rows(spark, store):
    mart = Mart(store, "area")
    for run_id, rows in enumerate(
        [[(1, "a"), (2, "b"), (3, None)], [(1, "x"), (3, None)]], start=1
    ):
        window = DeltaWindow(run_id, end=at(run_id))
        mart.mirror("T", make_df(spark, "id int, value string", rows), ["id"], window)
    stored_rows = collect_rows(
        store.table("area", "T").read(), "id", "delete_flag", "etl_proc_wid"
    )
    assert stored_rows == [(1, "N", 2), (2, "Y", 1), (3, "N", 1)]
    assert collect_rows(mart.live_rows("T")) == [(1, "x"), (3, None)]


def test_sync_tasks_copy_fail_and_advance_watermarks_independently(
    spark, store, warehouse, tmp_path
):
    base_task = {
        "task_name": "t",
        "source_table": "DW",
        "skip_task": "N",
        "current_extract_dt": at(3),
    }
    tasks = [
        base_task | {"custom_filter": " "},
        base_task | {"full_load_flag": "Y", "column_list": " LABEL , nothing"},
        base_task | {"snapshot_flag": "Y", "custom_filter": "DATA_SOURCE_NUM_ID = 7"},
        base_task | {"force_custom_flag": "Y", "custom_extract_dt": at(1)},
        base_task | {"custom_filter": "missing = 1"},
        base_task | {"custom_filter": "CAST(label AS INT) > 0"},
        base_task | {"skip_task": "Y"},
    ]
    control_df = make_df(
        spark, CONTROL_SCHEMA, [{"batch_name": "B", "sync_tasks": tasks}]
    )
    control = make_stored_table(store, "control", control_df)
    downstream = Store(spark, str(tmp_path / "down"))
    run_sync_batch(control, {"DW": warehouse.read()}, downstream, "B", 1)
    relabelled_df = warehouse.read().withColumn("label", F.lit("new"))
    for run_id in (2, 3):
        results = run_sync_batch(
            control, {"DW": relabelled_df}, downstream, "B", run_id, until=at(30)
        )

    assert [result.status.status for result in results] == ["SUCCESS"] * 4 + [
        "FAILED"
    ] * 2
    incremental, full, snapshot, custom, *failed_targets = (
        r.task.target(downstream) for r in results
    )
    assert collect_values(incremental.read(), "label") == ["new", "old"]
    assert collect_rows(full.read()) == [("1", "new", 34), ("9", "new", 7)]
    assert collect_values(snapshot.read(), "snapshot_date") == [
        date(2024, 1, 1),
        date(2024, 1, 2),
    ]
    assert collect_values(custom.read(), "integration_id") == ["9"]
    assert not any(table.exists() for table in failed_targets)
    [watermarks] = collect_values(control.read(), "sync_tasks.previous_extract_dt")
    assert watermarks == [at(30)] * 4 + [None] * 3


def test_chain_resumes_at_failed_step(spark, store, warehouse, tmp_path, monkeypatch):
    inbound = InboundFolder(spark, str(tmp_path / "in"), ITEMS.columns, stamped=True)
    downstream = Store(spark, str(tmp_path / "down"))
    task = SyncTask("items")

    def run():
        return chain.run_chain(
            store, ITEMS, inbound, warehouse, MAPPING, downstream, task
        )

    inbound.deliver(make_item_changes(spark, (1, 1, "a", 1), (1, 2, "b", 1)))
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(chain, "sync_downstream", fail)
        run()
    version_before_retry = warehouse.version().number
    assert run() == [1]
    assert warehouse.version().number == version_before_retry

    inbound.deliver(make_item_changes(spark, (2, 2, "c", 1)))
    assert run() == [2]
    assert collect_values(downstream.table("stage", "items").read(), "label") == ["c"]
    assert collect_values(task.target(downstream).read(), "label") == ["a", "c"]


def test_soft_delete_ignores_same_id_from_other_source_system(
    spark, store, any_table_size
):
    rows = [
        {"integration_id": "1", "data_source_num_id": n, "delete_flag": "N"}
        for n in (34, 7)
    ]
    target = make_stored_table(store, "shared", make_df(spark, SCHEMA, rows))
    keys_table = store.table("test", "keys")
    reconcile_warehouse(
        target, keys_table, make_df(spark, "id long", [(2,)]), ITEMS, 34, at(1)
    )
    assert collect_rows(target.read(), "data_source_num_id", "delete_flag") == [
        (7, "N"),
        (34, "Y"),
    ]


def test_exact_difference_preserves_38_digit_precision(spark):
    large_amount = Decimal("9" * 29 + ".123456789")
    small_amount = Decimal("0.000000001")
    pairs = [(large_amount, small_amount), (0, large_amount), (small_amount, 0)]
    df = make_df(spark, "a decimal(38, 9), b decimal(38, 9)", pairs)
    differences = collect_values(df, exact_difference(F.col("a"), F.col("b")))
    assert differences == [
        large_amount.copy_negate(),
        small_amount,
        Decimal("9" * 29 + ".123456788"),
    ]


def test_sync_target_stays_complete_when_task_list_is_edited(spark, store, warehouse):
    def edit_and_sync(hour, edit_tasks):
        control.rewrite(
            lambda df: df.withColumn("sync_tasks", edit_tasks(F.col("sync_tasks")))
        )
        run_sync_batch(control, {"DW": source_df}, store, "B", hour, until=at(hour))
        return {
            name: collect_values(table.read(), "label")
            for name, table in store.tables("mart").items()
        }

    rows = [
        {"integration_id": n, "label": n, "tgt_update_dt": at(int(n))} for n in "123"
    ]
    source_df = make_df(spark, SCHEMA, rows)
    tasks = [
        {"task_name": name, "source_table": "DW", "skip_task": "N"}
        for name in ("OLD", "INV")
    ]
    control_df = make_df(
        spark, CONTROL_SCHEMA, [{"batch_name": "B", "sync_tasks": tasks}]
    )
    control = make_stored_table(store, "control", control_df)
    edit_and_sync(1, lambda tasks_col: tasks_col)
    assert edit_and_sync(2, lambda tasks_col: F.slice(tasks_col, 2, 1)) == {
        "OLD": ["1"],
        "INV": ["1", "2"],
    }
    labels_by_table = edit_and_sync(
        3,
        lambda tasks_col: F.array(tasks_col[0].withField("target_table", F.lit("NEW"))),
    )
    assert labels_by_table["NEW"] == ["1", "2", "3"]


def test_batch_processes_replay_requests_before_lagged_window(spark, store):
    request = {"is_enabled": True, "status": "NOT EXECUTED", "to_dt": at(9)}
    requests = [
        request | {"from_dt": at(1)},
        request | {"from_dt": at(2), "created_at": at(3)},
    ]
    batch = {"batch_name": "B", "lag_minutes": 60, "replay_requests": requests}
    store.table("control", "batch_control").replace(
        make_df(spark, CONTROL_SCHEMA, [batch])
    )
    store.table("control", "run_log").replace(
        run_log(spark, ("B", 1, None, "COMPLETED", 10))
    )

    assert BatchRunner(store, {"B": {"load": fail}}).run("B", at(19)).statuses[0].error
    processed_windows = []
    for hour in (20, 21, 22, 23):
        BatchRunner(store, {"B": {"load": processed_windows.append}}).run("B", at(hour))
    expected = [(2, 9, True), (1, 9, True), (9, 22, False), (21, 23, False)]
    assert [(w.start, w.end, w.adhoc) for w in processed_windows] == [
        (at(start), at(end), adhoc) for start, end, adhoc in expected
    ]
