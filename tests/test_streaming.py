"""Tests for stream restarts, redelivery and out-of-order data. Malformed records are synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from instep import Layer
from instep.model import DELETED
from instep.operators.registry import get_table_specs
from instep.operators.warehouse import WarehouseMapping, warehouse_schema
from instep.plans.intake import Intake
from instep.sources.extracts import export_csv
from instep.streaming import tables
from instep.streaming.ingest import ingest_new_files
from instep.streaming.monitor import RunMonitor
from instep.streaming.portions import follow, read_stream
from tests.support import (
    ITEMS,
    at,
    make_df,
    make_item_changes,
    make_registry,
    make_registry_row,
    collect_rows,
    run_log,
    collect_values,
    write_files,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to a named CSV directory and reads it as a stream."""

    def append_to_stream(df, name="changes"):
        export_csv(df.coalesce(1), str(tmp_path / name), append=True)
        return read_stream(spark, str(tmp_path / name), df.schema, "csv")

    return append_to_stream


def test_replayed_micro_batch_is_written_exactly_once(
    spark, store, arrive, monkeypatch
):
    def fail(*_):
        raise ConnectionError("storage is away")

    stream = arrive(make_item_changes(spark, (2, 1, "newer", 1), (2, 1, "newer", 1)))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(tables, "merge_current", fail)
        tables.sync_current(store, ITEMS, stream).awaitTermination()
    stream = arrive(make_item_changes(spark, (1, 1, "late", 5), (1, 2, "other", 1)))
    query = tables.sync_current(store, ITEMS, stream, interval="0 seconds")
    query.processAllAvailable()
    query.stop()

    history = store.layer(ITEMS, Layer.HISTORY)
    current = store.layer(ITEMS, Layer.CURRENT)
    assert collect_values(history.read(), "value") == [
        "late",
        "newer",
        "newer",
        "other",
    ]
    assert collect_values(current.read(), "value") == ["newer", "other"]


def test_batch_names_are_unique_across_checkpoints_and_old_files_are_read(
    spark, tmp_path, arrive
):
    batches = []

    def process_available(stream, checkpoint):
        def record_batch(batch_df, batch_name):
            batches.append((batch_name, collect_values(batch_df, "id")))

        follow(stream, str(tmp_path / checkpoint), record_batch).awaitTermination()

    process_available(arrive(spark.range(1)), "first")
    stream = arrive(spark.range(1, 2))
    for path in tmp_path.glob("changes/*.csv"):
        os.utime(path, (1e9, 1e9))
    process_available(stream, "first")
    process_available(stream, "second")
    assert list(dict(batches).values()) == [[0], [1], [0, 1]]


def test_late_arriving_stale_version_does_not_overwrite_warehouse_row(
    spark, store, arrive
):
    warehouse = store.table(
        "test", "dw", warehouse_schema(StructType().add("value", "string"))
    )
    mapping = WarehouseMapping(ITEMS.keys, {"value": "value"})
    for version in [(2, 1, "newer", 1), (1, 1, "late", 5)]:
        stream = arrive(make_item_changes(spark, version))
        tables.stream_to_warehouse(
            store, ITEMS, stream, warehouse, mapping
        ).awaitTermination()
    assert collect_rows(warehouse.read(), "value", "etl_proc_wid") == [("newer", 2)]


def test_delete_detection_uses_snapshot_time_not_arrival_order(spark, store, arrive):
    batches = [
        ([], [(at(24), 1)]),
        ([(1, 1, "held", 1), (1, 2, "held too", 1), (2, 3, "gone", 1)], [(at(12), 3)]),
        ([(3, 4, "newer than any snapshot", 1)], [(at(24), 2)]),
    ]
    for changes, keys in batches:
        snapshots = arrive(make_df(spark, "taken_at timestamp, id long", keys), "keys")
        stream = arrive(make_item_changes(spark, *changes))
        tables.sync_with_deletes(store, ITEMS, stream, snapshots).awaitTermination()
    delete_flags = collect_rows(store.layer(ITEMS, Layer.CURRENT).read(), "id", DELETED)
    assert delete_flags == [(1, "N"), (2, "N"), (3, "Y"), (4, "N")]


def test_landed_files_are_ingested_once_across_restarts(spark, store, tmp_path):
    registry = make_registry(
        spark, make_registry_row("A_BIP_001", "T", "ID NUMERIC, VALUE STRING")
    )
    landing_dir = tmp_path / "landing zone"
    batches = [
        {
            "run_id=1/T [a].csv": 'h\n1,"two\nlines"\n',
            "run_id=1/T_bad.csv": 'h\n1,"open\n2,x\n',
        },
        {"run_id=2/T [a].csv": "h\r\n1,again", "run_id=2/notes.txt": "hello"},
        {},
    ]
    for files in batches:
        write_files(landing_dir, files)
        ingest_new_files(store, registry, str(landing_dir)).awaitTermination()

    [spec] = get_table_specs(registry)
    assert collect_values(store.layer(spec, Layer.HISTORY).read(), "VALUE") == [
        "again",
        "two\nlines",
    ]
    assert set(collect_values(Intake(store).quarantine.read(), "file_name")) == {
        "T_bad.csv"
    }
    assert Intake(store).file_log.read().count() == 4


def test_run_monitor_handles_out_of_order_log_events(spark, store):
    log = run_log(
        spark,
        ("B", 1, None, "INPROGRESS", 0),
        ("B", 2, None, "INPROGRESS", 3),
        ("B", 3, None, "INPROGRESS", 5),
        ("B", 1, None, "FAILED", 1.25),
        ("B", 2, None, "COMPLETED", 4),
        ("B", 3, "task", "FAILED", 9),
        ("C", 1, None, None, 1),
    )
    monitor = RunMonitor(store)
    for batch_filter in ("log_id >= 3", "log_id <= 3"):
        monitor.update(log.filter(batch_filter))
    assert collect_rows(monitor.status.read()) == [
        ("B", 3, "IN_PROGRESS", 3, 1, 1, 1),
        ("C", 1, None, 1, 0, 0, 0),
    ]


def test_multipart_file_ingestion_waits_for_completion_marker(spark, store, tmp_path):
    registry = make_registry(spark, make_registry_row("A_BIP_001", "T", "ID NUMERIC"))
    for parts in ({"part-0": "ID\n1\n"}, {"part-1": "2\n3\n", "records=3": "done"}):
        write_files(tmp_path / "in" / "run_id=1" / "file_name=T.csv", parts)
        ingest_new_files(store, registry, str(tmp_path / "in")).awaitTermination()
    assert collect_values(
        store.layer(get_table_specs(registry)[0], Layer.HISTORY).read(), "ID"
    ) == [1, 2, 3]


def test_file_listing_does_not_launch_one_task_per_file(spark, store, tmp_path):
    file_count = 4 * spark.sparkContext.defaultParallelism + 40
    write_files(
        tmp_path / "in" / "run_id=1",
        {f"T{n}.csv": f"ID\n{n}\n" for n in range(file_count)},
    )
    registry = make_registry(spark, make_registry_row("A_BIP_001", "T", "ID NUMERIC"))
    query = ingest_new_files(store, registry, str(tmp_path / "in"))
    assert query.id in [active_query.id for active_query in spark.streams.active]
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < file_count
    history = store.layer(get_table_specs(registry)[0], Layer.HISTORY).read()
    assert collect_values(history, "ID") == list(range(file_count))
