import random
from pathlib import Path

import pytest

from instep import Layer
from instep.model import DELETED, RUN_ID, UPDATE_TIME
from instep.operators import snapshots
from instep.operators.deletes import EmptySnapshotError
from instep.plans.deletes import flag_deleted, reconcile_table
from instep.plans.warehouse import reconcile_warehouse
from instep.plans.writes import merge_current
from instep.sources.extracts import InboundFolder
from tests.support import (
    ITEMS,
    at,
    make_df,
    make_item_changes,
    collect_rows,
    make_stored_table,
    collect_values,
)


def keys(spark, *ids):
    return make_df(spark, "id long", [(key,) for key in ids])


def make_snapshots(spark, keys_by_hour):
    """Build a DataFrame of key snapshots from ``{hour: keys}``."""
    rows = [
        ("ITEMS", at(hour), key) for hour, ids in keys_by_hour.items() for key in ids
    ]
    return make_df(spark, "name string, taken_at timestamp, id long", rows)


@pytest.fixture
def current(spark, store):
    table = store.layer(ITEMS, Layer.CURRENT)
    merge_current(
        table,
        make_item_changes(spark, (1, 0, "a", 1), (2, 2, "b", 1), (4, 3, "c", 1)),
        ITEMS,
    )
    return table


def test_delete_flags_track_each_snapshot_and_preserve_update_time(
    spark, current, any_table_size
):
    flag_deleted(current, keys(spark, None, 2), ITEMS)
    assert collect_rows(current.read(), "id", DELETED) == [(0, "N"), (2, "N"), (3, "Y")]
    flag_deleted(current, keys(spark, 0, 3, 3, 4), ITEMS)
    assert collect_rows(current.read(), "id", "value", DELETED, UPDATE_TIME) == [
        (0, "a", "N", at(12)),
        (2, "b", "Y", at(24)),
        (3, "c", "N", at(48)),
    ]


def test_only_files_with_a_changed_flag_are_rewritten(spark, current, large_tables):
    files_before = set(current.read().inputFiles())
    flag_deleted(current, keys(spark, 0, 2), ITEMS)
    assert len(files_before - set(current.read().inputFiles())) == 1


def test_rows_loaded_after_snapshot_are_not_flagged_deleted(spark, current):
    flag_deleted(current, keys(spark, 0), ITEMS, as_of=at(24))
    assert collect_rows(current.read(), "id", DELETED) == [(0, "N"), (2, "Y"), (3, "N")]


def test_reconcile_table_applies_latest_snapshot_once(spark, store, current, tmp_path):
    key_files = InboundFolder(spark, str(tmp_path / "keys"), ITEMS.key_file_columns)
    key_files.deliver(
        make_df(spark, f"id long, {RUN_ID} long", [(2, 5), (None, 6), (3, 6)])
    )
    archive_dir = tmp_path / "archive"
    assert reconcile_table(store, ITEMS, key_files, str(archive_dir)) == 6
    assert len(list(archive_dir.iterdir())) == 2

    key_files.deliver(make_df(spark, f"id long, {RUN_ID} long", [(2, 4)]))
    assert reconcile_table(store, ITEMS, key_files, str(archive_dir)) is None
    assert collect_rows(current.read(), "id", DELETED) == [(0, "N"), (2, "Y"), (3, "N")]
    assert collect_values(store.layer(ITEMS, Layer.KEY_STAGE).read(), "id") == [None, 3]


def test_rejects_empty_snapshot_unless_allowed(spark, store, current, tmp_path):
    header_only_file = Path(tmp_path, "keys", f"{RUN_ID}=5", "items.pecsv")
    header_only_file.parent.mkdir(parents=True)
    header_only_file.write_text("ID\n")
    key_files = InboundFolder(spark, str(tmp_path / "keys"), ITEMS.key_file_columns)
    with pytest.raises(EmptySnapshotError):
        reconcile_table(store, ITEMS, key_files, str(tmp_path / "archive"))
    assert collect_values(current.read(), DELETED) == ["N"] * 3
    log_df = store.ledger("MAIN.ITEMS_DELETES").read()
    assert collect_values(log_df, "status") == ["FAILED", "INPROGRESS"]

    reconcile_table(
        store, ITEMS, key_files, str(tmp_path / "archive"), allow_empty=True
    )
    assert collect_values(current.read(), DELETED) == ["Y"] * 3


def test_warehouse_delete_flags_are_scoped_to_one_source(spark, store, any_table_size):
    schema = "integration_id string, data_source_num_id int, delete_flag string"
    rows = [
        ("0", 34, "Y"),
        ("1", 34, "N"),
        ("2", 34, "N"),
        ("3", 7, "N"),
        ("4", 7, "Y"),
    ]
    target = make_stored_table(
        store, "dw", make_df(spark, f"{schema}, plp_tgt_update_dt timestamp", rows)
    )
    key_table = store.table("test", "dw_keys")
    reconcile_warehouse(target, key_table, keys(spark, None, 4), ITEMS, 34, at(1))
    reconcile_warehouse(target, key_table, keys(spark, None, 0, 1, 1), ITEMS, 34, at(2))
    with pytest.raises(EmptySnapshotError):
        reconcile_warehouse(target, key_table, keys(spark), ITEMS, 34, at(3))

    assert collect_rows(key_table.read()) == [
        (None, "0", at(2)),
        (0, "0", at(2)),
        (1, "1", at(2)),
    ]
    assert collect_rows(target.read()) == [
        ("0", 34, "N", None),
        ("1", 34, "N", at(1)),
        ("2", 34, "Y", at(2)),
        ("3", 7, "N", None),
        ("4", 7, "Y", None),
    ]


@pytest.mark.parametrize("hours", [[], [6, 24, 30, 31, 60, 200]])
def test_delete_timeline_matches_sequential_event_replay(spark, hours):
    rng = random.Random(3)
    loads = [(rng.randint(1, 20), key, "x", 1) for key in range(30) for _ in range(2)]
    keys_by_hour = {hour: rng.sample(range(35), 20) for hour in hours}
    events = [(12 * run_id, "load", [key]) for run_id, key, _, _ in loads]
    events += [(hour, "snapshot", ids) for hour, ids in keys_by_hour.items()]

    state = {}
    for hour, event_type, ids in sorted(events):
        for key in ids if event_type == "load" else list(state):
            flag, delete_count, restore_count, deleted_since = state.get(
                key, ("N", 0, 0, None)
            )
            if key in ids:
                state[key] = ("N", delete_count, restore_count + (flag == "Y"), None)
            else:
                state[key] = (
                    "Y",
                    delete_count + (flag == "N"),
                    restore_count,
                    deleted_since or at(hour),
                )

    timeline_df = snapshots.build_delete_timeline(
        make_item_changes(spark, *loads), make_snapshots(spark, keys_by_hour), ITEMS
    )
    assert collect_rows(timeline_df) == sorted(
        (str(key), *row) for key, row in state.items()
    )


def test_key_churn_distinguishes_new_and_returning_keys(spark):
    keys_by_hour = {1: [1, 2, None], 2: [0, 3, 3], 3: [1, 4]}
    churn_df = snapshots.compute_key_churn(
        make_snapshots(spark, keys_by_hour), "name", ["id"]
    ).drop("name")
    assert collect_rows(churn_df) == [
        (at(1), 3, 3, 0, 0),
        (at(2), 2, 1, 0, 2),
        (at(3), 2, 1, 1, 2),
    ]


def test_find_unloaded_keys_reports_missing_and_late_arriving_keys(spark):
    keys_by_hour = {1: [2, 9], 12: [1, 2, 2, 3]}
    changes_df = make_item_changes(spark, (1, 1, "a", 1), (2, 2, "b", 1))
    assert collect_rows(
        snapshots.find_unloaded_keys(
            make_snapshots(spark, keys_by_hour), changes_df, ITEMS
        )
    ) == [
        ("2", at(1), 2, at(24)),
        ("3", at(12), 1, None),
    ]
    assert snapshots.find_unloaded_keys(
        make_snapshots(spark, {}), changes_df, ITEMS
    ).isEmpty()


def test_as_of_query_ignores_later_loads_and_snapshots(spark):
    changes_df = make_item_changes(
        spark, (1, 1, "a", 1), (1, 2, "b", 1), (2, 3, "c", 1), (3, 1, "d", 2)
    )
    as_of_df = snapshots.get_current_as_of(
        changes_df, make_snapshots(spark, {12: [1], 36: [2]}), ITEMS, at(36)
    )
    assert collect_rows(as_of_df, "value", DELETED) == [
        ("a", "N"),
        ("b", "Y"),
        ("c", "N"),
    ]
