import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from instep import Layer
from instep.model import DELETED, INSERT_TIME, UPDATE_DAY, UPDATE_TIME
from instep.operators import history
from instep.operators.merge import (
    current_rows,
    get_latest_per_key,
    merge_update,
    update_where,
    upsert,
    upsert_current,
)
from instep.plans.writes import append_history, merge_current
from tests.support import (
    ITEMS,
    at,
    make_df,
    make_item_changes,
    collect_rows,
    collect_values,
)


def merged(spark, existing_rows, staged_rows, **options):
    current_df = current_rows(make_item_changes(spark, *existing_rows), ITEMS)
    stage_df = make_item_changes(spark, *staged_rows, first_record=100)
    return collect_rows(
        upsert_current(current_df, stage_df, ITEMS, **options), "id", "value"
    )


def test_merge_keeps_latest_version_and_treats_null_timestamps_as_oldest(spark):
    staged_rows = [
        (1, 1, "old", 10),
        (1, 1, "new", 11),
        (1, 1, "undated", None),
        (1, 1, "older", 9),
    ]
    assert merged(spark, [], staged_rows) == [(1, "new")]


def test_timestamp_ties_resolve_to_later_record(spark):
    assert merged(spark, [], [(1, 1, "z", 10), (1, 1, "a", 10)]) == [(1, "a")]


def test_nulls_overwrite_values_and_keys(spark):
    assert merged(spark, [(1, 0, "a", 1)], [(2, None, None, 2)]) == [(None, None)]


def test_late_arriving_version_overwrites_unless_only_if_newer_is_set(spark):
    existing_rows = [(1, 1, "newer", 11)]
    late_rows = [(2, 1, "older", 9)]
    assert merged(spark, existing_rows, late_rows) == [(1, "older")]
    assert merged(spark, existing_rows, late_rows, only_if_newer=True) == [(1, "newer")]


def test_upsert_clears_soft_delete_flag_only_on_matched_rows(spark):
    deleted_df = current_rows(
        make_item_changes(spark, (1, 1, "a", 1), (1, 2, "b", 1)), ITEMS
    )
    deleted_df = deleted_df.withColumn(DELETED, F.lit("Y"))
    result_df = upsert_current(
        deleted_df, make_item_changes(spark, (2, 1, "c", 2)), ITEMS
    )
    assert collect_rows(result_df, "id", DELETED, INSERT_TIME, UPDATE_TIME) == [
        (1, "N", at(12), at(24)),
        (2, "Y", at(12), at(12)),
    ]


def test_composite_keys_are_compared_per_column(spark):
    schema = "a string, b string, c decimal(38, 18), n int"
    versions = [
        ("a~b", "c", None, 1),
        ("a", "b~c", None, 2),
        ("a", "b~c", Decimal(0), 3),
        (None, "x", None, 4),
        ("", "x", None, 5),
    ]
    latest_df = get_latest_per_key(
        make_df(spark, schema, versions), ["a", "b", "c"], ["n"]
    )
    assert collect_values(latest_df, "n") == [1, 2, 3, 5]


def test_merge_requires_primary_key(spark):
    with pytest.raises(ValueError, match="without key"):
        current_rows(make_item_changes(spark), replace(ITEMS, keys=()))


def random_versions(seed):
    """Generate versions with null keys, null and tied timestamps, and a hot key (1/3 of rows)."""
    rng = random.Random(seed)
    keys = [7] * 6 + [None, *range(12)]
    return [
        (
            run_id,
            rng.choice(keys),
            rng.choice([None, "", *"abc"]),
            rng.choice([None, 1, 2, 3]),
        )
        for run_id in range(1, 7)
        for _ in range(12)
    ]


def replayed(versions, only_if_newer):
    """Merge runs sequentially in pure Python. Return rows and rejected update counts by key."""
    table, rejection_counts = {}, {}
    for run_id in sorted({version[0] for version in versions}):
        sorted_versions = sorted(
            (v for v in versions if v[0] == run_id), key=lambda v: v[3] or 0
        )
        for key, (_, raw_key, value, changed_at) in {
            v[1] or 0: v for v in sorted_versions
        }.items():
            existing = table.get(key)
            is_rejected = bool(
                only_if_newer and existing and (changed_at or 0) < (existing[2] or 0)
            )
            rejection_counts[key] = rejection_counts.get(key, 0) + is_rejected
            if not is_rejected:
                table[key] = (
                    raw_key,
                    value,
                    changed_at,
                    existing[3] if existing else run_id,
                    run_id,
                )
    return table, rejection_counts


@pytest.mark.parametrize("only_if_newer", [False, True])
def test_out_of_order_batches_match_sequential_merge(
    spark, store, any_table_size, only_if_newer
):
    versions = random_versions(seed=1)
    changes = make_item_changes(spark, *versions)
    table = store.layer(ITEMS, Layer.CURRENT)
    for run_ids in ("5, 2", "1, 6, 3", "4, 2"):
        merge_current(
            table,
            changes.filter(f"_metadata_run_id IN ({run_ids})"),
            ITEMS,
            only_if_newer,
        )

    expected = [
        (
            key,
            value,
            at(changed_at),
            at(12 * first_run),
            at(12 * last_run),
            at(12 * last_run).date(),
        )
        for key, value, changed_at, first_run, last_run in replayed(
            versions, only_if_newer
        )[0].values()
    ]
    actual = collect_rows(
        table.read(), "id", "value", "changed", INSERT_TIME, UPDATE_TIME, UPDATE_DAY
    )
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_rejected_runs_and_stale_rows_match_sequential_merge(spark):
    versions = random_versions(seed=2)
    changes = make_item_changes(spark, *versions)
    latest, rejection_counts = replayed(versions, only_if_newer=True)
    assert dict(collect_rows(history.refused_runs(changes, ITEMS))) == {
        str(key): count for key, count in rejection_counts.items()
    }
    current, _ = replayed(versions, only_if_newer=False)
    stale_keys = sorted(
        str(key) for key in current if current[key][2] != latest[key][2]
    )
    assert (
        stale_keys
        and collect_values(history.find_stale_rows(changes, ITEMS), "integration_id")
        == stale_keys
    )


def test_reverted_value_starts_new_version_interval(spark):
    values = enumerate([None, None, "a", None], start=1)
    changes = make_item_changes(
        spark, *((run_id, 1, value, run_id) for run_id, value in values)
    )
    assert collect_rows(history.build_version_intervals(changes, ITEMS, ["value"])) == [
        ("1", 1, None, at(12), at(36)),
        ("1", 2, "a", at(36), at(48)),
        ("1", 3, None, at(48), None),
    ]


def test_merge_statistics_distinguish_unchanged_from_older_rows(spark):
    first_run = [(1, 1, None, 5), (1, 2, "b", 5), (1, 0, "c", 5)]
    second_run = [
        (2, 1, None, 5),
        (2, 1, None, 5),
        (2, 2, "b", 4),
        (2, None, "c", 5),
        (2, 3, "d", 5),
    ]
    stats_df = history.merge_statistics(
        make_item_changes(spark, *first_run, *second_run), ITEMS
    )
    assert collect_rows(stats_df) == [(1, 3, 3, 0, 0, 0), (2, 5, 1, 3, 1, 1)]


def test_retried_run_preserves_other_runs_from_same_day(spark, store):
    table = store.layer(ITEMS, Layer.HISTORY)
    retried_rows = [(3, 1, "b", 1)] * 2
    append_history(
        table, make_item_changes(spark, (2, 1, "a", 1), *retried_rows), ITEMS, [2, 3]
    )
    append_history(table, make_item_changes(spark, *retried_rows), ITEMS, [3])
    assert collect_values(table.read(), "value") == ["a", "b", "b"]


def test_upsert_preserves_target_only_and_insert_only_columns(spark):
    target = make_df(
        spark, "id int, fed string, born string, own string", [(1, "a", "then", "mine")]
    )
    source = make_df(
        spark, "id int, fed string, born string", [(1, None, "now"), (2, "b", "now")]
    )
    assert collect_rows(upsert(target, source, ["id"], insert_only=["born"])) == [
        (1, None, "then", "mine"),
        (2, "b", "now", None),
    ]


def test_upsert_raises_on_duplicate_source_keys(spark):
    target = make_df(spark, "id int", [])
    source = make_df(spark, "id int", [(0,), (None,)])
    with pytest.raises(PySparkException, match="several source rows have the key 0"):
        upsert(target, source, ["id"]).collect()


def test_merge_update_applies_condition_and_does_not_insert(spark):
    target = make_df(spark, "id int, value string", [(1, "a"), (2, "b"), (3, "c")])
    source = make_df(spark, "id int, fix string", [(1, None), (2, "x"), (4, "y")])
    updated_df = merge_update(
        target, source, ["id"], {"value": "fix"}, F.col("value") != "b"
    )
    assert collect_rows(updated_df) == [(1, None), (2, "b"), (3, "c")]


def test_update_where_evaluates_assignments_against_original_row(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (None, 3)])
    swapped_df = update_where(df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")})
    assert collect_rows(swapped_df) == [(None, 3), (2, 1)]
