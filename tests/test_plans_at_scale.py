"""Tests for the physical plan properties that determine performance at scale."""

import pytest
from pyspark.sql import functions as F

from instep import DeltaWindow, Layer
from instep.model import UPDATE_DAY, UPDATE_TIME
from instep.operators.lookups import broadcast_if_small, join_lookup
from instep.operators.merge import (
    KeySet,
    current_rows,
    get_latest_per_key,
    upsert_current,
)
from instep.operators.records import validate_records
from instep.operators.routing import route_files
from instep.operators.windows import filter_delta
from instep.plans.chain import get_rows_loaded_by_runs
from instep.plans.writes import merge_current, merge_into
from instep.sources.documents import flatten_status_json
from tests.support import (
    ITEMS,
    at,
    documents,
    make_item_changes,
    make_raw_records,
    physical_plan,
    make_registry,
    make_registry_row,
    collect_rows,
    make_stored_table,
)

SHUFFLE = "Exchange hashpartitioning"


def test_upsert_shuffles_once_after_partial_aggregation(spark, store):
    changes = make_stored_table(
        store, "stage", make_item_changes(spark, (1, 1, "a", 1))
    ).read()
    current = make_stored_table(store, "current", current_rows(changes, ITEMS)).read()
    plan = physical_plan(upsert_current(current, changes, ITEMS))
    assert plan.count(SHUFFLE) == 1
    assert plan.index("partial_max") > plan.index(SHUFFLE)


def test_large_merge_into_large_table_shuffles_once(
    spark, store, large_tables, monkeypatch
):
    table = store.layer(ITEMS, Layer.CURRENT)
    plans = []
    merge_current(table, make_item_changes(spark, (1, 1, "a", 1)), ITEMS)
    monkeypatch.setattr("instep.plans.writes.MAX_BROADCAST_KEY_VALUES", 0)
    monkeypatch.setattr(
        table, "_swap", lambda *args: plans.append(physical_plan(args[3]))
    )
    merge_current(table, make_item_changes(spark, (2, 1, "b", 1)), ITEMS)
    assert plans[0].count("Exchange") == 1


@pytest.mark.parametrize(("changed_keys", "broadcast"), [(10, True), (60_000, False)])
def test_key_set_is_broadcast_only_when_small_relative_to_table(
    spark, store, large_tables, monkeypatch, changed_keys, broadcast
):
    table = make_stored_table(
        store, "numbers", spark.range(100_000).withColumn("n", F.lit(0))
    )
    source = spark.range(changed_keys).withColumn("n", F.lit(1))
    original_rewrite, plans = table.rewrite, []

    def rewrite_spy(change, affected):
        for transform in (change, affected):
            plans.append(physical_plan(transform(table.read()).agg(F.sum("n"))))
        original_rewrite(change, affected)

    def upsert(df):
        return get_latest_per_key(df.union(source), ["id"], ["n"])

    monkeypatch.setattr(table, "rewrite", rewrite_spy)
    merge_into(table, source, ["id"], upsert)
    assert ["Broadcast" in plan for plan in plans] == [broadcast, broadcast]
    assert collect_rows(table.read().agg(F.count("*"), F.sum("n"))) == [
        (100_000, changed_keys)
    ]


def test_reading_rows_by_run_prunes_date_partitions(spark, store):
    table = store.layer(ITEMS, Layer.CURRENT)
    staged = make_item_changes(spark, (9, 2, "b", 1))
    merge_current(table, staged.union(make_item_changes(spark, (1, 1, "a", 1))), ITEMS)
    df = get_rows_loaded_by_runs(table, staged, [9])
    assert (
        UPDATE_DAY
        in physical_plan(df).partition("PartitionFilters: [")[2].partition("]")[0]
    )
    assert collect_rows(df, "id") == [(2,)]


def test_key_set_avoids_shuffle_when_small_and_broadcast_when_large(spark, setting):
    target_df = spark.range(3_000_000)
    changed_keys = KeySet(spark.range(10), ["id"])
    assert SHUFFLE not in physical_plan(changed_keys.matching(target_df))
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "Broadcast" not in physical_plan(changed_keys.matching(target_df))


@pytest.mark.parametrize(("bulk_load_bytes", "files_rewritten"), [(0, 1), (1 << 30, 8)])
def test_bulk_load_clusters_files_by_key_range(
    spark, store, setting, large_tables, monkeypatch, bulk_load_bytes, files_rewritten
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("instep.plans.writes.BULK_LOAD_BYTES", bulk_load_bytes)
    table = store.layer(ITEMS, Layer.CURRENT)
    bulk_df = make_item_changes(spark, *((1, key, "a", 1) for key in range(2000)))
    merge_current(table, make_stored_table(store, "stage", bulk_df).read(), ITEMS)
    files_before = set(table.read().inputFiles())

    incremental_df = make_item_changes(
        spark, *((2, key, "b", 1) for key in range(1950, 2010))
    )
    merge_current(table, incremental_df, ITEMS)
    assert len(files_before) == 8
    assert len(files_before - set(table.read().inputFiles())) == files_rewritten
    assert collect_rows(table.read().groupBy("value").count()) == [
        ("a", 1950),
        ("b", 60),
    ]


def test_skewed_partition_is_split_when_lookup_is_too_large_to_broadcast(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "g", F.greatest("id", F.lit(55_000))
    )
    assert "skew=true" in physical_plan(
        join_lookup(skewed_df, skewed_df.groupBy("g").count(), ["g"])
    )


def test_broadcast_if_small_respects_row_limit(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for limit, expect_broadcast in [(5, True), (4, False)]:
        joined = spark.range(9).join(broadcast_if_small(spark.range(5), limit), "id")
        assert ("Broadcast" in physical_plan(joined)) == expect_broadcast


def test_key_set_is_not_broadcast_above_text_byte_limit(spark, monkeypatch):
    monkeypatch.setattr("instep.operators.lookups.MAX_BROADCAST_TEXT_BYTES", 100)
    key_dfs = [
        spark.range(1).select(F.lit("x" * length).alias("key")) for length in (100, 101)
    ]
    assert [KeySet(df, ["key"], 5).is_broadcast for df in key_dfs] == [True, False]


def test_window_filter_uses_partition_pruning_and_predicate_pushdown(spark, store):
    table = store.layer(ITEMS, Layer.CURRENT)
    merge_current(
        table, make_item_changes(spark, (1, 1, "a", 1), (9, 2, "b", 1)), ITEMS
    )
    df = filter_delta(table.read(), UPDATE_TIME, DeltaWindow(1, at(50)), UPDATE_DAY)
    plan = physical_plan(df.select("id"))
    assert UPDATE_DAY in plan.partition("PartitionFilters: [")[2].partition("]")[0]
    assert f"GreaterThan({UPDATE_TIME}" in plan.partition("PushedFilters")[2]
    assert "value" not in plan.partition("ReadSchema")[2]


def test_records_are_routed_and_validated_without_shuffle(spark, store):
    records = make_stored_table(
        store, "records", make_raw_records(spark, {(1, "T.csv"): ["h", "1"]})
    ).read()
    registry = make_registry(spark, make_registry_row("A_BIP_001", "T", "ID NUMERIC"))
    assert SHUFFLE not in physical_plan(
        validate_records(route_files(records, registry))
    )


def test_status_json_is_parsed_once_even_when_filtered(spark, store):
    statuses = make_stored_table(
        store, "statuses", documents(spark, {"a": "{}"})
    ).read()
    plan = physical_plan(
        flatten_status_json(statuses).filter("row_count > 0 AND name = 'a'")
    )
    assert plan.count("from_json") == 1 and SHUFFLE not in plan
