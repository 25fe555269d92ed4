"""Tests for warehouse tables loaded from registered tables without a custom mapping."""

from datetime import datetime, timezone

import pytest

from instep import DeltaWindow, Layer
from instep.operators.registry import get_table_specs
from instep.operators.runs import run_ledger
from instep.plans import module_warehouse
from instep.plans.deletes import reconcile_tables
from instep.plans.deployment import create_layer_tables
from instep.plans.marts import filter_updated_in_window
from instep.plans.module_load import ModuleLoad
from instep.plans.module_warehouse import (
    load_warehouse_tables,
    quarantined_keys_table,
    warehouse_table,
)
from tests.support import (
    at,
    make_raw_records,
    make_registry,
    make_registry_row,
    collect_rows,
    collect_values,
)

ORDERS = make_registry_row(
    "A_BIP_001", "ORDERS", "ID NUMERIC, VALUE STRING", "ID", dw_table_name="DW"
)
PAIRS = make_registry_row(
    "A_BIP_002", "PAIRS", "A STRING, B STRING", "A,B", dw_table_name="DW"
)
LOCAL = make_registry_row("A_BIP_003", "LOCAL", "ID NUMERIC", "ID", dw_table_name="")


def load(store, registry, files):
    ModuleLoad(store, registry, layers=[Layer.CURRENT]).run(
        make_raw_records(store.spark, files)
    )


def test_timestamps_change_only_for_updated_deleted_and_restored_rows(
    spark, store, any_table_size
):
    registry = make_registry(spark, ORDERS)
    load(store, registry, {(1, "ORDERS.csv"): ["h", "1,a", "2,b", "3,c", ",d"]})
    load_warehouse_tables(store, registry, at(1))
    reconcile_tables(
        store,
        registry,
        make_raw_records(spark, {(2, "PK_ORDERS.csv"): ["h", "0,", "1,"]}),
    )
    load_warehouse_tables(store, registry, at(2))
    load(store, registry, {(3, "ORDERS.csv"): ["h", "1,", "3,back"]})
    load_warehouse_tables(store, registry, at(3))
    assert load_warehouse_tables(store, registry, at(4)) == []

    [spec] = get_table_specs(registry)
    columns = [
        "integration_id",
        "VALUE",
        "delete_flag",
        "tgt_update_dt",
        "plp_tgt_update_dt",
    ]
    assert collect_rows(warehouse_table(store, spec).read(), *columns) == [
        ("0", "d", "N", at(1), None),
        ("1", None, "N", at(3), None),
        ("2", "b", "Y", at(2), at(2)),
        ("3", "back", "N", at(3), at(2)),
    ]


def test_quarantines_keys_with_colliding_integration_ids(spark, store):
    registry = make_registry(spark, ORDERS, PAIRS, LOCAL)
    pairs = ["h", "a~b,c", "a,b~c", "x~y,z", "p,q"]
    load(store, registry, {(1, "PAIRS.csv"): pairs, (1, "LOCAL.csv"): ["h", "1"]})
    [status] = load_warehouse_tables(store, registry, at(1))
    assert status.step == "A_BIP_002"

    _, spec, _ = get_table_specs(registry)
    assert spec.warehouse_name == "DW@A_BIP_002"
    assert collect_values(warehouse_table(store, spec).read(), "integration_id") == [
        "p~q",
        "x~y~z",
    ]
    assert collect_rows(quarantined_keys_table(store, spec).read(), "A", "B") == [
        ("a", "b~c"),
        ("a~b", "c"),
    ]


def test_failed_load_recovers_on_next_run_with_evolved_schema(
    spark, store, monkeypatch
):
    registry = make_registry(spark, ORDERS)
    load(store, registry, {(1, "ORDERS.csv"): ["h", "1,7"]})
    load_warehouse_tables(store, registry, at(1))

    new_schema = make_registry_row("", "", "ID NUMERIC, VALUE NUMERIC, NOTE STRING")[
        "stage_schema"
    ]
    registry = make_registry(spark, ORDERS | {"stage_schema": new_schema})
    [spec] = get_table_specs(registry)
    create_layer_tables(store, spec)
    load(store, registry, {(2, "ORDERS.csv"): ["h", "2,8,new"]})
    with monkeypatch.context() as patched:
        patched.setattr(module_warehouse, "write_warehouse", lambda *_, **__: 1 / 0)
        load_warehouse_tables(store, registry, at(2))
    load_warehouse_tables(store, registry, at(3))

    assert collect_rows(warehouse_table(store, spec).read(), "VALUE", "NOTE") == [
        (7, None),
        (8, "new"),
    ]
    log = store.ledger("MODULE_WAREHOUSE").read()
    runs = collect_rows(run_ledger(log), "batch_run_id", "run_status")
    assert [status for _, status in runs] == ["SUCCESS", "FAILED", "SUCCESS"]


@pytest.mark.parametrize("loaded_in_window", [True, False])
def test_window_filters_on_load_time_not_landing_time(spark, store, loaded_in_window):
    registry = make_registry(spark, ORDERS)
    before_load = datetime.now(timezone.utc)
    load(store, registry, {(1, "ORDERS.csv"): ["h", "1,landed long ago"]})
    window = (
        DeltaWindow(1, start=before_load)
        if loaded_in_window
        else DeltaWindow(1, end=before_load)
    )
    [spec] = get_table_specs(registry)
    assert (
        filter_updated_in_window(
            store.layer(spec, Layer.CURRENT).read(), window
        ).count()
        == loaded_in_window
    )
