from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from instep import Layer
from instep.operators import catalogs, columns
from instep.operators.migration import SchemaMigrationError, diff_schemas
from instep.operators.registry import get_table_specs
from instep.plans.deployment import (
    deploy_bulk_schemas,
    deploy_report_schemas,
    migrate_table,
    skipped_tables,
)
from instep.plans.module_load import ModuleLoad, TableResult, refresh_and_load
from tests.support import (
    CATALOG_SCHEMA,
    DICTIONARY_SCHEMA,
    SOURCE_COLUMNS_SCHEMA,
    make_df,
    make_raw_records,
    make_registry,
    make_registry_row,
    collect_rows,
    make_stored_table,
    collect_values,
)


def bulk_columns(spark, **tables):
    """Build column metadata from ``table="Id NUMERIC, Note VARCHAR"``, keyed on the first column."""
    rows = [
        (f"Erp.{table}", "BICC", ordinal, *column.split(), None, ordinal == 0)
        for table, column_defs in tables.items()
        for ordinal, column in enumerate(column_defs.split(","))
    ]
    return make_df(spark, SOURCE_COLUMNS_SCHEMA, rows)


def test_migration_casts_drops_and_adds_columns_idempotently(spark, store):
    df = make_df(spark, "a string, b int, k int", [("1.5", 1, 7), (None, 2, 8)])
    table = make_stored_table(store, "t", df)
    target_schema = StructType.fromDDL("K int, a decimal(38, 9), c date")
    changes = diff_schemas(table.version().schema, target_schema)
    assert (changes.added, changes.dropped, list(changes.retyped)) == (
        ("c",),
        ("b",),
        ["a"],
    )
    assert [migrate_table(table, target_schema) for _ in range(2)] == [True, False]
    assert collect_rows(table.read()) == [(7, Decimal("1.5"), None), (8, None, None)]


def test_failed_migration_reports_invalid_values_and_leaves_table_unchanged(
    spark, store
):
    df = make_df(
        spark, "a string, n long", [("1", 1), ("", 1), (" 2", 1 << 40), (" 2", None)]
    )
    table = make_stored_table(store, "t", df)
    with pytest.raises(SchemaMigrationError) as exc_info:
        migrate_table(table, StructType.fromDDL("a decimal(38, 9), n int"))
    assert collect_rows(exc_info.value.values) == [
        ("a", "", 1),
        ("a", " 2", 2),
        ("n", str(1 << 40), 1),
    ]
    assert collect_rows(table.read()) == collect_rows(df)


def test_migration_rejects_precision_loss(spark, store):
    df = make_df(
        spark, "a decimal(38, 18)", [(Decimal("0.5"),), (Decimal("0.0000000001"),)]
    )
    with pytest.raises(SchemaMigrationError) as exc_info:
        migrate_table(
            make_stored_table(store, "t", df), StructType.fromDDL("a decimal(38, 9)")
        )
    assert collect_values(exc_info.value.values, "value") == ["0.0000000001"]


def test_deploys_very_wide_table(spark, store):
    column_rows = [("R", "BIP", ordinal, f"C{ordinal}") for ordinal in range(10_001)]
    pending_df = make_registry(
        spark, make_registry_row("A_BIP_001", "R", run_ddl_flag=True)
    )
    registry = make_stored_table(store, "registry", pending_df)
    empty_catalog = make_df(spark, CATALOG_SCHEMA, [])
    deploy_report_schemas(
        store,
        registry,
        make_df(spark, SOURCE_COLUMNS_SCHEMA, column_rows),
        empty_catalog,
    )
    assert len(store.table("A_HISTORY", "DL_R").version().schema) > 10_001
    assert collect_values(registry.read(), "run_ddl_flag") == [False]


def test_files_received_before_schema_refresh_load_once_after_refresh(spark, store):
    def refresh_schemas():
        column_rows = [("R", "BIP", 1, "ID"), ("R", "BIP", 2, "NEW")]
        metadata = make_df(spark, SOURCE_COLUMNS_SCHEMA, column_rows)
        deploy_report_schemas(
            store, registry, metadata, make_df(spark, CATALOG_SCHEMA, [])
        )

    def load_files(files):
        return refresh_and_load(
            store, registry, refresh_schemas, make_raw_records(spark, files)
        )["A_BIP_001"]

    registry_row = make_registry_row("A_BIP_001", "R", "ID STRING")
    registry = make_stored_table(store, "registry", make_registry(spark, registry_row))
    assert load_files({(1, "R.csv"): ["h", "a", "b"]}) is TableResult.NO_KEY
    assert load_files({(2, "R.csv"): ["h", "b,early"]}) is TableResult.REJECTED
    registry.replace(
        make_registry(spark, registry_row | {"run_ddl_flag": True, "primary_key": "ID"})
    )
    assert [load_files({}) for _ in range(2)] == [
        TableResult.LOADED,
        TableResult.NO_FILES,
    ]

    [spec] = get_table_specs(registry.read())
    history_df, current_df = (
        store.layer(spec, layer).read() for layer in (Layer.HISTORY, Layer.CURRENT)
    )
    assert collect_rows(history_df, "ID", "NEW") == [
        ("a", None),
        ("b", None),
        ("b", "early"),
    ]
    assert collect_rows(current_df, "ID", "NEW") == [("a", None), ("b", "early")]


def test_deployment_creates_migrates_or_skips_each_table_independently(spark, store):
    old_config = {
        "columns": "ID NUMERIC, OLD STRING, RATE STRING",
        "key": "ID",
        "run_ddl_flag": True,
    }
    initial_registry = make_registry(
        spark,
        make_registry_row("A_001", "Changed", **old_config),
        make_registry_row("A_002", "Stuck", **old_config),
        make_registry_row("A_003", "New", run_ddl_flag=True, specific_cols=True),
        make_registry_row("A_004", "Odd", run_ddl_flag=True),
        make_registry_row("A_005", "Undescribed", run_ddl_flag=True),
    )
    files = {
        (1, "file_erp_changed-batch.csv"): ["h", "1,x,2.5"],
        (1, "file_erp_stuck-batch.csv"): ["h", "1,x,n/a", "1,x,3"],
    }
    ModuleLoad(store, initial_registry).run(make_raw_records(spark, files))
    new_columns = "Id NUMERIC, Rate NUMERIC, ShipmentRef VARCHAR, ShipTo DATE"
    metadata = bulk_columns(
        spark,
        Changed=new_columns,
        Stuck=new_columns,
        New="Id NUMERIC, Unsent XML",
        Odd="Id XML",
    )
    samples = make_df(
        spark, "datastore_name string, header_name string", [("Erp.New", "ID")]
    )
    dictionary = make_df(
        spark, DICTIONARY_SCHEMA, [("Erp.Changed", "Rate", "T", "TAX_RATE")]
    )
    registry = make_stored_table(store, "registry", initial_registry)

    skipped = deploy_bulk_schemas(
        store, registry, metadata, samples, dictionary
    ).skipped
    assert skipped == {
        "A_002": "RATE holds 'n/a', which does not convert",
        "A_004": "unsupported source type in ID",
        "A_005": "the metadata lists no columns",
    }
    assert (
        dict(collect_rows(skipped_tables(store).read(), "table_id", "reason"))
        == skipped
    )
    assert collect_values(registry.read().filter("run_ddl_flag"), "table_id") == sorted(
        skipped
    )
    migrated_spec, failed_spec, new_spec, unsupported_spec, _ = get_table_specs(
        registry.read()
    )
    view = spark.table("Changed_V")
    assert view.columns[:4] == ["ID", "TAX_RATE", "SHIP_TO", "SHIPMENT_REF"]
    assert collect_rows(view, *view.columns[:4]) == [(1, Decimal("2.5"), None, None)]
    assert collect_values(store.layer(migrated_spec, Layer.HISTORY).read(), "RATE") == [
        Decimal("2.5")
    ]
    assert collect_values(store.layer(failed_spec, Layer.CURRENT).read(), "RATE") == [
        "3"
    ]
    assert new_spec.keys == ("ID",)
    for layer in Layer:
        version = store.layer(new_spec, layer).version()
        assert (version.schema, tuple(version.partition_by)) == (
            new_spec.layer_schema(layer),
            layer.partition_by,
        )
        assert version.number and not store.layer(unsupported_spec, layer).exists()


def test_redeploying_unchanged_report_table_is_noop(spark, store):
    column_rows = [
        ("R", "BIP", 2, "Amount"),
        ("R", "BIP", 1, "KEY"),
        ("R", "BIP", 3, "KEY"),
    ]
    metadata = make_df(spark, SOURCE_COLUMNS_SCHEMA, column_rows)
    catalog_rows = [
        ("source", "B", "R", "Amount", "XML"),
        ("source", "A", "R", "Amount", "NUMBER"),
    ]
    pending_df = make_registry(
        spark, make_registry_row("A_BIP_001", "R", run_ddl_flag=True)
    )
    for _ in range(2):
        registry = make_stored_table(store, "registry", pending_df)
        deploy_report_schemas(
            store, registry, metadata, make_df(spark, CATALOG_SCHEMA, catalog_rows)
        )
    [spec] = get_table_specs(registry.read())
    assert spec.columns.simpleString() == "struct<KEY:string,Amount:decimal(38,9)>"
    assert [store.layer(spec, layer).version().number for layer in Layer] == [1] * 4


def test_only_unambiguous_dictionary_names_are_used(spark):
    column_defs = (
        "Own X, OrderDate X, LineDate X, TwoNames X, Twice X, Twice X, Gap X, Silent X"
    )
    name_mappings = [
        ("Own", "OWN_NAME"),
        ("OrderDate", "CREATED"),
        ("LineDate", "CREATED"),
        ("TwoNames", "ONE"),
        ("TwoNames", "OTHER"),
        ("Twice", "SECOND"),
        ("Gap", "INTERVAL"),
        ("Retired", "OWN_NAME"),
    ]
    dictionary = make_df(
        spark,
        DICTIONARY_SCHEMA,
        [("Erp.T", column, "T", name) for column, name in name_mappings],
    )
    resolved_df = columns.resolve_friendly_names(
        bulk_columns(spark, T=column_defs), dictionary
    )
    expected = [
        "GAP",
        "LINE_DATE",
        "ORDER_DATE",
        "OWN_NAME",
        "SILENT",
        "TWICE",
        "TWO_NAMES",
    ]
    assert collect_values(resolved_df, "view_name") == expected


def test_schema_diff_compares_presence_then_type_then_position(spark):
    dev = [
        ("T", "a", None, None),
        ("T", "b", "X", 1),
        ("T", "c", "X", 2),
        ("U", "a", None, None),
    ]
    sit = [
        ("T", "b", None, 2),
        ("T", "c", "X", 3),
        ("T", "d", "X", 4),
        ("U", "a", None, None),
    ]
    rows = [
        (env, "O", *row)
        for env, env_rows in (("dev", dev * 2), ("sit", sit))
        for row in env_rows
    ]
    diff_df = catalogs.schema_diff(make_df(spark, CATALOG_SCHEMA, rows), "dev", "sit")
    assert collect_rows(
        diff_df, "table_name", "column_name", "difference", "table_changed"
    ) == [
        ("T", "a", "ONLY_DEV", True),
        ("T", "b", "TYPE", True),
        ("T", "c", "POSITION", True),
        ("T", "d", "ONLY_SIT", True),
        ("U", "a", "SAME", False),
    ]
