from instep import Layer
from instep.model import DELETED
from instep.operators.registry import get_table_specs
from instep.plans.module_load import ModuleLoad
from instep.plans.publishing import publish_tables
from tests.support import (
    DICTIONARY_SCHEMA,
    SOURCE_COLUMNS_SCHEMA,
    make_df,
    make_raw_records,
    make_registry,
    make_registry_row,
    collect_rows,
)


def test_new_session_resolves_published_tables_and_sees_later_loads(spark, store):
    registry = make_registry(
        spark,
        make_registry_row("A_001", "T", "ID NUMERIC, NOTE STRING", key="ID"),
        make_registry_row("A_BIP_002", "odd. name", "ID NUMERIC"),
        make_registry_row("B_001", "UNCHOSEN", "ID NUMERIC"),
    )
    columns = make_df(spark, SOURCE_COLUMNS_SCHEMA, [("Erp.T", "BICC", 1, "Id")])
    dictionary = make_df(spark, DICTIONARY_SCHEMA, [("Erp.T", "Id", "T", "ORDER_ID")])
    for spec in get_table_specs(registry):
        for layer in (Layer.HISTORY, Layer.CURRENT):
            store.layer(spec, layer).create()

    for _ in range(2):
        published = publish_tables(
            store, registry, columns, dictionary, "dev_", modules=["A"]
        )
    reader_session = spark.newSession()
    assert [reader_session.table(table.name).count() for table in published] == [0] * 4
    assert store.table("A_CURRENT", "T").version().number == 3

    for run_id, note in enumerate(("old", "new")):
        files = {(run_id, "file_erp_t-batch.csv"): ["h", f"1,{note}"]}
        files[run_id, "odd. name.csv"] = ["h", "7"]
        ModuleLoad(store, registry).run(make_raw_records(spark, files))
        view = reader_session.table("dev_A_VIEW.T")
        assert collect_rows(view, "ORDER_ID", "NOTE", DELETED) == [(1, note, "N")]
    assert collect_rows(reader_session.sql("SELECT note FROM dev_a_history.dl_t")) == [
        ("new",),
        ("old",),
    ]
    assert collect_rows(reader_session.table(published[-1].name), "ID") == [(7,), (7,)]
