"""End-to-end CLI tests, from table registration to downstream sync. The AES key is a dummy."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from instep import Layer, Store, cli
from instep.model import DELETED
from instep.operators.registry import get_table_specs
from instep.operators.runs import run_ledger
from instep.sources.ledger import BatchBusyError
from tests.support import (
    CATALOG_SCHEMA,
    CONTROL_SCHEMA,
    DICTIONARY_SCHEMA,
    SOURCE_COLUMNS_SCHEMA,
    evaluate,
    make_df,
    make_registry,
    make_registry_row,
    collect_rows,
    collect_values,
    write_files,
    zipped,
)

KEY = b"0123456789abcdef"


@pytest.fixture
def run(spark, store, tmp_path, monkeypatch, capsys):
    """Run a CLI command against the store and return its stdout. ``~`` expands to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, root=store.root):
        cli.main([root, *(arg.replace("~", str(tmp_path)) for arg in command.split())])
        return capsys.readouterr().out

    return run_command


def set_control(store, **tables):
    for name, df in tables.items():
        store.table("control", name).replace(df)


def test_registers_loads_and_publishes_requested_table_from_metadata(
    spark, store, tmp_path, run
):
    columns = [
        ("Erp.Order", "BICC", 1, "ShipTo", "VARCHAR"),
        ("Erp.Order", "BICC", 2, "OrderId", "NUMERIC", 0, True),
    ]
    dictionary_rows = [("Erp.Order", "OrderId", "ORDERS", "HEADER_ID", "Yes")]
    set_control(
        store,
        data_dictionary=make_df(spark, DICTIONARY_SCHEMA, dictionary_rows),
        source_columns=make_df(spark, SOURCE_COLUMNS_SCHEMA, columns),
        catalog_columns=make_df(spark, CATALOG_SCHEMA, []),
    )
    make_registry(spark, make_registry_row("OM_001", "OTHER")).write.parquet(
        str(tmp_path / "registry")
    )
    status = {"name": "Erp.Order", "status": "SUCCESS", "rowCount": 3}
    files = {
        "support/kind=bulk_request/list.csv": "DATASTORE_NAME,MODULE\nErp.Order,OM\n",
        "support/kind=manifest/run_id=1/offer.csv": "FILE_NAME,DOWNLOAD_REQUIRED\nlost.csv,Y\n",
        "support/kind=status/run_id=1/status.json": json.dumps({"statuses": [status]}),
        "support/kind=script/b.sql": "INSERT INTO dm.b SELECT * FROM dm.a",
        "landing/run_id=1/file_erp_order-batch1.csv": "ORDERID,SHIPTO\n1,a\n2,b\n",
        "landing/run_id=1/file_erp_order-batch1.pecsv": "ORDERID\n2\n",
    }
    write_files(tmp_path, files)

    run("import table_registry ~/registry")
    run("gather ~/support")
    assert "ACCEPTED" in run("register")
    run("deploy")
    assert "OM_002: loaded" in run("load ~/landing --module OM")
    assert "OM_002: no new files" in run("load ~/landing")
    assert "OM_002: deletes flagged" in run("deletes ~/landing --table OM_002 --run 1")
    assert "SUCCESS" in run("status MODULE_LOAD")
    view_df = spark.table("OM_ORDERS_V")
    assert collect_rows(view_df, "HEADER_ID", "SHIP_TO", DELETED) == [
        (1, "a", "Y"),
        (2, "b", "N"),
    ]

    assert "`cli_OM_VIEW`.`OM_ORDERS`" in run("publish --module OM --prefix cli_")
    assert collect_values(
        spark.newSession().table("cli_OM_VIEW.OM_ORDERS"), "HEADER_ID"
    ) == [1, 2]

    audit_output = run("audit")
    assert all(
        finding in audit_output
        for finding in ("NOT_LANDED", "NOT_LISTED", "DELIVERY_DIFFERS")
    )
    assert "|OM_ORDERS |2 " in run("sizes OM_CURRENT")
    assert len(run("superseded OM_CURRENT --keep-versions 1").split()) == 1
    assert "|DM.B      |1 " in run("waves DM")

    registry_df = store.table("control", "table_registry").read()
    replay_store = Store(spark, str(tmp_path / "second"))
    set_control(replay_store, table_registry=registry_df)
    run(f"replay {store.root}", replay_store.root)
    [spec] = get_table_specs(registry_df, table_ids=["OM_002"])
    assert collect_values(replay_store.layer(spec, Layer.CURRENT).read(), "SHIPTO") == [
        "a",
        "b",
    ]


def test_fetches_loads_and_syncs_package_downstream(spark, store, tmp_path, run):
    registry_row = make_registry_row(
        "A_BIP_001", "T", "ID NUMERIC, VALUE STRING", "ID", dw_table_name="DW_T"
    )
    batch = {
        "batch_name": "B",
        "schedules": [{"schedule_id": "s", "is_active": True}],
        "sync_tasks": [{"task_name": "copy", "source_table": "DW_T", "skip_task": "N"}],
    }
    control_df = make_df(spark, CONTROL_SCHEMA, [batch])
    set_control(
        store,
        table_registry=make_registry(spark, registry_row),
        batch_control=control_df,
    )
    contents = [
        {"T.csv": "h\n1,gone\n2,kept\n", "PK_T.csv": "h\n2,\n"},
        {"T.csv": "h\n3,later\n"},
    ]
    packages = evaluate(
        spark, F.aes_encrypt("x", F.lit(KEY)), "binary", map(zipped, contents)
    )
    write_files(
        tmp_path, {"key": KEY, "remote/s/1/p": packages[0], "remote/s/2/p": packages[1]}
    )

    assert "LANDED" in run("fetch ~/remote ~/landing --key-file ~/key")
    run("stream ~/landing")
    assert "A_BIP_001: SUCCESS" in run("warehouse")
    assert "copy: SUCCESS" in run("sync B ~/down")
    downstream_df = Store(spark, str(tmp_path / "down")).table("mart", "copy").read()
    assert collect_rows(downstream_df, "VALUE", "delete_flag") == [
        ("gone", "Y"),
        ("kept", "N"),
        ("later", "N"),
    ]


def test_sql_steps_process_each_change_once_unless_replayed(
    spark, store, tmp_path, run
):
    steps = {
        "SEEN.sql": """SELECT id, :run_id AS seen_by, :adhoc AS replayed FROM arrivals
                       WHERE at <= :window_to AND (:window_from IS NULL OR at > :window_from)""",
        "RUNS.sql": "SELECT 1 AS id, count(DISTINCT seen_by) AS runs FROM SEEN",
    }
    write_files(tmp_path, steps)
    source_table = store.table("test", "arrivals")
    command = "transform B --step ~/SEEN.sql id"
    for key in (1, 2):
        source_table.append(
            spark.range(key, key + 1).withColumn("at", F.current_timestamp())
        )
        source_table.publish_view("arrivals", {})
        run(f"{command} --step ~/RUNS.sql id")
    assert collect_values(store.table("warehouse", "RUNS").read(), "runs") == [2]

    run(f"{command} --replay 2000-01-01 2999-01-01")
    assert collect_values(store.table("warehouse", "SEEN").read(), "replayed") == [
        True,
        True,
    ]
    assert run_ledger(store.ledger("B").read()).count() == 2


def test_in_progress_run_blocks_command_unless_forced(spark, store, run):
    set_control(store, table_registry=make_registry(spark))
    lock_ledger = store.ledger(cli.WAREHOUSE_LOCK)
    lock_ledger.record([1], "INPROGRESS")
    with pytest.raises(BatchBusyError, match="run 1 of WAREHOUSE"):
        run("warehouse")
    assert not Path(store.ledger("MODULE_WAREHOUSE").folder).exists()

    run("warehouse --force")
    runs = collect_rows(run_ledger(lock_ledger.read()), "batch_run_id", "run_status")
    assert [status for _, status in runs] == ["FAILED", "SUCCESS"]


def test_full_report_is_saved_and_load_updates_active_schedules(
    spark, store, tmp_path, run, monkeypatch
):
    monkeypatch.setattr(cli, "SHOWN_ROWS", 1)
    store.ledger("B").record([1, 2, 3], "COMPLETED")
    assert spark.read.parquet(run("status B").split()[-1]).count() == 3

    batch = {
        "batch_name": "B",
        "schedules": [{"is_active": True}, {"is_active": False}],
    }
    control_df = make_df(spark, CONTROL_SCHEMA, [batch])
    set_control(store, table_registry=make_registry(spark), batch_control=control_df)
    (tmp_path / "landing").mkdir()
    run("load ~/landing --batch B")
    [dag_run_ids] = collect_values(
        store.table("control", "batch_control").read(), "schedules.dag_run_id"
    )
    assert dag_run_ids[0].isdigit() and dag_run_ids[1] is None
