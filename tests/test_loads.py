"""Tests for table and module loads. All malformed records are synthetic."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from instep import Layer, Store
from instep.functions.types import WIDE_NUMBER, to_struct_field
from instep.model import DATA, DELETED, FILE_NAME, REASON, RUN_ID
from instep.operators.registry import get_table_specs
from instep.operators.routing import route_files
from instep.operators.runs import run_ledger, task_ledger
from instep.plans import intake, module_load
from instep.plans.deletes import reconcile_tables
from instep.plans.intake import Intake
from instep.plans.module_load import ModuleLoad, TableResult, replay_archive
from instep.plans.table_load import TableLoad, load_table
from instep.sources.extracts import InboundFolder
from instep.sources.landing import read_records, write_records
from tests.support import (
    ITEMS,
    make_item_changes,
    make_raw_records,
    make_registry,
    make_registry_row,
    collect_rows,
    collect_values,
    write_files,
)

COLUMNS = "ID NUMERIC, VALUE STRING, REVISION NUMERIC"
KEYED = make_registry_row("A_BIP_001", "KEYED", COLUMNS, key="ID", order="REVISION")
LOOSE = make_registry_row("A_BIP_002", "LOOSE", COLUMNS)
IDLE = make_registry_row("B_001", "IDLE", COLUMNS, key="ID")


def fail(*_, **__):
    raise ConnectionError("storage is away")


def layer_values(store, spec, layer):
    return collect_values(store.layer(spec, layer).read(), "value")


def test_files_are_loaded_once_and_archived_by_run(spark, store, tmp_path):
    def write_extract(run_id, *lines):
        path = tmp_path / "in" / f"{RUN_ID}={run_id}" / f"items {run_id}.csv"
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(["ID,VALUE,CHANGED", *lines]))
        return path

    inbound = InboundFolder(spark, str(tmp_path / "in"), ITEMS.columns)
    archive_dir = tmp_path / "archive"
    first_file = write_extract(1, "1,z,", "1,a,", "2,b,")
    assert load_table(store, ITEMS, inbound, str(archive_dir)) == [1]
    write_extract(2, "2,c,")
    assert load_table(store, ITEMS, inbound, str(archive_dir)) == [2]
    assert load_table(store, ITEMS, inbound, str(archive_dir), run_ids=[2]) == []

    assert layer_values(store, ITEMS, Layer.STAGE) == ["c"]
    assert layer_values(store, ITEMS, Layer.HISTORY) == ["a", "b", "c", "z"]
    assert layer_values(store, ITEMS, Layer.CURRENT) == ["a", "c"]
    assert (
        archive_dir / f"{RUN_ID}=1" / first_file.name
    ).read_text() == first_file.read_text()


def test_failed_load_resumes_after_another_load_overwrites_stage(spark, store):
    changes = make_item_changes(
        spark, (1, 1, "a", 1), (2, 2, "b", 1), (2, 1, "c", 1), (3, 1, "d", 1)
    )

    def make_job(**options):
        return TableLoad(
            store,
            ITEMS,
            lambda run_ids: changes[changes[RUN_ID].isin(run_ids)],
            **options,
        )

    make_job().run([1])
    with pytest.raises(ConnectionError):
        make_job(check=fail).run([1, 2, 3], runs_per_load=1)
    assert layer_values(store, ITEMS, Layer.CURRENT) == ["a"]
    make_job().run([3])
    assert make_job().run([1, 2, 3]) == [2]

    assert layer_values(store, ITEMS, Layer.HISTORY) == ["a", "b", "c", "d"]
    assert layer_values(store, ITEMS, Layer.CURRENT) == ["b", "d"]
    runs_df = run_ledger(make_job().ledger.read())
    assert collect_rows(
        runs_df, "batch_run_id", "run_status", "attempts", "last_error"
    ) == [
        (1, "SUCCESS", 1, None),
        (2, "SUCCESS", 2, "ConnectionError: storage is away"),
        (3, "SUCCESS", 1, None),
    ]


def test_module_load_routes_files_to_tables_or_quarantine(spark, store, tmp_path):
    registry = make_registry(spark, KEYED, LOOSE, IDLE)
    keyed_spec, keyless_spec, _ = get_table_specs(registry)
    files = {
        (1, "KEYED_1.csv"): ["h", "1,ten,10", "1.0,nine,9", ",null key,1"],
        (1, "KEYED_2.csv"): ["h", "5,sound record,1", "x,bad record,1"],
        (1, "LOOSE.csv"): ["h", "1,a,1", "1,a,1"],
    }
    job = ModuleLoad(store, registry, empty_stage=True)
    results = job.run(make_raw_records(spark, files))
    assert list(results.values()) == [
        TableResult.LOADED,
        TableResult.NO_KEY,
        TableResult.NO_FILES,
    ]
    files[2, "KEYED_1.csv"] = ["h", "0,zero key,0"]
    results = job.run(make_raw_records(spark, files), modules=["A"])
    assert list(results.values()) == [TableResult.LOADED, TableResult.NO_FILES]

    assert layer_values(store, keyed_spec, Layer.CURRENT) == ["ten", "zero key"]
    assert layer_values(store, keyed_spec, Layer.HISTORY) == [
        "nine",
        "null key",
        "ten",
        "zero key",
    ]
    assert layer_values(store, keyed_spec, Layer.STAGE) == []
    assert layer_values(store, keyless_spec, Layer.HISTORY) == ["a", "a"]
    assert collect_rows(
        Intake(store).quarantine.read(), "record_no", "file_name", "reason"
    ) == [
        (0, "KEYED_2.csv", None),
        (1, "KEYED_2.csv", None),
        (2, "KEYED_2.csv", "TYPE"),
    ]

    replay_store = Store(spark, str(tmp_path / "second"))
    for _ in range(2):
        replay_summary = replay_archive(
            Intake(store).archived_records(), registry, replay_store
        )
    assert collect_rows(replay_summary) == [
        ("A_BIP_001", "KEYED", 4, 2, 2, 1, 2),
        ("A_BIP_002", "LOOSE", 2, None, 1, 0, 1),
    ]


def test_failed_table_backfills_from_archive_after_table_id_change(
    spark, store, monkeypatch
):
    files = {(1, "KEYED.csv"): ["h", "1,a,1"], (1, "LOOSE.csv"): ["h", "1,b,1"]}
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(module_load, "merge_current", fail)
        ModuleLoad(store, make_registry(spark, KEYED, LOOSE)).run(
            make_raw_records(spark, files)
        )
    tasks = collect_rows(
        task_ledger(store.ledger("MODULE_LOAD").read()), "task_name", "task_status"
    )
    assert tasks == [("A_BIP_001", "FAILED"), ("A_BIP_002", "SUCCESS")]

    swapped_registry = make_registry(
        spark,
        KEYED | {"table_id": LOOSE["table_id"]},
        LOOSE | {"table_id": KEYED["table_id"]},
    )
    ModuleLoad(store, swapped_registry).run(make_raw_records(spark, {}))
    keyless_spec, keyed_spec = get_table_specs(swapped_registry)
    assert layer_values(store, keyed_spec, Layer.CURRENT) == ["a"]
    assert layer_values(store, keyed_spec, Layer.HISTORY) == ["a"]
    assert layer_values(store, keyless_spec, Layer.HISTORY) == ["b"]


def test_history_backfill_preserves_soft_delete_flags(spark, store):
    registry = make_registry(spark, KEYED)
    files = {
        (1, "KEYED.csv"): ["h", "1,a,1", "2,b,1"],
        (2, "PK_KEYED.csv"): ["h", "2,,"],
    }
    ModuleLoad(store, registry, layers=[Layer.CURRENT]).run(
        make_raw_records(spark, files)
    )
    reconcile_tables(store, registry, make_raw_records(spark, files))

    narrow_registry = make_registry(
        spark, make_registry_row("A_BIP_001", "KEYED", "ID NUMERIC", key="ID")
    )
    with pytest.raises(PySparkException, match="KEYED.csv does not have 1 columns"):
        ModuleLoad(store, narrow_registry).run(make_raw_records(spark, files))
    ModuleLoad(store, registry).run(make_raw_records(spark, files))
    [spec] = get_table_specs(registry)
    assert layer_values(store, spec, Layer.HISTORY) == ["a", "b"]
    assert collect_rows(store.layer(spec, Layer.CURRENT).read(), "ID", DELETED) == [
        (1, "Y"),
        (2, "N"),
    ]


def test_file_received_without_schema_loads_after_schema_is_registered(spark, store):
    records = make_raw_records(spark, {(1, "KEYED.csv"): ["h", '1.50," NULL ",']})
    for registry_row in (KEYED | {"stage_schema": None}, KEYED):
        registry = make_registry(spark, registry_row)
        ModuleLoad(store, registry, layers=[Layer.CURRENT]).run(records)
    [spec] = get_table_specs(registry)
    current_df = store.layer(spec, Layer.CURRENT).read()
    assert collect_rows(current_df, *spec.columns.names) == [
        (Decimal("1.5"), " NULL ", None)
    ]
    assert collect_values(store.layer(spec, Layer.STAGE).read(), FILE_NAME) == [
        "KEYED.csv"
    ]
    assert not store.layer(spec, Layer.HISTORY).exists()
    assert Intake(store).archived_records().count() == 2


def test_reads_only_new_files_of_selected_tables(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(intake, "MAX_LOG_WRITES", 1)
    registry = make_registry(spark, KEYED, LOOSE)
    landing_dir = tmp_path / "landing"
    for run_id in (1, 2):
        paths = [
            f"run_id={run_id}/{name}.csv"
            for name in ("KEYED", "PK_KEYED", "LOOSE", "unclaimed")
        ]
        write_files(landing_dir, dict.fromkeys(paths, "h\n1,a,1\n"))
        [new_df] = Intake(store).new_records(
            str(landing_dir), registry, DATA, table_ids=["A_BIP_001"]
        )
        assert set(collect_rows(new_df, "run_id", "file_name")) == {
            (run_id, "KEYED.csv")
        }
        assert sum(path.endswith(".csv") for path in new_df.inputFiles()) == 1
        Intake(store).receive(route_files(new_df, registry))

    file_log = Intake(store).file_log
    assert collect_values(file_log.read(), "receipt") == [1, 2]
    assert len(file_log.version().paths) == 1


def test_soft_deletes_use_latest_valid_snapshot_per_table(spark, store):
    registry = make_registry(spark, KEYED, IDLE)
    files = {
        (1, "KEYED.csv"): ["h", "1,a,1", "2,b,1", "3,c,1"],
        (1, "file_erp_idle-batch.csv"): ["h", "0,d,1", "1,e,1"],
        (2, "PK_KEYED.csv"): ["h", "3,,"],
        (3, "PK_KEYED_1.csv"): ["h", "1.0,,"],
        (3, "PK_KEYED_2.csv"): ["h", "2,,", "9,,"],
        (4, "PK_KEYED_1.csv"): ["h", "1,,"],
        (4, "PK_KEYED_2.csv"): ["h", "cut off"],
        (5, "PK_KEYED.csv"): ["h"],
        (5, "file_erp_idle-batch.pecsv"): ["h", '""'],
    }
    records = make_raw_records(spark, files)
    ModuleLoad(store, registry, layers=[Layer.CURRENT]).run(records)
    assert set(reconcile_tables(store, registry, records).values()) == {
        TableResult.FLAGGED
    }
    assert set(reconcile_tables(store, registry, records).values()) == {
        TableResult.NO_SNAPSHOT
    }

    current_dfs = [
        store.layer(spec, Layer.CURRENT).read() for spec in get_table_specs(registry)
    ]
    deleted_values = [
        collect_values(df.filter(df[DELETED] == "Y"), "value") for df in current_dfs
    ]
    assert deleted_values == [["c"], ["e"]]
    failures_df = store.ledger("MODULE_DELETES").read().filter("status = 'FAILED'")
    assert collect_rows(failures_df, "batch_run_id", "message") == [
        (4, "snapshot refused: FIELD_COUNT"),
        (5, "snapshot refused: EMPTY"),
    ]


def test_loads_all_files_when_listing_exceeds_batch_size(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("instep.runtime.PORTION_SIZE", 2)
    write_files(
        tmp_path, {f"in/run_id=1/LOOSE_{n}.csv": f"h\n1,{n},1\n" for n in range(3)}
    )
    registry = make_registry(spark, LOOSE)
    ModuleLoad(store, registry).run(
        Intake(store).new_records(str(tmp_path / "in"), registry, DATA)
    )
    assert layer_values(store, get_table_specs(registry)[0], Layer.HISTORY) == [
        "0",
        "1",
        "2",
    ]
    assert Intake(store).last_receipt() == 2


def test_landing_round_trip_preserves_record_validity(spark, store, tmp_path):
    files = {
        (1, "LOOSE_fused.csv"): ["h", '1,"abc', 'def",2', "3,c,1"],
        (1, "LOOSE_split.csv"): ["h", "4,two\nlines,1"],
    }
    write_records(make_raw_records(spark, files), str(tmp_path / "in"))
    registry = make_registry(spark, LOOSE)
    ModuleLoad(store, registry).run(read_records(spark, str(tmp_path / "in")))
    assert collect_values(Intake(store).file_log.read(), "reason") == [
        None,
        "RECORD_COUNT",
    ]
    assert layer_values(store, get_table_specs(registry)[0], Layer.HISTORY) == [
        "two\nlines"
    ]


def test_same_named_tables_in_different_modules_use_separate_ledgers(spark, store):
    for module in ("AR", "AP"):
        spec = replace(ITEMS, module=module)
        TableLoad(store, spec, lambda _: make_item_changes(spark, (1, 1, "a", 1))).run(
            [1]
        )
        assert layer_values(store, spec, Layer.CURRENT) == ["a"]


def test_ledger_prunes_files_by_run_id(store):
    ledger = store.ledger("B")
    run_ids = [2024010100000000, 2024010200000000, 2024060100000000]
    for batch in (run_ids[:1], run_ids[1:]):
        ledger.record(batch, "COMPLETED")
    assert [len(ledger.files_of([run_id])) for run_id in (*run_ids, 5)] == [1, 1, 1, 0]
    assert ledger.finished(run_ids) == {(run_id, None) for run_id in run_ids}


def test_wide_numbers_load_losslessly_and_merge_by_numeric_value(spark, store):
    max_digits = "9" * 38
    fraction_prefix = "0." + "0" * 37
    registry = make_registry(
        spark, make_registry_row("A_BIP_001", "T", "ID WIDENUMERIC", key="ID")
    )
    numbers = [
        f"-{max_digits}.{max_digits}",
        f"{fraction_prefix}1",
        f"{fraction_prefix}2",
        "00.50",
        "0.5",
        "-0.0",
        "100",
        "100.00",
    ]
    files = {
        (1, "T_1.csv"): ["h", *numbers],
        (1, "T_2.csv"): ["h", "7", f"1{max_digits}"],
    }
    ModuleLoad(store, registry, layers=[Layer.CURRENT]).run(
        make_raw_records(spark, files)
    )
    current_df = store.layer(get_table_specs(registry)[0], Layer.CURRENT).read()
    assert collect_values(current_df, "ID") == sorted([*numbers[:3], "0.5", "0", "100"])


def test_quarantines_only_the_run_with_an_invalid_wide_number(spark, store):
    columns = [
        to_struct_field(f.name, WIDE_NUMBER) if f.name == "value" else f
        for f in ITEMS.columns
    ]
    spec = replace(ITEMS, columns=StructType(columns))
    changes = make_item_changes(
        spark, (1, 1, "01.10", 1), (2, 1, "2", 1), (2, 2, "1e3", 1)
    )
    job = TableLoad(store, spec, lambda run_ids: changes[changes[RUN_ID].isin(run_ids)])
    assert [job.run([1, 2]) for _ in range(2)] == [[1], []]
    assert layer_values(store, spec, Layer.CURRENT) == ["1.1"]
    assert collect_values(job.quarantine.read(), REASON) == [None, "value is 1e3"]
