import random
from unittest.mock import Mock

import pytest

from instep import Layer
from instep.operators import graph
from instep.operators.ranking import add_row_numbers
from instep.operators.registry import get_table_specs
from instep.plans import onboarding
from instep.sources.extracts import read_extract
from tests.support import (
    DICTIONARY_SCHEMA,
    SOURCE_COLUMNS_SCHEMA,
    documents,
    make_df,
    make_registry,
    make_registry_row,
    collect_rows,
    make_stored_table,
    collect_values,
)

BULK_HEADER = "DATASTORE_NAME,MODULE\n"
REPORT_HEADER = "SOURCE_TABLE_NAME,BIP_REPORT,MODULE\n"


@pytest.fixture
def dictionary(spark):
    entries = [
        ("OM_ORDERS", "Yes"),
        ("OM_ORDERS", "Yes"),
        ("LINES", "Yes"),
        ("NOTES", "yes"),
    ]
    return make_df(
        spark,
        DICTIONARY_SCHEMA,
        [("V", "Id", name, "ID", key) for name, key in entries],
    )


@pytest.mark.parametrize("max_group_rows", [3, 1000])
def test_row_numbers_are_independent_of_partitioning(spark, setting, max_group_rows):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    group_sizes = {None: 5, "hot": 90}
    expected = [
        (group, n * 2, n + 1)
        for group in group_sizes
        for n in range(group_sizes[group])
    ]
    df = make_df(
        spark, "g string, n int", random.Random(7).sample(expected, len(expected))
    )
    assert (
        collect_rows(add_row_numbers(df, ["g"], ["n"], "place", max_group_rows))
        == expected
    )


def test_bulk_onboarding_exports_registry_rows_for_review(spark, dictionary, tmp_path):
    registry = make_registry(
        spark, make_registry_row("OM_999", "A"), make_registry_row("OM_BIP_2000", "B")
    )
    request_files = {
        "good": BULK_HEADER + "V,OM\nUnknown,OM",
        "refused": BULK_HEADER + "V,OM\nV,om\nV,",
    }
    column_specs = [
        (3, "Id", True, None),
        (1, "Org", True, False),
        (2, "id", True, True),
    ]
    columns = [
        ("V", "BICC", n, name, None, None, key, date)
        for n, name, key, date in column_specs
    ]
    onboarding.onboard_bulk_tables(
        documents(spark, request_files),
        registry,
        dictionary,
        make_df(spark, SOURCE_COLUMNS_SCHEMA, columns),
        str(tmp_path),
    )
    exported_df = read_extract(
        spark, f"{tmp_path}/registry_rows", registry.drop("stage_schema").schema
    )
    output_columns = [
        "table_id",
        "stg_table_name",
        "primary_key",
        "incremental_key",
        "run_ddl_flag",
    ]
    assert collect_rows(exported_df, *output_columns) == [
        ("OM_1000", "STG_OM_LINES", "ORG,ID", "ID", True),
        ("OM_1001", "STG_OM_ORDERS", "ORG,ID", "ID", True),
    ]
    unknown_modules_df = spark.read.csv(f"{tmp_path}/unknown_modules", header=True)
    assert collect_rows(unknown_modules_df, "file_path", "row_no") == [
        ("refused", "2"),
        ("refused", "3"),
    ]


def test_registration_matches_sequential_processing_of_request_files(
    spark, store, dictionary
):
    rng = random.Random(8)
    requests = {
        f"list{n:02d}": {
            (f"T{rng.randrange(25)}", rng.choice(["", "R1", f"R{n}"])) for _ in "ab"
        }
        for n in range(25)
    }
    used_names, expected, registered_tables = {"T0"}, [], ["T0"]
    for path, pairs in requests.items():
        conflicts = sum(bool(used_names & set(pair)) for pair in pairs)
        outcome = "ALREADY_REGISTERED" if conflicts else "ACCEPTED"
        expected.append((path, "BIP", len(pairs), conflicts, outcome))
        if not conflicts:
            used_names |= {name for pair in pairs for name in pair if name}
            registered_tables += [table for table, _ in pairs]

    registry = make_stored_table(
        store, "registry", make_registry(spark, make_registry_row("OM_BIP_001", "T0"))
    )
    report_files = {
        path: REPORT_HEADER
        + "".join(f"{table},{report},XX\n" for table, report in [*pairs] * 2)
        for path, pairs in requests.items()
    }
    bulk_files = {
        "x": BULK_HEADER + "V,XX",
        "y": BULK_HEADER + "V,OM",
        "z": BULK_HEADER,
    }
    result = onboarding.register_tables(
        registry,
        documents(spark, bulk_files),
        documents(spark, report_files),
        dictionary,
    )
    assert collect_rows(result.outcomes) == expected + [
        ("x", "BICC", 2, 0, "UNKNOWN_MODULE"),
        ("y", "BICC", 2, 0, "ACCEPTED"),
        ("z", "BICC", 0, 0, "ACCEPTED"),
    ]
    result.report_to(store)
    conflicts_df = store.table("audit", "name_clashes").read()
    assert set(collect_values(conflicts_df, "file_path")) == {
        row[0] for row in expected if row[3]
    }
    updated_df = registry.read()
    assert collect_values(updated_df, "source_table_name") == sorted(
        [*registered_tables, "LINES", "OM_ORDERS"]
    )
    assert (
        updated_df.select("table_id").distinct().count()
        == updated_df.filter("run_ddl_flag").count() + 1
    )


def test_long_chain_of_overlapping_requests_converges_quickly(
    spark, store, dictionary, monkeypatch
):
    materialize_spy = Mock(wraps=graph.materialize)
    monkeypatch.setattr(graph, "materialize", materialize_spy)
    chained_files = {
        f"{n:03d}": f"{REPORT_HEADER}T{n},,OM\nT{n + 1},,OM\n" for n in range(200)
    }
    registry = make_stored_table(store, "registry", make_registry(spark))
    request_dfs = documents(spark, {}), documents(spark, chained_files)
    outcomes = onboarding.register_tables(registry, *request_dfs, dictionary).outcomes
    assert (
        collect_values(outcomes.filter("outcome = 'ACCEPTED'"), "file_path")
        == list(chained_files)[::2]
    )
    assert materialize_spy.call_count <= 10


def test_renumbering_changes_only_table_ids(spark, store):
    ids = ["AP_999", "AP_1000", "AP_001x", "AP_BIP_007"]
    original_df = make_registry(
        spark, *(make_registry_row(table_id, f"T_{table_id}") for table_id in ids)
    )
    registry = make_stored_table(store, "registry", original_df)
    onboarding.renumber_registry(registry)
    assert collect_rows(registry.read().drop("table_id")) == collect_rows(
        original_df.drop("table_id")
    )
    assert collect_rows(registry.read(), "table_id", "source_table_name") == [
        ("AP_001", "T_AP_001x"),
        ("AP_002", "T_AP_1000"),
        ("AP_003", "T_AP_999"),
        ("AP_BIP_001", "T_AP_BIP_007"),
    ]


def test_specs_require_deployed_key_columns_and_never_share_a_path_or_feed(spark):
    registry = make_registry(
        spark,
        make_registry_row(
            "A_001", "T", "ID NUMERIC, AT DATE", key="ID", order="AT,GONE"
        ),
        make_registry_row(
            "A_002", "T", "ID NUMERIC, AT DATE", key="ID,GONE", order="GONE,AT"
        ),
    )
    first, second = get_table_specs(registry)
    assert (first.keys, first.order_by, first.layer_name(Layer.CURRENT)) == (
        ("ID",),
        "AT",
        "T",
    )
    assert (second.keys, second.order_by, second.layer_name(Layer.CURRENT)) == (
        (),
        None,
        "T@A_002",
    )
    assert first.feed and not second.feed
    assert get_table_specs(registry, table_ids=["A_002"]) == [second]
