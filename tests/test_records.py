"""Tests for routing and validating raw records. All malformed records are synthetic."""

from instep.operators import records, routing
from instep.operators.reconciliation import find_resent_files
from tests.support import (
    make_df,
    make_raw_records,
    make_registry,
    make_registry_row,
    collect_rows,
)


def route_test_files(spark, files, *tables):
    return routing.route_files(
        make_raw_records(spark, files), make_registry(spark, *tables)
    )


def test_routing_prefers_longest_prefix_then_lowest_table_id(spark):
    registry = make_registry(
        spark,
        make_registry_row("TX_BIP_003", "TAX"),
        make_registry_row("TX_BIP_002", "TAX"),
        make_registry_row("TX_BIP_004", "TAX_LINES"),
        make_registry_row("TX_BIP_005", "A (1).c"),
        make_registry_row("TX_001", "Rate"),
        make_registry_row("TX_002", "Lost", datastore_name=None),
    )
    expected = {
        "TAX.csv": ("TX_BIP_002", "DATA"),
        "TAX_LINE_1.csv": ("TX_BIP_002", "DATA"),
        "TAX_LINES_1.csv": ("TX_BIP_004", "DATA"),
        "PK_TAX_LINES.csv": ("TX_BIP_004", "KEYS"),
        "file_erp_rate-batch1.csv": ("TX_001", "DATA"),
        "file_erp_rate-batch.pecsv": ("TX_001", "KEYS"),
        "A (1).c.csv": ("TX_BIP_005", "DATA"),
        "A (1).csv": (None, None),
        "tax.csv": (None, None),
        "TAX.pecsv": (None, None),
        "TAX.csv.tmp": (None, None),
    }
    files_df = make_df(spark, "file_name string", [(name,) for name in expected])
    actual = collect_rows(
        routing.route_files(files_df, registry), "file_name", "table_id", "file_kind"
    )
    assert actual == sorted((name, *route) for name, route in expected.items())
    assert (
        routing.route_files(files_df, registry.limit(0))
        .filter("table_id IS NULL")
        .count()
        == 11
    )


def test_prefiltering_tables_matches_filtering_after_routing(spark):
    stems = ["", "T", "T.c", "TAX", "TAX_LINES", "PK_T", *(f"R{n}" for n in range(12))]
    registry = make_registry(
        spark, *(make_registry_row(f"A_BIP_{n}", s) for n, s in enumerate(stems))
    )
    names = [(f"{prefix}{stem}.csv",) for stem in stems for prefix in ("", "PK_")]
    files_df = make_df(spark, "file_name string", names)
    all_routes = collect_rows(
        routing.route_files(files_df, registry), "file_name", "table_id", "file_kind"
    )
    for table_ids in (
        [],
        ["A_BIP_1"],
        ["A_BIP_3"],
        [f"A_BIP_{n}" for n in range(2, 17)],
        None,
    ):
        for kind in ("DATA", "KEYS"):
            result = routing.files_of(files_df, registry, kind, table_ids).select(
                "file_name", "table_id"
            )
            kind_routes = [
                (name, table)
                for name, table, file_kind in all_routes
                if file_kind == kind
            ]
            assert collect_rows(result) == [
                row for row in kind_routes if table_ids is None or row[1] in table_ids
            ]


def test_resent_file_detection_requires_identical_records_in_same_order(spark):
    contents = [["a", "b"], ["b", "a"], ["a", "b", "b"], ["a", "b"], [], []]
    files = {
        (run_id, "T.csv"): [f"header {run_id}", *lines]
        for run_id, lines in enumerate(contents)
    }
    files[9, "other name.csv"] = ["h", "a", "b"]
    assert collect_rows(find_resent_files(make_raw_records(spark, files))) == [
        (3, "T.csv", 2, 0)
    ]


def test_bad_records_report_first_validation_failure(spark):
    reasons = {
        '1,2024-02-29,"a,""b""\nc"': None,
        '"","",': None,
        '1,2024-01-01,"open': ("QUOTING", None),
        'x,a"b': ("QUOTING", None),
        '1,2024-01-01,"a"b': ("QUOTING", None),
        "x,y": ("FIELD_COUNT", None),
        "1,,,": ("FIELD_COUNT", None),
        "": ("FIELD_COUNT", None),
        " 1,2023-02-29,a": ("TYPE", "N"),
        '"1","2023-02-29",a': ("TYPE", "D"),
    }
    table = make_registry_row("A_BIP_001", "T", "N NUMERIC, D DATE, S UNHEARD_OF")
    validated_df = records.validate_records(
        route_test_files(spark, {(1, "T.csv"): ['"header', *reasons]}, table)
    )
    actual = collect_rows(
        records.bad_records(validated_df), "record_text", "reason", "column_name"
    )
    assert actual == sorted(
        (text, *reason) for text, reason in reasons.items() if reason
    )


def test_validates_table_with_1000_columns(spark):
    table = make_registry_row(
        "A_BIP_001", "T", ", ".join(f"C{n} TIMESTAMP" for n in range(1000))
    )
    valid_record = ",".join(['"2024-01-01 00:00:00"'] * 1000)
    files = {(1, "T.csv"): ["header", valid_record, valid_record[:-3] + '99"']}
    invalid_df = records.bad_records(
        records.validate_records(route_test_files(spark, files, table))
    )
    assert collect_rows(invalid_df, "record_no", "column_name") == [(2, "C999")]


def test_key_files_use_own_schema_and_undeployed_tables_report_no_schema(spark):
    files = {
        (1, "file_erp_b-batch.pecsv"): ["h", "a,1"],
        (1, "PK_R.csv"): ["h", "a,1"],
        (1, "NEW.csv"): ["h"],
        (1, "unclaimed.csv"): ["h", '"'],
    }
    tables = [
        make_registry_row("A_001", "B", "S STRING, D DATE, N NUMERIC", key="N,S"),
        make_registry_row("A_BIP_001", "R", "S STRING, D DATE, N NUMERIC", key="N,S"),
        make_registry_row("A_BIP_002", "NEW"),
    ]
    outcomes = records.summarize_file_validation(
        records.validate_records(route_test_files(spark, files, *tables))
    )
    assert collect_rows(outcomes, "file_name", "record_count", "reason") == [
        ("NEW.csv", 0, "NO_SCHEMA"),
        ("PK_R.csv", 1, "FIELD_COUNT"),
        ("file_erp_b-batch.pecsv", 1, None),
        ("unclaimed.csv", 1, None),
    ]


def test_header_drift(spark):
    headers = ["\ufeffa,b", "B,A", "A, B,C", None]
    files = {
        (run_id, "T.csv"): [header, "1,2"] for run_id, header in enumerate(headers)
    }
    registry = make_registry(
        spark, make_registry_row("A_BIP_001", "T", "A STRING, b STRING")
    )
    routed_df = routing.route_files(
        records.extract_file_headers(make_raw_records(spark, files)), registry
    )
    drift = records.detect_header_drift(routed_df).drop("file_name", "table_id")
    assert collect_rows(drift) == [(1, "ORDER", "", ""), (2, "COLUMNS", "B", " B,C")]


def test_parse_by_header_ignores_order_case_and_extra_columns(spark):
    files = {
        (1, "a"): ["\ufeffy,Z,X,x", "2,-,1,-", "too,few", 'bad"quote,,,'],
        (1, "b"): ["X", '" 3"'],
        (1, "no header"): [None, "4"],
    }
    parsed_df = records.parse_by_header(
        make_raw_records(spark, files), {"first": "X", "second": "Y"}
    )
    assert collect_rows(parsed_df, "first", "second") == [(" 3", None), ("1", "2")]


def test_detects_integration_id_collisions_between_distinct_keys(spark):
    files = {
        (1, "T.csv"): ["h", "12,c,a~b", "12.0,b~c,a", ",,", "0,,"],
        (2, "T.csv"): ["h", "5,unsound,file", "x,,"],
    }
    table = make_registry_row(
        "A_BIP_001", "T", "N NUMERIC, B STRING, A STRING", key="A,B,N"
    )
    result = records.count_integration_id_collisions(
        records.sound_records(route_test_files(spark, files, table))
    )
    assert collect_rows(result.drop("table_id")) == [
        ("a~b~c~12", 2, 2, True),
        ("~~0", 1, 2, False),
    ]


def test_coverage_lists_every_table_in_every_run_with_data(spark):
    files = {(1, "A.csv"): ["h", "1"], (2, "B.csv"): ["h"], (3, "PK_A.csv"): ["h", "1"]}
    registry = make_registry(
        spark, make_registry_row("X_BIP_1", "A"), make_registry_row("X_BIP_2", "B")
    )
    assert collect_rows(
        routing.compute_delivery_coverage(make_raw_records(spark, files), registry)
    ) == [
        ("X_BIP_1", 1, 1, 1, "DELIVERED"),
        ("X_BIP_1", 2, 0, 0, "MISSING"),
        ("X_BIP_2", 1, 0, 0, "MISSING"),
        ("X_BIP_2", 2, 1, 0, "EMPTY"),
    ]
