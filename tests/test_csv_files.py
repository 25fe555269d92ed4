"""Tests for typed CSV extracts and the raw landing zone. All malformed input is synthetic."""

import csv
import io
import os
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from instep.functions.csv_text import field_text, has_valid_quoting, split_fields
from instep.sources import extracts, landing
from tests.support import (
    ITEMS,
    at,
    evaluate,
    make_df,
    make_raw_records,
    physical_plan,
    collect_rows,
    collect_values,
)

EDGE_CASE_FIELDS = [
    "a,b",
    '"',
    '""',
    " x ",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "NULL",
    "\0",
    "#",
    "ü😀",
]


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def to_csv_record(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_export_round_trips_except_empty_strings(spark, tmp_path):
    typed_values = (
        Decimal("0.000000001"),
        at(1) + timedelta(microseconds=1),
        date(4712, 12, 31),
    )
    rows = [(n, text, *typed_values) for n, text in enumerate(EDGE_CASE_FIELDS)] + [
        (None,) * 5
    ]
    schema = "n int, text string, amount decimal(38, 9), moment timestamp, day date"
    df = make_df(spark, schema, [*rows, (99, "")])
    output_dir = str(tmp_path / "out")
    extracts.export_csv(df, output_dir)
    expected_df = make_df(spark, schema, [*rows, (99, None)])
    assert collect_rows(
        extracts.read_extract(spark, output_dir, df.schema)
    ) == collect_rows(expected_df)
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        extracts.export_csv(df, output_dir)


def test_extracts_map_columns_by_position_and_fail_on_malformed_records(
    spark, tmp_path
):
    write(tmp_path / "good.csv", 'C,B,A\r\n"1","x","2024-01-01 02:00:00.000000"\r\n')
    write(tmp_path / "bad.csv", "A,B,C\none,x,\n")
    write(tmp_path / "all.pecsv", 'ID\n"1"\n""\n')
    valid_df = extracts.read_extract(spark, str(tmp_path / "good.csv"), ITEMS.columns)
    assert collect_rows(valid_df) == [(1, "x", at(2))]
    snapshot_df = extracts.read_key_snapshot(spark, str(tmp_path / "*.pecsv"), ITEMS)
    assert collect_rows(snapshot_df) == [(None,), (1,)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        extracts.read_extract(spark, str(tmp_path / "bad.csv"), ITEMS.columns).collect()


def test_missing_optional_extract_is_empty(spark, tmp_path):
    write(tmp_path / "ITEMS_1.csv", "A,B,C\n1,x,\n")

    def read_ids(directory, pattern):
        df = extracts.read_optional_extract(
            spark, str(directory), pattern, ITEMS.columns
        )
        return collect_values(df, "id")

    assert read_ids(tmp_path, "ITEMS*.csv") == [1]
    assert read_ids(tmp_path, "OTHER*.csv") == read_ids(tmp_path / "absent", "*") == []


FIELDS = st.lists(st.text('a,"\n\r \\é', max_size=5), min_size=1, max_size=4)
QUOTING = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(FIELDS, QUOTING), min_size=30, max_size=30))
def test_split_fields_parses_csv_writer_output(spark, rows):
    text = F.col("x")
    fields = F.when(
        has_valid_quoting(text), F.transform(split_fields(text), field_text)
    )
    actual = evaluate(spark, fields, "string", [to_csv_record(*row) for row in rows])
    assert actual == [[value or None for value in values] for values, _ in rows]


def test_very_long_fields_do_not_overflow_the_stack(spark):
    record = to_csv_record(['x"' * 200_000, *["y"] * 20_000])
    field_count = F.when(
        has_valid_quoting(F.col("x")), F.size(split_fields(F.col("x")))
    )
    assert evaluate(spark, field_count, "string", [record]) == [20_001]


def make_edge_case_records(count):
    rng = random.Random(4)
    return [
        to_csv_record([n, *rng.choices(EDGE_CASE_FIELDS + ["line\n" * 40], k=3)])
        for n in range(count)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("whole_file_bytes", [0, landing.WHOLE_FILE_BYTES])
def test_whole_file_and_block_reads_return_same_records(
    spark, tmp_path, setting, whole_file_bytes, line_end
):
    setting("spark.sql.files.maxPartitionBytes", "150")
    records = ['A,"B', "", *make_edge_case_records(25)]
    write(
        tmp_path / "run_id=7" / "a b+%[1].csv",
        "\ufeff" + line_end.join(records) + line_end,
    )
    records_df = landing.read_records(spark, str(tmp_path), whole_file_bytes)
    actual = collect_rows(
        records_df, "record_id", "run_id", "file_name", "record_no", "record_text"
    )
    assert [row[1:] for row in actual] == [
        (7, "a b+%[1].csv", *pair) for pair in enumerate(records)
    ]


def test_unclosed_quote_yields_block_sized_fragments(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "40")
    lines = ['00,"open', *(f"{n:02d},x" for n in range(1, 25))]
    write(tmp_path / "run_id=1" / "a.csv", "\n".join(["A,B", *lines]))
    records_df = landing.read_records(spark, str(tmp_path), whole_file_bytes=0)
    fragments = collect_values(records_df.filter("record_no = 1"), "record_text")
    assert "\n".join(fragments) == "\n".join(lines) and max(map(len, fragments)) < 50


@pytest.mark.parametrize("whole_file_bytes", [0, landing.WHOLE_FILE_BYTES])
def test_long_quoted_multiline_record_is_not_split(
    spark, tmp_path, setting, whole_file_bytes
):
    setting("spark.sql.files.maxPartitionBytes", "25000")
    records = ["A,B", "0,first", to_csv_record([1, "x\n" * 30_001]), "2,last"]
    write(tmp_path / "run_id=1" / "a.csv", "\n".join(records))
    records_df = landing.read_records(spark, str(tmp_path), whole_file_bytes)
    assert collect_rows(records_df, "record_no", "record_text") == list(
        enumerate(records)
    )


def test_large_file_read_shuffles_only_record_fragments(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "16m")
    body = "".join(
        to_csv_record([n, *(["wide " * 20 + "\n"] * (n % 5))]) + "\n"
        for n in range(1000)
    )
    write(tmp_path / "run_id=1" / "a.csv", "A,B\n" + body * (100_000_000 // len(body)))

    def compute_checksum(whole_file_bytes):
        records_df = landing.read_records(spark, str(tmp_path), whole_file_bytes)
        return records_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("record_id", "record_text"))
        )

    block_checksum_df = compute_checksum(landing.WHOLE_FILE_BYTES)
    exchanges = physical_plan(block_checksum_df).split("Exchange hashpartitioning")[1:]
    [fragment_plan] = exchanges
    assert "AND is_piece" in fragment_plan and "NOT is_piece" not in fragment_plan
    assert collect_rows(block_checksum_df) == collect_rows(compute_checksum(1 << 30))


def test_record_ids_are_ordered_by_landing_time_file_name_and_position(spark, tmp_path):
    for name, offset_ns in [
        ("z.csv", 1_000_000),
        ("a.csv", 2_000_000),
        ("b.csv", 2_000_000),
    ]:
        write(path := tmp_path / "run_id=1" / name, "h\n1\n2\n")
        os.utime(path, ns=(0, 1_700_000_000 * 10**9 + offset_ns))
    records_df = landing.read_records(spark, str(tmp_path))
    actual = collect_rows(records_df, "record_id", "file_name", "record_no")
    assert [row[1:] for row in actual] == [
        (f"{name}.csv", n) for name in "zab" for n in range(3)
    ]


def test_write_records_round_trips_including_multipart_files(spark, tmp_path):
    large_file_records = ['"H', "ends in\r", *make_edge_case_records(40)]
    files = {
        (1, "big: 100%.csv"): large_file_records,
        (2, "a/b.csv"): [None, "1"],
        (2, "_empty.csv"): ["H"],
    }
    files[3, ""] = ["H", "no name"]
    landing.write_records(
        make_raw_records(spark, files), str(tmp_path), records_per_part=10
    )
    assert len(list(tmp_path.glob("run_id=1/*/part-*"))) > 1

    records_df = landing.read_records(spark, str(tmp_path))
    expected = [
        (*file_key, n, text or "")
        for file_key in files
        for n, text in enumerate(files[file_key])
    ]
    assert collect_rows(
        records_df, "run_id", "file_name", "record_no", "record_text"
    ) == sorted(expected)


def test_retried_write_leaves_one_part_file_and_one_marker(spark, tmp_path):
    for _ in range(2):
        landing.write_records(
            make_raw_records(spark, {(1, "ü=1.csv"): ["H", "1"]}), str(tmp_path)
        )
    output_paths = (tmp_path / "run_id=1" / "file_name=ü%3D1.csv").iterdir()
    assert {path.name: path.read_bytes() for path in output_paths} == {
        "part-0000000000": b"H\r\n1\r\n",
        "records=1": b"\n",
    }


def test_rejects_file_outside_run_partition(spark, tmp_path):
    write(tmp_path / "stray.csv", "A\n1\n")
    with pytest.raises(PySparkException, match="run_id=<number>"):
        landing.read_records(spark, str(tmp_path)).collect()
