"""Tests for supporting documents and their audit tables. All malformed input is synthetic."""

import json

from pyspark.sql import functions as F

from instep.plans import audit
from instep.sources import documents as source
from tests.support import documents, collect_rows, make_stored_table, collect_values


def test_read_lookup_resolves_columns_from_each_file_header(spark):
    csv_files = {
        "a": '\ufeffX,Y\r\n\r\n1,"two\r\nlines"\r\n,\r\n3',
        "b": '\nZ,Y\nz,"say ""hi"", 5"\nz,6" nail\n',
        "header only": "X,Y\n",
        "empty": "",
    }
    assert collect_rows(
        source.read_lookup(documents(spark, csv_files), {"x": "X", "y": "Y"})
    ) == [
        ("a", 1, "1", "two\r\nlines"),
        ("a", 2, None, None),
        ("a", 3, "3", None),
        ("b", 1, None, 'say "hi", 5'),
        ("b", 2, None, '6" nail'),
    ]


def test_csv_and_json_column_metadata_produce_same_rows(spark, tmp_path):
    entries = [
        {
            "name": "Id",
            "dataType": "NUMERIC",
            "scale": -127,
            "isPrimaryKey": True,
            "other": [1],
        },
        {"name": "Note", "label": None, "isLastUpdateDate": False},
    ]
    (tmp_path / "a.json").write_text(json.dumps({"columns": entries}, indent=2))
    (tmp_path / "a.csv").write_text(
        "Column Name,Data Type,Primary Key,Precision,Scale,Incremental Key\n"
        "Id,NUMERIC,Yes,n/a,-127,yes\n"
        "Note,,No ,1234567890,,No\n"
    )
    json_df, csv_df = (
        source.read_documents(spark, f"{tmp_path}/*.{ext}") for ext in ("json", "csv")
    )
    expected = [
        (1, "Id", "NUMERIC", None, -127, True, None),
        (2, "Note", *[None] * 4, False),
    ]
    assert (
        collect_rows(source.read_column_metadata_json(json_df).drop("file_path"))
        == expected
    )
    assert (
        collect_rows(source.read_column_metadata_csv(csv_df).drop("file_path"))
        == expected
    )


def test_status_document_must_be_single_json_object_matching_schema(spark):
    valid_docs = [
        '{"statuses": []}',
        ' {"statuses": [{"name": null, "more": 1}], "x": {}}\n',
    ]
    invalid_docs = [
        "",
        "<html></html>",
        '{"statuses": [{"name": "cut',
        '{"statuses": []} and more',
        '{"statuses": []}, {"statuses": []}',
        '[{"statuses": []}]',
        "{'statuses': []}",
        '{"other": []}',
        '{"statuses": {"name": "a"}}',
        '{"statuses": [null]}',
        '{"statuses": [{"name": 5}]}',
        '{"statuses": [{"rowCount": "5"}]}',
        '{"statuses": [{"rowCount": 1.5}]}',
    ]
    documents_df = documents(spark, {text: text for text in valid_docs + invalid_docs})
    unreadable_df = source.unreadable_documents(documents_df, source.STATUS_JSON_LAYOUT)
    assert collect_values(unreadable_df, "content") == sorted(invalid_docs)
    assert collect_rows(
        source.flatten_status_json(documents_df), "file_path", "name"
    ) == [(valid_docs[1], None)]


def test_status_document_is_loaded_or_quarantined_once(spark, store):
    first_batch = {
        "good": '{"statuses": [{"rowCount": 5}, {"rowCount": 5}]}',
        "bad": "<html>",
    }
    for batch in (
        first_batch,
        first_batch | {"later": '{"statuses": [{"name": "null"}]}'},
    ):
        documents_df = documents(spark, batch).withColumn("run_id", F.lit(1))
        table = audit.load_extract_status(store, documents_df)
    assert collect_rows(table.read(), "file_path", "entry_no", "name", "row_count") == [
        ("good", 1, None, "5"),
        ("good", 2, None, "5"),
        ("later", 1, "null", None),
    ]
    assert collect_rows(store.table("audit", "unreadable_documents").read()) == [
        ("bad", "<html>")
    ]


def test_manifest_load_is_idempotent(spark, store):
    manifest_df = documents(spark, {"m": "FILE_NAME\n a.csv\n a.csv\n"}).withColumn(
        "run_id", F.lit(1)
    )
    for _ in range(2):
        table = audit.load_file_manifests(store, manifest_df)
    assert collect_values(table.read(), "file_name") == [" a.csv", " a.csv"]


def test_audit_reports_row_counts_and_sizes_of_stored_tables(spark, store):
    populated_table = make_stored_table(store, "full", spark.range(10))
    make_stored_table(store, "emptied", spark.range(3)).truncate()
    counts_df = audit.count_dataset_rows(store, "test", F.col("id") > 6)
    assert collect_rows(counts_df) == [("emptied", 0, 0), ("full", 10, 3)]
    total_bytes_df = (
        spark.read.format("binaryFile")
        .load(populated_table.read().inputFiles())
        .agg(F.sum("length"))
    )
    sizes_df = audit.get_table_sizes(spark, store.tables("test"))
    assert collect_rows(sizes_df) == [
        ("emptied", 0, 0),
        ("full", 10, total_bytes_df.first()[0]),
    ]
    assert audit.count_dataset_rows(store, "absent", F.lit(True)).isEmpty()
