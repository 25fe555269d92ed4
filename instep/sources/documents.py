"""Parsers for small CSV and JSON documents: manifests, statuses, column metadata and lookups.

Each document is a row with its full text in ``content``. Its other columns, such as ``file_path``,
are passed through to every parsed row. Any number of documents are parsed in one scan without a
shuffle, even though column order can differ between CSV documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.binding import let
from instep.functions.csv_text import field_at, field_text, split_fields, split_records
from instep.functions.flags import yes_no_flag
from instep.functions.names import decode_uri

# Manifest columns. The names are uppercase in the file header.
MANIFEST_COLUMNS = (
    "content_id",
    "file_name",
    "parent_content_id",
    "extracted_at",
    "copied_at",
    "doc_id",
    "download_required",
    "file_created_at",
    "request_id",
    "dag_run_id",
)

# Column-to-header mappings for the manually maintained CSV files.
COLUMN_METADATA_HEADERS = {
    "column_name": "Column Name",
    "data_type": "Data Type",
    "data_precision": "Precision",
    "data_scale": "Scale",
    "is_primary_key": "Primary Key",
    "is_last_update": "Incremental Key",
}
BULK_REQUEST_HEADERS = {"datastore_name": "DATASTORE_NAME", "module_code": "MODULE"}
REPORT_REQUEST_HEADERS = {
    "source_table_name": "SOURCE_TABLE_NAME",
    "datastore_name": "BIP_REPORT",
    "module_code": "MODULE",
}
SYNONYM_HEADERS = {"synonym_name": "SYNONYM_NAME", "table_name": "TABLE_NAME"}


@dataclass(frozen=True)
class JsonLayout:
    """A JSON document's layout: its entry array, and each field's output column and data type."""

    array: str
    fields: Mapping[str, tuple[str, str]]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields.values()]


STATUS_JSON_LAYOUT = JsonLayout(
    "statuses",
    {
        "name": ("name", "string"),
        "code": ("code", "string"),
        "status": ("status", "string"),
        "errorMessage": ("error_message", "string"),
        "runDate": ("run_date", "string"),
        "connDurationInSec": ("conn_duration_in_sec", "bigint"),
        "metadataDurationInSec": ("metadata_duration_in_sec", "bigint"),
        "queryDurationInSec": ("query_duration_in_sec", "bigint"),
        "readDurationInSec": ("read_duration_in_sec", "bigint"),
        "extractDurationInSec": ("extract_duration_in_sec", "bigint"),
        "uploadDurationInSec": ("upload_duration_in_sec", "bigint"),
        "totalDurationInSec": ("total_duration_in_sec", "bigint"),
        "rowCount": ("row_count", "bigint"),
        "filesCount": ("files_count", "bigint"),
        "filesSize": ("files_size", "bigint"),
        "fileName": ("file_name", "string"),
    },
)
COLUMN_JSON_LAYOUT = JsonLayout(
    "columns",
    {
        "name": ("column_name", "string"),
        "label": ("label", "string"),
        "dataType": ("data_type", "string"),
        "precision": ("data_precision", "int"),
        "scale": ("data_scale", "int"),
        "isPrimaryKey": ("is_primary_key", "boolean"),
        "isLastUpdateDate": ("is_last_update", "boolean"),
    },
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the small files in a folder or glob as rows of ``file_path`` and ``content``."""
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return text_df.select("_metadata.file_path", F.col("value").alias("content"))


def read_support_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of documents, extracting partition values from their paths.

    Each document is stored under ``kind=<kind>``, and under ``run_id=<id>`` or
    ``datastore_name=<name>`` where applicable, for example ``kind=status/run_id=7/extracts.json``.
    """

    def extract_partition_value(name: str) -> Column:
        encoded_value = F.regexp_extract("file_path", f"/{name}=([^/]+)/", 1)
        return F.nullif(decode_uri(encoded_value), F.lit("")).alias(name)

    return read_documents(spark, folder).select(
        "file_path",
        extract_partition_value("kind"),
        extract_partition_value("datastore_name"),
        extract_partition_value("run_id").try_cast("long"),
        "content",
    )


def _passthrough_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "content"]


def _non_empty_records() -> Column:
    return F.array_remove(split_records(F.col("content")), "")


def read_lookup(documents: DataFrame, column_headers: Mapping[str, str]) -> DataFrame:
    """Parse CSV documents by header name into string columns, numbering rows in ``row_no``.

    ``column_headers`` maps each output column to its header name. Empty and missing fields become
    null. Blank lines and a byte-order mark are ignored.
    """
    passthrough_cols = _passthrough_columns(documents)
    records = F.col("_records")
    positions = [
        F.array_position("_header", name).cast("int")
        for name in column_headers.values()
    ]
    data_records = F.slice(records, 2, F.array_size(records))
    return (
        documents.withColumn("_records", _non_empty_records())
        .withColumn("_header", split_fields(F.get(records, 0)))
        .withColumn("_positions", F.array(*positions))
        .select(
            *passthrough_cols,
            "_positions",
            F.posexplode(data_records).alias("_at", "_record"),
        )
        .withColumn("_fields", split_fields(F.col("_record")))
        .select(
            *passthrough_cols,
            (F.col("_at") + 1).alias("row_no"),
            *(
                field_at(F.col("_fields"), F.col("_positions")[index]).alias(name)
                for index, name in enumerate(column_headers)
            ),
        )
    )


def read_header_names(documents: DataFrame) -> DataFrame:
    """Return one row per ``header_name`` in each CSV document."""
    header_name = F.explode(split_fields(F.get(_non_empty_records(), 0))).alias(
        "header_name"
    )
    headers_df = documents.select(*_passthrough_columns(documents), header_name)
    return headers_df.withColumn("header_name", field_text(F.col("header_name")))


def read_manifests(documents: DataFrame) -> DataFrame:
    """Parse manifests into one row per listed file, with all fields as strings."""
    return read_lookup(documents, {name: name.upper() for name in MANIFEST_COLUMNS})


def read_column_metadata_csv(documents: DataFrame) -> DataFrame:
    """Parse column metadata CSVs into the same schema as :func:`read_column_metadata_json`."""

    def parse_int(name: str) -> Column:
        return F.when(F.col(name).rlike(r"\A-?\d{1,9}\z"), F.col(name).try_cast("int"))

    typed_cols = {
        "data_precision": parse_int("data_precision"),
        "data_scale": parse_int("data_scale"),
        "is_primary_key": yes_no_flag(F.col("is_primary_key")),
        "is_last_update": yes_no_flag(F.col("is_last_update")),
    }
    metadata_df = read_lookup(documents, COLUMN_METADATA_HEADERS)
    return metadata_df.withColumnRenamed("row_no", "ordinal").withColumns(typed_cols)


def parse_json_entries(layout: JsonLayout) -> Column:
    """Parse a JSON document's entries, or return null if it is not one valid ``layout`` object.

    Spark's parser ignores trailing content and coerces any value to a string. To detect both, the
    document is wrapped in an object with an end marker that must be reached, and string fields
    are parsed as variants, which preserve the original JSON type.
    """
    string_fields = [
        name for name, (_, data_type) in layout.fields.items() if data_type == "string"
    ]
    entry_ddl = ", ".join(
        f"`{name}`: {'variant' if name in string_fields else data_type}"
        for name, (_, data_type) in layout.fields.items()
    )
    document_ddl = f"struct<`{layout.array}`: array<struct<{entry_ddl}>>>"
    schema = f"documents array<{document_ddl}>, ended boolean, damage string"
    wrapped_json = F.concat(
        F.lit('{"documents": ['), "content", F.lit('], "ended": true}')
    )

    def is_valid_entry(parsed_entry: Column) -> Column:
        is_valid = parsed_entry.isNotNull()
        for value in (parsed_entry[name] for name in string_fields):
            is_valid &= value.isNull() | F.schema_of_variant(value).isin(
                "STRING", "VOID"
            )
        return is_valid

    def get_entries_if_valid(parsed: Column) -> Column:
        entries = F.get(parsed["documents"], 0)[layout.array]
        is_well_formed = parsed["ended"] & parsed["damage"].isNull()
        is_single_object = F.array_size(parsed["documents"]) == 1
        return F.when(
            is_well_formed & is_single_object & F.forall(entries, is_valid_entry),
            entries,
        )

    return let(
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), get_entries_if_valid
    )


def read_json_entries(
    documents: DataFrame, layout: JsonLayout, ordinal_col: str
) -> DataFrame:
    """Return one row per entry in each valid document, numbered from 1."""
    passthrough_cols = _passthrough_columns(documents)
    entries_df = documents.select(
        *passthrough_cols,
        F.posexplode(parse_json_entries(layout)).alias("_at", "_entry"),
    )
    value_cols = [
        F.col("_entry")[field].cast(data_type).alias(name)
        for field, (name, data_type) in layout.fields.items()
    ]
    return entries_df.select(
        *passthrough_cols, (F.col("_at") + 1).alias(ordinal_col), *value_cols
    )


def unreadable_documents(documents: DataFrame, layout: JsonLayout) -> DataFrame:
    """Return documents that fail to parse due to truncation, invalid JSON or a type mismatch."""
    return documents.filter(parse_json_entries(layout).isNull())


def flatten_status_json(documents: DataFrame) -> DataFrame:
    """Flatten status documents into one row per reported extract."""
    return read_json_entries(documents, STATUS_JSON_LAYOUT, "entry_no")


def read_column_metadata_json(documents: DataFrame) -> DataFrame:
    """Parse the source system's saved datastore metadata into one row per column."""
    return read_json_entries(documents, COLUMN_JSON_LAYOUT, "ordinal").drop("label")


def get_latest_metadata_documents(documents: DataFrame) -> DataFrame:
    """Return the valid metadata document with the greatest ``file_path`` for each datastore."""
    valid_df = documents.filter(
        F.col("datastore_name").isNotNull()
        & parse_json_entries(COLUMN_JSON_LAYOUT).isNotNull()
    )
    return valid_df.groupBy("datastore_name").agg(
        F.max_by("content", "file_path").alias("content")
    )
