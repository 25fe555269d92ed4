"""Validate the raw records of landed files and parse them into typed columns.

Records are rows of ``record_id``, ``run_id``, ``landed_at``, ``file_name``, ``record_no`` and
``record_text``. These functions take the output of :func:`instep.operators.routing.route_files`,
so a single scan covers all tables and large files are split across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.functions.binding import let
from instep.functions.csv_text import (
    field_at,
    has_valid_quoting,
    split_fields,
    strip_bom,
)
from instep.functions.keys import KEY_SEPARATOR, normalize_key
from instep.functions.types import (
    STORED_TYPES,
    is_valid_for_type_name,
    to_canonical_string,
    parse_field,
    read_text,
)
from instep.model import DATA, FILE_NAME, INSERT_TIME, LOAD_ID, RECORD_ID, RUN_ID
from instep.operators.lookups import join_lookup
from instep.operators.routing import FILE_KEYS, is_data_record

RECORD_COLUMNS = (
    "record_id",
    "run_id",
    "landed_at",
    "file_name",
    "record_no",
    "record_text",
)

# Record-level rejection reasons, in the order they are checked.
QUOTING = "QUOTING"
FIELD_COUNT = "FIELD_COUNT"
TYPE = "TYPE"
# File-level rejection reason, independent of the file's contents.
NO_SCHEMA = "NO_SCHEMA"
# Part of the file is missing, or stray quotes merged records into one that may look valid.
RECORD_COUNT = "RECORD_COUNT"

# Optional record column holding the expected number of data records in the file.
EXPECTED_COUNT = "promised_count"


def validate_records(routed: DataFrame) -> DataFrame:
    """Add the ``reason`` a record would fail its table's typed load, or null if it is valid.

    ``column_name`` is the first column that fails type validation. All records of an undeployed
    table get ``NO_SCHEMA``; otherwise headers and files that match no table get a null reason.

    A single match against the layout's regex accepts a valid record; only the rest are parsed.
    """

    def build_error(reason: str, column_name: Column | None = None) -> Column:
        name = F.lit(None).cast("string") if column_name is None else column_name
        return F.struct(F.lit(reason).alias("reason"), name.alias("column_name"))

    def build_type_error(position: Column) -> Column:
        return F.when(
            position > 0,
            build_error(TYPE, F.get("column_names", position.cast("int") - 1)),
        )

    def validate_fields(fields: Column) -> Column:
        valid_flags = F.zip_with(
            fields,
            "column_types",
            lambda text, name: (text == "") | is_valid_for_type_name(text, name),
        )
        has_count_mismatch = F.array_size(fields) != F.array_size("column_types")
        return F.when(has_count_mismatch, build_error(FIELD_COUNT)).otherwise(
            let(F.array_position(valid_flags, False), build_type_error)
        )

    text = F.col("record_text")
    error = (
        F.when(F.col("table_id").isNull(), None)
        .when(F.col("column_types").isNull(), build_error(NO_SCHEMA))
        .when(
            ~is_data_record() | (F.regexp_instr(text, F.col("sound_record")) == 1), None
        )
        .when(~has_valid_quoting(text), build_error(QUOTING))
        .otherwise(let(split_fields(text), validate_fields))
    )
    return routed.withColumn("_verdict", error).select(*routed.columns, "_verdict.*")


def bad_records(validated: DataFrame) -> DataFrame:
    """Return data records that fail record-level validation, with their raw text and reason."""
    malformed = validated.filter(F.col("reason").isin(QUOTING, FIELD_COUNT, TYPE))
    return malformed.select(*RECORD_COLUMNS, "table_id", "reason", "column_name")


def summarize_file_validation(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per file, including any ``extra_cols``, which must be constant per file.

    ``reason`` concatenates the file's record errors and any count mismatch; null means valid.
    """
    count = F.count_if(is_data_record())
    reasons = [F.sort_array(F.collect_set("reason"))]
    if EXPECTED_COUNT in validated.columns:
        reasons.append(F.when(F.max(EXPECTED_COUNT) != count, RECORD_COUNT))
    return validated.groupBy(
        *FILE_KEYS, "table_id", "feed", "file_kind", *extra_cols
    ).agg(
        count.alias("record_count"),
        F.nullif(F.concat_ws(",", *reasons), F.lit("")).alias("reason"),
    )


def sound_records(routed: DataFrame) -> DataFrame:
    """Return the data records of data files that pass validation."""
    records = routed.filter(F.col("file_kind") == DATA)
    invalid_files = (
        summarize_file_validation(validate_records(records))
        .filter(F.col("reason").isNotNull())
        .select(*FILE_KEYS)
    )
    return join_lookup(
        records.filter(is_data_record()), invalid_files, FILE_KEYS, "left_anti"
    )


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid data records for staging, mapping fields to ``schema`` columns by position.

    Records validated before a column was added to or dropped from the table fail the job.
    """
    fields = F.col("_fields")
    error_message = F.concat(
        "file_name", F.lit(f" does not have {len(schema)} columns")
    )
    checked = F.when(F.size(fields) == len(schema), fields).otherwise(
        F.raise_error(error_message)
    )
    with_fields = records.withColumn("_fields", split_fields(F.col("record_text")))
    return with_fields.withColumn("_fields", checked).select(
        *(
            parse_field(field_at(fields, position), field).alias(field.name)
            for position, field in enumerate(schema, start=1)
        ),
        F.col("record_id").alias(RECORD_ID),
        F.col("run_id").alias(RUN_ID),
        F.col("file_name").alias(FILE_NAME),
        F.col("landed_at").alias(INSERT_TIME),
        *([LOAD_ID] if LOAD_ID in records.columns else []),
    )


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return the ``header`` text of each file that has one."""
    header = F.min_by(strip_bom(F.col("record_text")), "record_id")
    return (
        records.filter(~is_data_record())
        .groupBy(*FILE_KEYS)
        .agg(header.alias("header"))
    )


def detect_header_drift(routed_headers: DataFrame) -> DataFrame:
    """Find data files whose header differs from the deployed columns, ignoring case.

    Fields are mapped by position, so such a file may silently load values into the wrong columns.
    """
    actual = F.col("sent")
    expected = F.col("deployed")
    normalized = routed_headers.filter(F.col("file_kind") == DATA).withColumns(
        {
            "sent": F.split(F.upper("header"), ","),
            "deployed": F.transform("column_names", lambda name: F.upper(name)),
        }
    )
    missing = F.filter(expected, lambda name: ~F.array_contains(actual, name))
    extra = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    has_same_columns = F.array_size(F.concat(missing, extra)) == 0
    return normalized.filter(actual != expected).select(
        *FILE_KEYS,
        "table_id",
        F.when(has_same_columns, "ORDER").otherwise("COLUMNS").alias("drift"),
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(extra, ",").alias("extra_columns"),
    )


def parse_by_header(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse records into a common set of string columns using each file's header.

    ``columns`` maps each output column to its header name; columns missing from a file are null.
    Records with invalid quoting or a field count that differs from their header's are dropped.
    """
    names = split_fields(F.upper("header"))
    positions = [
        F.array_position(names, name.upper()).cast("int") for name in columns.values()
    ]
    layouts = extract_file_headers(records).select(
        *FILE_KEYS,
        F.array_size(names).alias("_width"),
        F.array(*positions).alias("_positions"),
    )
    text = F.col("record_text")
    fields = F.col("_fields")
    return (
        join_lookup(
            records.filter(is_data_record() & has_valid_quoting(text)),
            layouts,
            FILE_KEYS,
        )
        .withColumn("_fields", split_fields(text))
        .filter(F.array_size(fields) == F.col("_width"))
        .select(
            "record_id",
            *(
                field_at(fields, F.col("_positions")[i]).alias(n)
                for i, n in enumerate(columns)
            ),
        )
    )


def count_integration_id_collisions(valid_records: DataFrame) -> DataFrame:
    """Count the distinct keys and the records that map to each integration ID, per table."""

    def canonicalize_key_part(position: Column) -> Column:
        text = field_at(F.col("_fields"), position)
        type_name = F.get("column_types", position - 1)
        canonical = F.when(type_name.isNull(), text)
        for name, data_type in STORED_TYPES.items():
            value = normalize_key(read_text(text, data_type), data_type)
            canonical = canonical.when(
                type_name == name, to_canonical_string(value, data_type)
            )
        return F.coalesce(canonical.otherwise(text), F.lit(""))

    keys = (
        valid_records.filter(F.col("key_positions").isNotNull())
        .withColumn("_fields", split_fields(F.col("record_text")))
        .groupBy(
            "table_id", F.transform("key_positions", canonicalize_key_part).alias("key")
        )
        .count()
    )
    return keys.groupBy(
        "table_id", F.array_join("key", KEY_SEPARATOR).alias("integration_id")
    ).agg(
        F.count("*").alias("key_count"),
        F.sum("count").alias("record_count"),
        (F.count("*") > 1).alias("collides"),
    )
