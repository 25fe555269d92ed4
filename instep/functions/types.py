"""Source-to-storage type mappings, type validation and value conversion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    TimestampType,
)

from instep.functions.times import utc_date, utc_midnight, format_utc_timestamp

NUMERIC = DecimalType(38, 9)
BIGNUMERIC = DecimalType(38, 18)

# Maps deployed schema type names to Spark types.
STORED_TYPES: Mapping[str, DataType] = {
    "STRING": StringType(),
    "NUMERIC": NUMERIC,
    "BIGNUMERIC": BIGNUMERIC,
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}

# A number with up to 38 digits on each side of the decimal point. No Spark type fits it, so it is
# stored as a normalized string (equal numbers compare equal) and tagged in the column metadata.
WIDE_NUMBER = "WIDENUMERIC"
WIDE_NUMBER_PATTERN = r"-?\d{1,38}(?:\.\d{1,38})?"

# Maps bulk datastore source types to stored types.
BULK_TYPES = {
    "VARCHAR": "STRING",
    "CLOB": "STRING",
    "BINARY": "STRING",
    "NUMERIC": "NUMERIC",
    "FLOAT": "NUMERIC",
    "DATE": "DATE",
    "TIMESTAMP": "TIMESTAMP",
}
# The scale that the source reports for a number with no fixed scale.
FLOATING_SCALE = -127

# Maps report source types to stored types. A DATE in the source database has a time component.
REPORT_TYPES = {
    "VARCHAR": "STRING",
    "VARCHAR2": "STRING",
    "CLOB": "STRING",
    "BINARY": "STRING",
    "ROWID": "STRING",
    "NUMBER": "NUMERIC",
    "NUMERIC": "NUMERIC",
    "FLOAT": "NUMERIC",
    "DATE": "TIMESTAMP",
    "TIMESTAMP": "TIMESTAMP",
    "TIMESTAMP(6)": "TIMESTAMP",
}
# Types of the columns that every report generates, keyed by column name.
REPORT_COLUMN_TYPES = {"RUN_DATE": "TIMESTAMP", "KEY": "STRING"}

# Fallback for columns with no source type.
DEFAULT_SOURCE_TYPE = "VARCHAR"

# Patterns for a valid calendar date (years 1 to 9999) and a valid time of day.
_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
DATE_PATTERN = rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29)"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"


def to_spark_type(type_name: str | None) -> DataType:
    """Return the Spark type for a deployed schema type name, defaulting to string."""
    return STORED_TYPES.get(type_name, StringType())


def to_struct_field(name: str, type_name: str | None) -> StructField:
    """Build a field for a deployed schema, tagging wide numbers in its metadata."""
    metadata = {WIDE_NUMBER: True} if type_name == WIDE_NUMBER else {}
    return StructField(name, to_spark_type(type_name), metadata=metadata)


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    map_col = F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))
    return F.try_element_at(map_col, key)


def bulk_column_type(data_type: Column, scale: Column) -> Column:
    """Return the stored type of a bulk column, or null if its source type is unsupported."""
    has_floating_scale = (data_type == "NUMERIC") & (scale == FLOATING_SCALE)
    return F.when(has_floating_scale, "BIGNUMERIC").otherwise(
        _map_lookup(BULK_TYPES, F.coalesce(data_type, F.lit(DEFAULT_SOURCE_TYPE)))
    )


def report_column_type(name: Column, data_type: Column) -> Column:
    """Return the stored type of a report column, or null if its source type is unsupported."""
    return F.coalesce(
        _map_lookup(REPORT_COLUMN_TYPES, name),
        _map_lookup(REPORT_TYPES, F.coalesce(data_type, F.lit(DEFAULT_SOURCE_TYPE))),
    )


def read_text(text: Column, data_type: DataType) -> Column:
    """Cast an already validated string to the given type. Timestamps are parsed as UTC."""
    if isinstance(data_type, TimestampType):
        text = F.concat(text, F.lit("Z"))
    return text.try_cast(data_type)


def parse_field(text: Column, field: StructField) -> Column:
    """Parse a field's value with :func:`read_text`, or normalize it if it is a wide number."""
    if WIDE_NUMBER in field.metadata:
        return normalize_number_string(text)
    return read_text(text, field.dataType)


def normalize_number_string(text: Column) -> Column:
    """Strip redundant leading and trailing zeros from a decimal string, and convert -0 to 0."""
    trimmed = F.when(
        text.contains("."), F.regexp_replace(text, r"\.?0+\z", "")
    ).otherwise(text)
    trimmed = F.regexp_replace(trimmed, r"\A(-?)0+(?=\d)", "$1")
    return F.regexp_replace(trimmed, r"\A-0\z", "0")


def get_pattern_for_type_name(type_name: str | None) -> str | None:
    """Like :func:`get_pattern_for_type`, but for a deployed schema type name."""
    return (
        WIDE_NUMBER_PATTERN
        if type_name == WIDE_NUMBER
        else get_pattern_for_type(to_spark_type(type_name))
    )


def get_pattern_for_type(data_type: DataType) -> str | None:
    """Return the regex for a decimal, date or timestamp string, or ``None`` for other types."""
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        integer_pattern = rf"\d{{1,{integer_digits}}}" if integer_digits else "0"
        return f"-?{integer_pattern}" + (
            rf"(?:\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    if isinstance(data_type, DateType):
        return DATE_PATTERN
    if isinstance(data_type, TimestampType):
        return f"{DATE_PATTERN} {TIME_PATTERN}"
    return None


def is_valid_for_type(text: Column, data_type: DataType) -> Column:
    """Check whether a string exactly represents a value of the given type.

    This is stricter than a cast, which would trim spaces, drop digits or accept partial dates.
    """
    pattern = get_pattern_for_type(data_type)
    return (
        text.rlike(rf"\A{pattern}\z")
        if pattern
        else read_text(text, data_type).isNotNull()
    )


def is_wide_number(text: Column) -> Column:
    return text.rlike(rf"\A{WIDE_NUMBER_PATTERN}\z")


def is_valid_for_type_name(text: Column, type_name: Column) -> Column:
    """Like :func:`is_valid_for_type`, but with the stored type name given per row."""
    is_valid = F.when(type_name == WIDE_NUMBER, is_wide_number(text)).otherwise(True)
    for name, data_type in STORED_TYPES.items():
        is_valid = F.when(
            type_name == name, is_valid_for_type(text, data_type)
        ).otherwise(is_valid)
    return is_valid


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Format a value canonically: decimals without trailing zeros, timestamps in UTC."""
    if isinstance(data_type, TimestampType):
        return format_utc_timestamp(value)
    text = value.try_cast("string")
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    return text


def try_convert(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Convert a value to another type, returning null if that type cannot represent it."""
    if from_type == to_type:
        return value
    if isinstance(to_type, StringType):
        return to_canonical_string(value, from_type)
    if isinstance(from_type, StringType):
        return F.when(is_valid_for_type(value, to_type), read_text(value, to_type))
    if isinstance(from_type, TimestampType) and isinstance(to_type, DateType):
        return utc_date(value)
    if isinstance(from_type, DateType) and isinstance(to_type, TimestampType):
        return utc_midnight(value)
    converted = value.try_cast(to_type)
    if isinstance(from_type, DecimalType):
        # Casting to a smaller scale rounds silently, so check that the value round-trips.
        return F.when(converted.try_cast(from_type) == value, converted)
    return converted


def cast_if_changed(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Convert a value only if the types differ, failing the job if it cannot be converted."""
    if from_type == to_type:
        return value
    error_message = F.concat(
        F.lit("'"),
        to_canonical_string(value, from_type),
        F.lit(f"' does not convert to {to_type.simpleString()}"),
    )
    converted = F.coalesce(
        try_convert(value, from_type, to_type), F.raise_error(error_message)
    )
    return F.when(value.isNotNull(), converted)


def exact_difference(minuend: Column, subtrahend: Column) -> Column:
    """Subtract two NUMERIC amounts without losing precision.

    At maximum precision Spark would lose the last decimal place, so this uses unscaled values.
    """

    def to_unscaled(amount: Column) -> Column:
        digits = F.replace(amount.cast(NUMERIC).try_cast("string"), F.lit("."))
        return digits.cast(DecimalType(NUMERIC.precision, 0))

    unscaled_diff = (to_unscaled(minuend) - to_unscaled(subtrahend)).cast("string")
    return F.concat(unscaled_diff, F.lit(f"E-{NUMERIC.scale}")).cast(NUMERIC)
