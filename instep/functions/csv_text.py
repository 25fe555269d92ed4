"""Parse and validate CSV text stored in a column.

Spark's CSV reader needs one schema per scan and silently repairs broken quoting. These
expressions validate records from many tables in a single scan and detect malformed records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers and atomic groups keep matching linear and stack-safe on long records.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf',"?+((?<="){_QUOTED_TEXT}|[^,]*+)'
_RECORD_WITH_LINE_END = (
    rf'(?!\z)((?:(?<![^,\n])"{_QUOTED_TEXT}"|[^"\r\n]++|"|\r(?!\n))*+)(?:\r?\n|\z)'
)


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def split_records(content: Column) -> Column:
    """Split file content into records without line terminators, preserving quoted line breaks."""
    return F.regexp_extract_all(strip_bom(content), F.lit(_RECORD_WITH_LINE_END), 1)


def has_valid_quoting(record: Column) -> Column:
    """Check that every field either has no quotes or is fully quoted with inner quotes doubled."""
    return record.rlike(_RECORD)


def build_record_pattern(field_patterns: Sequence[str | None]) -> str:
    """Build a regex for a correctly quoted record whose fields are empty or match their patterns.

    ``None`` matches any text. An empty list matches nothing, as records have at least one field.
    """
    fields = [
        rf'(?>"(?:{pattern})?"|(?:{pattern})?)' if pattern else _FIELD
        for pattern in field_patterns
    ]
    return rf"\A{','.join(fields)}\z" if fields else "(?!)"


def split_fields(record: Column) -> Column:
    """Split a record into fields without their outer quotes. Read them with :func:`field_at`."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in an element of :func:`split_fields`; empty fields become null."""
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))


def field_at(fields: Column, position: Column | int) -> Column:
    """Return the field value at a 1-based position, or null if it is 0 or out of range."""
    return field_text(F.get(fields, position - 1))
