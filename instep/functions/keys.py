"""Normalize merge keys for row matching and serialize them as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from instep.functions.names import column
from instep.functions.types import BIGNUMERIC, to_canonical_string

KEY_SEPARATOR = "~"


def normalize_key(value: Column, data_type: DataType) -> Column:
    """Normalize a single key column for comparison.

    The source uses null interchangeably with 0 or an empty string in keys. In BIGNUMERIC, date
    and timestamp columns, null remains a distinct value.
    """
    if isinstance(data_type, StringType):
        return F.coalesce(value, F.lit(""))
    if isinstance(data_type, NumericType) and data_type != BIGNUMERIC:
        return F.coalesce(value, F.lit(0).cast(data_type))
    return value


def normalize_key_parts(
    schema: StructType, keys: Sequence[str], row: Column | None = None
) -> dict[str, Column]:
    """Map reserved aliases to normalized key parts, read from columns or a ``row`` struct.

    Rows are grouped and joined on these parts, never on the integration id, where distinct
    keys can collide.
    """
    if not keys:
        raise ValueError("a table without key columns cannot be merged")
    get_column = column if row is None else row.getField
    return {
        f"_key_{position}": normalize_key(get_column(name), schema[name].dataType)
        for position, name in enumerate(keys)
    }


def key_columns(
    schema: StructType, keys: Sequence[str], row: Column | None = None
) -> list[Column]:
    """Return :func:`normalize_key_parts` as aliased columns for ``select`` or ``groupBy``."""
    return [
        part.alias(name)
        for name, part in normalize_key_parts(schema, keys, row).items()
    ]


def integration_id(schema: StructType, keys: Sequence[str]) -> Column:
    """Build a row's warehouse id by concatenating its normalized key parts with ``~``."""
    parts = zip(normalize_key_parts(schema, keys).values(), keys)
    string_cols = [
        F.coalesce(to_canonical_string(part, schema[name].dataType), F.lit(""))
        for part, name in parts
    ]
    return F.concat_ws(KEY_SEPARATOR, *string_cols)


def row_text(schema: StructType, separator: str = "|") -> Column:
    """Serialize a row as a delimited string, so tables with different schemas can be compared."""
    string_cols = [
        F.coalesce(to_canonical_string(column(f.name), f.dataType), F.lit(""))
        for f in schema
    ]
    return F.concat_ws(separator, *string_cols)
