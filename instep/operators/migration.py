"""Migrate rows between schemas and find values that cannot be converted."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from instep.functions.names import column
from instep.functions.types import to_canonical_string, try_convert
from instep.operators.layers import conform_columns


@dataclass(frozen=True)
class SchemaChanges:
    """Differences between two schemas. ``retyped`` maps old column names to their new types."""

    added: tuple[str, ...]
    dropped: tuple[str, ...]
    retyped: Mapping[str, DataType]
    identical: bool


class SchemaMigrationError(ValueError):
    """Raised when a type change would lose data. ``values`` holds all unconvertible values."""

    def __init__(self, message: str, values: DataFrame):
        super().__init__(message)
        self.values = values


def diff_schemas(old_schema: StructType, new_schema: StructType) -> SchemaChanges:
    """Compare schemas by case-insensitive column name. Column order only affects ``identical``."""
    old_fields = {field.name.lower(): field for field in old_schema}
    new_fields = {field.name.lower(): field for field in new_schema}
    return SchemaChanges(
        added=tuple(
            field.name for name, field in new_fields.items() if name not in old_fields
        ),
        dropped=tuple(
            field.name for name, field in old_fields.items() if name not in new_fields
        ),
        retyped={
            old_fields[name].name: new_fields[name].dataType
            for name in sorted(old_fields.keys() & new_fields.keys())
            if old_fields[name].dataType.simpleString()
            != new_fields[name].dataType.simpleString()
        },
        identical=old_schema.simpleString() == new_schema.simpleString(),
    )


def migrate_schema(
    df: DataFrame,
    new_schema: StructType,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Convert, drop and add columns to match ``new_schema``; new ones get their default or null.

    Type changes are validated first, which is much cheaper than a rewrite that fails near the
    end. Raises :class:`SchemaMigrationError` if any value cannot be converted.
    """
    if diff_schemas(df.schema, new_schema).retyped:
        unconvertible = find_unconvertible_values(df, new_schema, aggregates)
        example = unconvertible.first()
        if example is not None:
            message = (
                f"{example.column_name} holds {example.value!r}, which does not convert"
            )
            raise SchemaMigrationError(message, unconvertible)
    return conform_columns(df, new_schema)


def find_unconvertible_values(
    df: DataFrame,
    new_schema: StructType,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each ``value`` that cannot be converted to its new type, with its ``row_count``.

    Only columns whose type changed are read, in a single scan. Additional ``aggregates`` are
    computed over the rows containing each value, to help locate them.
    """
    failures = []
    for name, new_type in diff_schemas(df.schema, new_schema).retyped.items():
        value = column(name)
        old_type = df.schema[name].dataType
        is_unconvertible = (
            value.isNotNull() & try_convert(value, old_type, new_type).isNull()
        )
        failure = F.struct(
            F.lit(name).alias("column_name"),
            to_canonical_string(value, old_type).alias("value"),
        )
        failures.append(F.when(is_unconvertible, failure))
    failure_array = F.array(*failures).cast(
        "array<struct<column_name: string, value: string>>"
    )
    return (
        df.withColumn("_failure", F.explode(failure_array))
        .filter(F.col("_failure").isNotNull())
        .groupBy("_failure.column_name", "_failure.value")
        .agg(
            F.count("*").alias("row_count"),
            *(expr.alias(name) for name, expr in (aggregates or {}).items()),
        )
    )
