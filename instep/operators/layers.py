"""Projections that conform DataFrames to the schema of a layer table or view."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from instep.functions.names import column, quoted
from instep.functions.times import utc_date
from instep.functions.types import cast_if_changed
from instep.model import (
    DAG_RUN_ID,
    DEFAULT,
    FIRST_RUN_ID,
    INSERT_DAY,
    INSERT_TIME,
    LOAD_ID,
    RUN_ID,
    UPDATE_DAY,
    UPDATE_TIME,
    Layer,
    TableSpec,
)


class SchemaMismatchError(ValueError):
    """Raised when rows do not match a stored table's schema. The table must be migrated first."""


def default_value(field: StructField) -> Column:
    """Return a column's declared default, or null if it has none."""
    return F.expr(field.metadata.get(DEFAULT, "NULL")).cast(field.dataType)


def conform_columns(
    df: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Conform a DataFrame to a schema, matching column names case-insensitively.

    Missing columns get their default or null. Extra columns are dropped and mismatched types are
    cast, unless ``strict`` is set, in which case either raises :class:`SchemaMismatchError`.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    unmatched = {field.name.lower(): field for field in df.schema}
    projection, type_mismatches = [], []
    for field in schema:
        input_field = unmatched.pop(field.name.lower(), None)
        if input_field is None:
            projection.append(default_value(field).alias(field.name))
        elif input_field.dataType.simpleString() != field.dataType.simpleString():
            type_mismatches.append(input_field)
            converted = cast_if_changed(
                column(input_field.name), input_field.dataType, field.dataType
            )
            projection.append(converted.alias(field.name))
        elif input_field.name != field.name:
            projection.append(column(input_field.name).alias(field.name))
        else:
            projection.append(quoted(input_field.name))
    if strict and (type_mismatches or unmatched):
        details = ", ".join(
            field.simpleString() for field in [*type_mismatches, *unmatched.values()]
        )
        raise SchemaMismatchError(f"the table has no column {details}")
    return df.select(*projection)


def union_with_defaults(
    dfs: Iterable[DataFrame], schema: StructType | None = None
) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with the schema default or null."""
    if schema is not None:
        dfs = [conform_columns(df, schema) for df in dfs]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_audit_columns(delivered: DataFrame, spec: TableSpec, layer: Layer) -> DataFrame:
    """Conform delivered rows to a layer, deriving audit columns from their run id and load time.

    The system clock is never used, so reloading the same rows produces the same table.
    """
    audit_columns = {
        LOAD_ID: F.col(RUN_ID).cast("string"),
        FIRST_RUN_ID: F.col(RUN_ID),
        DAG_RUN_ID: F.col(RUN_ID).cast("string"),
        UPDATE_TIME: F.col(INSERT_TIME),
        INSERT_DAY: utc_date(INSERT_TIME),
        UPDATE_DAY: utc_date(INSERT_TIME),
    }
    schema = spec.layer_schema(layer)
    missing_names = set(schema.names) - set(delivered.columns)
    new_columns = {
        name: value for name, value in audit_columns.items() if name in missing_names
    }
    return conform_columns(delivered.withColumns(new_columns), schema)


def select_key_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the key columns without normalizing their values."""
    return df.select(*map(quoted, dict.fromkeys(spec.keys)))


def rename_view_columns(
    current: DataFrame, column_names: Mapping[str, str]
) -> DataFrame:
    """Rename columns simultaneously. Audit columns and soft-deleted rows pass through."""
    return current.toDF(*(column_names.get(name, name) for name in current.columns))
