"""Data model for replicated tables: layers, audit columns, keys and delta windows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from enum import Enum

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Registry codes for the two extract types.
BULK = "BICC"
REPORT = "BIP"

# A landed file contains either changed rows or a snapshot of all keys still in the source.
DATA = "DATA"
KEYS = "KEYS"

# Audit columns. The prefix avoids collisions with source columns.
RECORD_ID = "_metadata_record_id"
RUN_ID = "_metadata_run_id"
FIRST_RUN_ID = "_metadata_first_run_id"
DAG_RUN_ID = "_metadata_dag_run_id"
LOAD_ID = "_metadata_load_id"
FILE_NAME = "_metadata_file_name"
INSERT_TIME = "_metadata_insert_time"
UPDATE_TIME = "_metadata_update_time"
INSERT_DAY = "_metadata_insert_day"
UPDATE_DAY = "_metadata_update_day"
DELETED = "_metadata_deleted"
REASON = "_metadata_reason"

# Field metadata key for a column's default value, given as a SQL expression.
DEFAULT = "default"

AUDIT_FIELDS = StructType(
    [
        StructField(RECORD_ID, LongType()),
        StructField(RUN_ID, LongType()),
        StructField(FIRST_RUN_ID, LongType()),
        StructField(DAG_RUN_ID, StringType()),
        StructField(LOAD_ID, StringType()),
        StructField(FILE_NAME, StringType()),
        StructField(
            INSERT_TIME, TimestampType(), metadata={DEFAULT: "current_timestamp()"}
        ),
        StructField(UPDATE_TIME, TimestampType()),
        StructField(INSERT_DAY, DateType()),
        StructField(UPDATE_DAY, DateType()),
        StructField(DELETED, StringType(), metadata={DEFAULT: "'N'"}),
    ]
)


class Layer(Enum):
    """The four storage layers of a source table, each with its audit and partition columns.

    ``STAGE`` holds the rows of the current load, ``KEY_STAGE`` the latest full key snapshot,
    ``HISTORY`` every version ever ingested and ``CURRENT`` one row per key.
    """

    STAGE = ("STG_", (RECORD_ID, RUN_ID, FILE_NAME, INSERT_TIME, LOAD_ID), ())
    KEY_STAGE = ("STG_DEL_", (RUN_ID, INSERT_TIME), ())
    HISTORY = (
        "DL_",
        (RECORD_ID, RUN_ID, FILE_NAME, INSERT_TIME, DELETED, DAG_RUN_ID),
        (INSERT_DAY, LOAD_ID),
    )
    CURRENT = (
        "",
        (
            RECORD_ID,
            RUN_ID,
            FIRST_RUN_ID,
            INSERT_TIME,
            UPDATE_TIME,
            DELETED,
            DAG_RUN_ID,
        ),
        (UPDATE_DAY,),
    )

    def __init__(
        self, prefix: str, audit_columns: tuple[str, ...], partition_by: tuple[str, ...]
    ):
        self.prefix = prefix
        self.audit_columns = audit_columns
        self.partition_by = partition_by


# The registry column that holds each layer's table name.
LAYER_NAME_COLUMNS = {
    Layer.CURRENT: "raw_table_name",
    Layer.STAGE: "stg_table_name",
    Layer.HISTORY: "hist_table_name",
    Layer.KEY_STAGE: "stg_del_table_name",
}


@dataclass(frozen=True)
class TableSpec:
    """Schema and load configuration for one source table.

    ``columns`` are the source columns in file order. ``keys`` is empty for a table that cannot be
    merged, and ``order_by`` is the optional column that determines which version of a row is newer.
    Registered tables also have a ``table_id``, a ``feed`` that identifies their landed files and an
    optional warehouse table name.
    """

    name: str
    columns: StructType
    keys: tuple[str, ...] = ()
    order_by: str | None = None
    module: str = "MAIN"
    source_type: str = BULK
    table_id: str | None = None
    feed: str | None = None
    layer_names: Mapping[Layer, str] = field(default_factory=dict)
    warehouse_name: str | None = None

    @property
    def key_file_columns(self) -> StructType:
        """The key file schema: only key columns for a bulk table, all columns for a report."""
        if self.source_type == BULK:
            return StructType(
                [column for column in self.columns if column.name in self.keys]
            )
        return self.columns

    @property
    def run_order(self) -> tuple[str, ...]:
        """Sort columns for a key's versions within one run; the highest takes precedence."""
        return (self.order_by, RECORD_ID) if self.order_by else (RECORD_ID,)

    @property
    def delivery_order(self) -> tuple[str, ...]:
        """Sort columns for a key's versions that prefer the later run, even with older data."""
        return (RUN_ID, *self.run_order)

    @property
    def recency_order(self) -> tuple[str, ...]:
        """Sort columns for a key's versions that prefer newer data, regardless of arrival order."""
        return (
            (self.order_by, RUN_ID, RECORD_ID) if self.order_by else self.delivery_order
        )

    def narrowed(self, *names: str) -> TableSpec:
        """Return a copy with only the key columns, the ordering column and the given columns.

        A merge operates on whole rows, so Spark cannot prune columns that are unused downstream.
        """
        selected = {*self.keys, self.order_by, *names}
        return replace(
            self, columns=StructType([c for c in self.columns if c.name in selected])
        )

    def layer_name(self, layer: Layer) -> str:
        return self.layer_names.get(layer, layer.prefix + self.name)

    def layer_schema(self, layer: Layer) -> StructType:
        source_fields = (
            self.key_file_columns if layer is Layer.KEY_STAGE else self.columns
        )
        audit_fields = [
            AUDIT_FIELDS[name] for name in layer.audit_columns + layer.partition_by
        ]
        return StructType([*source_fields, *audit_fields])


@dataclass(frozen=True)
class DeltaWindow:
    """The time range of changes to process, from ``start`` (exclusive) to ``end`` (inclusive).

    A missing bound is unbounded. An ``adhoc`` window is a replay and never advances the watermark.
    """

    run_id: int
    start: datetime | None = None
    end: datetime | None = None
    adhoc: bool = False

    @property
    def stamp(self) -> datetime:
        """The timestamp for written rows: ``end``, or now for a replay or open-ended window."""
        return (
            datetime.now(timezone.utc) if self.adhoc or self.end is None else self.end
        )


class SyncMode(Enum):
    """How a table is synced downstream."""

    INCREMENTAL = "merge the rows changed in the window"
    FULL = "replace the target"
    SNAPSHOT = "keep a whole copy per date"


def make_run_id(start: datetime) -> int:
    """Build a run id from the start time in UTC, formatted as ``yyyyMMddHHmmss00``."""
    return int(f"{start.astimezone(timezone.utc):%Y%m%d%H%M%S}00")
