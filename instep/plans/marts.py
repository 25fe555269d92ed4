"""Shared helpers for data marts: warehouse tables whose schema is derived from a query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.keys import integration_id
from instep.functions.times import timestamp_literal
from instep.model import (
    DELETED,
    INSERT_DAY,
    INSERT_TIME,
    UPDATE_DAY,
    UPDATE_TIME,
    DeltaWindow,
    Layer,
    TableSpec,
)
from instep.operators.deletes import soft_delete_scoped
from instep.operators.merge import KeySet
from instep.operators.warehouse import (
    DELETE_FLAG,
    ERP_SOURCE_ID,
    FLAGGED_AT,
    INTEGRATION_ID,
    LOADED_AUDIT_COLUMNS,
    UPDATED_AT,
    WarehouseMapping,
    project_warehouse,
    upsert_warehouse,
    warehouse_schema,
)
from instep.operators.windows import filter_delta
from instep.plans.transforms import Step, run_sql_step
from instep.plans.warehouse import write_warehouse
from instep.plans.writes import SOURCE_VERSION, get_pending_changes
from instep.runtime import materialize
from instep.sources.store import Store
from instep.sources.table import Table


def filter_updated_in_window(current_df: DataFrame, window: DeltaWindow) -> DataFrame:
    """Return the rows of a current table that were last loaded within the window."""
    return filter_delta(current_df, UPDATE_TIME, window, UPDATE_DAY)


def filter_inserted_in_window(history_df: DataFrame, window: DeltaWindow) -> DataFrame:
    """Return the rows of a history table that were inserted within the window."""
    return filter_delta(history_df, INSERT_TIME, window, INSERT_DAY)


@dataclass(frozen=True)
class Mart:
    """The warehouse tables of one subject area, stored in a single dataset."""

    store: Store
    dataset: str

    def live_rows(self, name: str) -> DataFrame:
        """Read a table, excluding soft-deleted rows and audit columns."""
        return _live(self.store.table(self.dataset, name).read())

    def touched_since(self, name: str, since: datetime) -> DataFrame:
        """Return the rows of a table that were written or soft-deleted after ``since``."""
        is_updated, is_flagged = (
            F.col(col_name) > timestamp_literal(since)
            for col_name in (UPDATED_AT, FLAGGED_AT)
        )
        return (
            self.store.table(self.dataset, name).read().filter(is_updated | is_flagged)
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        window: DeltaWindow,
        **properties,
    ) -> None:
        """Upsert changed rows into a table, creating it if it does not exist."""
        table, mapping = self._target(name, df, keys)
        audit_values = F.lit(window.run_id), timestamp_literal(window.stamp)
        write_warehouse(table, df, mapping, *audit_values, **properties)

    def follow(
        self,
        name: str,
        source_spec: TableSpec,
        projection: Mapping[str, Column],
        keys: Sequence[str],
        window: DeltaWindow,
    ) -> None:
        """Incrementally sync a ``projection`` of a current table, propagating soft deletes."""
        current_table = self.store.layer(source_spec, Layer.CURRENT)
        columns = [expr.alias(col_name) for col_name, expr in projection.items()]
        table, mapping = self._target(
            name, current_table.read(0).select(*columns), keys
        )
        changes_df, version = get_pending_changes(current_table, source_spec, table)
        write_warehouse(
            table,
            changes_df.select(*columns, DELETED),
            replace(mapping, delete_flag_from=DELETED),
            F.lit(window.run_id),
            timestamp_literal(window.stamp),
            **{SOURCE_VERSION: version},
        )

    def mirror(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        window: DeltaWindow,
        scope: KeySet | None = None,
        **properties,
    ) -> None:
        """Sync a table's active rows to the snapshot ``df``, optionally only within ``scope``.

        Unchanged rows keep their audit values, and rows missing from ``df`` are soft-deleted.
        """
        table, mapping = self._target(name, df, keys)
        if not table.exists():
            self.upsert(name, df, keys, window, **properties)
            return
        df, run_time, run_id = (
            materialize(df, "mirror"),
            window.stamp,
            F.lit(window.run_id),
        )
        source_ids_df = df.select(integration_id(df.schema, keys).alias(INTEGRATION_ID))

        def sync_rows(target_df: DataFrame) -> DataFrame:
            changes_df = df.subtract(_live(target_df))
            projected_df = project_warehouse(
                changes_df,
                mapping,
                target_df.schema,
                run_id,
                timestamp_literal(run_time),
            )
            merged_df = upsert_warehouse(target_df, projected_df, mapping)
            return soft_delete_scoped(merged_df, source_ids_df, ERP_SOURCE_ID, run_time)

        def sync_rows_in_scope(target_df: DataFrame) -> DataFrame:
            return scope.others(target_df).unionByName(
                sync_rows(scope.matching(target_df))
            )

        if scope:
            table.rewrite(sync_rows_in_scope, affected=scope.matching, **properties)
        else:
            table.rewrite(sync_rows, **properties)

    def sql_step(self, name: str, query: str, keys: Sequence[str]) -> Step:
        """Build a step that upserts a SQL query's result into a table and publishes it as a view.

        The query takes the parameters of :func:`instep.plans.transforms.run_sql_step` and can
        reference the tables of earlier steps by name.
        """

        def step(window: DeltaWindow) -> None:
            self.upsert(
                name, run_sql_step(self.store.spark, query, window), keys, window
            )
            self.store.table(self.dataset, name).publish_view(name, {})

        return step

    def _target(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> tuple[Table, WarehouseMapping]:
        table = self.store.table(
            self.dataset, name, warehouse_schema(df.schema.toNullable())
        )
        identity_mapping = {col_name: col_name for col_name in df.columns}
        return table, WarehouseMapping(
            tuple(keys), identity_mapping, keep_create_time=True
        )


def _live(df: DataFrame) -> DataFrame:
    return df.filter(F.col(DELETE_FLAG) == "N").drop(*LOADED_AUDIT_COLUMNS, FLAGGED_AT)
