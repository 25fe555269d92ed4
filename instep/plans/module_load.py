"""Load registered tables from raw landed files, using the schemas and keys in the registry."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from instep.model import DATA, INSERT_TIME, LOAD_ID, Layer, TableSpec
from instep.operators.layers import add_audit_columns
from instep.operators.records import parse_records
from instep.operators.registry import get_table_specs
from instep.plans.intake import Intake, Records
from instep.plans.writes import append_history, merge_current
from instep.runtime import (
    collect_bounded,
    distinct_values,
    run_in_parallel,
    create_local_df,
)
from instep.sources.store import Store
from instep.sources.table import Table

_LOAD_PREFIX = "receipt-"
_WATERMARKS_SCHEMA = "feed string, loaded_receipt int"
_COUNTS_SCHEMA = "feed string, table_id string, raw_table_name string, history_rows long, current_rows long"


class TableResult(Enum):
    """The outcome of a job for one table. Failures are logged and raised instead."""

    LOADED = "loaded"
    REJECTED = "all new files rejected"
    NO_FILES = "no new files"
    NO_KEY = "not merged for lack of a key"
    NOT_DEPLOYED = "not loaded for lack of a schema"
    FLAGGED = "deletes flagged"
    NO_SNAPSHOT = "no new usable snapshot"


@dataclass(frozen=True)
class ModuleLoad:
    """A job that loads registered tables into one store, logged under ``batch_name``.

    ``layers`` are the target layers. Each load overwrites the staging table, unless ``empty_stage``
    is set: then it appends, and truncates after the merge. Staging is skipped if there is no merge.

    Each layer table commits its last loaded receipt with its rows as a watermark. A table whose
    load failed therefore catches up from the archive on the next run, independently of the others.
    """

    store: Store
    registry: DataFrame
    batch_name: str = "MODULE_LOAD"
    layers: Sequence[Layer] = (Layer.HISTORY, Layer.CURRENT)
    empty_stage: bool = False

    def run(self, records: Records, **criteria) -> dict[str, TableResult]:
        """Load new data files for the tables selected by ``modules``, ``table_ids``, etc.

        Files that were rejected under an earlier schema of their table are revalidated.
        """
        specs = get_table_specs(self.registry, **criteria)
        Intake(self.store).take_in(
            records, self.registry, DATA, {spec.table_id for spec in specs}
        )
        return self.load_received(specs)

    def load_received(self, specs: Sequence[TableSpec]) -> dict[str, TableResult]:
        """Load each table's backlog of ingested files, processing tables in parallel."""
        intake = Intake(self.store)
        ledger = self.store.ledger(self.batch_name)
        specs_by_feed = {spec.feed: spec for spec in specs}
        backlog = self._backlog(intake, specs_by_feed)
        records_df = (
            intake.sound_records(
                {receipt for pending in backlog for receipt in pending.receipts}
            )
            .filter(F.col("file_kind") == DATA)
            .withColumn(
                LOAD_ID, F.concat(F.lit(_LOAD_PREFIX), F.col("receipt").cast("string"))
            )
        )

        def load_feed(pending: Row) -> tuple[str, TableResult]:
            spec = specs_by_feed[pending.feed]
            outcome = self._outcome(spec, pending.sound)
            message = f"{outcome.value}: {pending.sound} sound files, {pending.rejected} quarantined"
            with ledger.track(sorted(pending.runs), spec.table_id, message):
                if outcome is not TableResult.NOT_DEPLOYED:
                    self._load_table(spec, records_df, sorted(pending.receipts))
            return spec.table_id, outcome

        with ledger.track(
            sorted({run_id for pending in backlog for run_id in pending.runs})
        ):
            outcomes = dict(run_in_parallel(self.store.spark, load_feed, backlog))
        return {
            spec.table_id: outcomes.get(spec.table_id, TableResult.NO_FILES)
            for spec in specs
        }

    def _outcome(self, spec: TableSpec, valid_file_count: int) -> TableResult:
        if not spec.columns.names:
            return TableResult.NOT_DEPLOYED
        if not valid_file_count:
            return TableResult.REJECTED
        return (
            TableResult.NO_KEY
            if Layer.CURRENT in self.layers and not spec.keys
            else TableResult.LOADED
        )

    def _fed_layers(self, spec: TableSpec) -> list[Layer]:
        target_layers = [
            layer for layer in self.layers if spec.keys or layer is not Layer.CURRENT
        ]
        # Without a key there is no current table, so fall back to the history layer.
        return target_layers or [Layer.HISTORY]

    def _backlog(
        self, intake: Intake, specs_by_feed: dict[str, TableSpec]
    ) -> list[Row]:
        """Return the pending receipts, run ids and file counts of each feed with unloaded files."""

        def get_watermark(spec: TableSpec) -> dict:
            tables = [self.store.layer(spec, layer) for layer in self._fed_layers(spec)]
            return {
                "feed": spec.feed,
                "loaded_receipt": min(map(loaded_receipt, tables)),
            }

        files_df = intake.file_log.read().filter(F.col("file_kind") == DATA)
        watermarks = [
            get_watermark(specs_by_feed[feed])
            for feed in distinct_values(files_df, "feed")
            if feed in specs_by_feed
        ]
        backlog_df = (
            files_df.join(
                create_local_df(self.store.spark, watermarks, _WATERMARKS_SCHEMA),
                "feed",
            )
            .filter(F.col("receipt") > F.col("loaded_receipt"))
            .groupBy("feed")
            .agg(
                F.collect_set("receipt").alias("receipts"),
                F.collect_set("run_id").alias("runs"),
                F.count_if(F.col("reason").isNull()).alias("sound"),
                F.count("reason").alias("rejected"),
            )
        )
        return collect_bounded(backlog_df, "tables")

    def _load_table(
        self, spec: TableSpec, records_df: DataFrame, receipts: list[int]
    ) -> None:
        feed_df = records_df.filter(
            (F.col("feed") == spec.feed) & F.col("receipt").isin(receipts)
        )
        # Use load time, not landing time, or a delayed file would fall into a closed window.
        now = F.lit(datetime.now(timezone.utc))
        df = parse_records(feed_df, spec.columns).withColumn(INSERT_TIME, now)
        layers = self._fed_layers(spec)
        if Layer.CURRENT not in layers:
            self._feed_layer(spec, df, receipts, Layer.HISTORY)
            return

        stage = self.store.layer(spec, Layer.STAGE)
        df = add_audit_columns(df, spec, Layer.STAGE)
        if self.empty_stage:
            stage.replace_where(
                F.col(LOAD_ID).isin(_load_ids(receipts)), df, _load_ids(receipts)
            )
        else:
            stage.replace(df)
        write_layer = partial(self._feed_layer, spec, stage.read(), receipts)
        run_in_parallel(self.store.spark, write_layer, layers)
        if self.empty_stage:
            stage.truncate()

    def _feed_layer(
        self, spec: TableSpec, df: DataFrame, receipts: list[int], layer: Layer
    ) -> None:
        """Write rows to one layer, skipping receipts that it has already loaded."""
        table = self.store.layer(spec, layer)
        if not (load_ids := _load_ids(receipts, after=loaded_receipt(table))):
            return
        pending_df = df.filter(F.col(LOAD_ID).isin(load_ids))
        if layer is Layer.HISTORY:
            append_history(table, pending_df, spec, load_ids, receipt=receipts[-1])
        else:
            merge_current(table, pending_df, spec, receipt=receipts[-1])


def refresh_and_load(
    store: Store,
    registry: Table,
    refresh_schemas: Callable[[], object],
    records: Records,
    layers: Sequence[Layer] = (Layer.HISTORY, Layer.CURRENT),
    **criteria,
) -> dict[str, TableResult]:
    """Load registered tables, calling ``refresh_schemas`` first if any has a refresh pending.

    Files accepted under the old schemas are loaded before the refresh. A table whose refresh is
    rejected continues to load with its existing schema.
    """
    job = ModuleLoad(store, registry.read(), layers=layers)
    if pending_specs := get_table_specs(job.registry, pending=True, **criteria):
        job.load_received(pending_specs)
        refresh_schemas()
    return replace(job, registry=registry.read()).run(records, **criteria)


def _load_ids(receipts: Sequence[int], after: int = 0) -> list[str]:
    return [f"{_LOAD_PREFIX}{receipt}" for receipt in receipts if receipt > after]


def loaded_receipt(table: Table) -> int:
    return table.version().properties.get("receipt", 0)


def read_layer_tables(
    store: Store, specs: Sequence[TableSpec], layer: Layer
) -> list[tuple[TableSpec, DataFrame]]:
    """Read the given layer of each table, skipping tables where it does not exist."""
    tables = [(spec, store.layer(spec, layer)) for spec in specs]
    return [(spec, table.read()) for spec, table in tables if table.exists()]


def replay_archive(
    archive: DataFrame, registry: DataFrame, target_store: Store
) -> DataFrame:
    """Rebuild every registered table in another environment from archived raw records.

    The replay is idempotent and does not modify the archive. Returns one row per table that has
    data files, with counts taken from the target store after the replay.
    """
    ModuleLoad(target_store, registry, "ARCHIVE_REPLAY").run(archive)
    files_df = Intake(target_store).file_log.read().filter(F.col("file_kind") == DATA)
    is_valid = F.col("reason").isNull()
    feed_stats_df = files_df.groupBy("feed").agg(
        F.count_if(is_valid).alias("files_loaded"),
        F.count_if(~is_valid).alias("files_rejected"),
        F.max(F.when(is_valid, F.col("run_id"))).alias("last_run_id"),
    )
    feeds = set(distinct_values(files_df, "feed"))
    specs = [spec for spec in get_table_specs(registry) if spec.feed in feeds]

    def count_rows(spec: TableSpec) -> dict:
        history_table, current_table = (
            target_store.layer(spec, layer) for layer in (Layer.HISTORY, Layer.CURRENT)
        )
        return {
            "feed": spec.feed,
            "table_id": spec.table_id,
            "raw_table_name": spec.name,
            "history_rows": history_table.read().count(),
            "current_rows": current_table.read().count() if spec.keys else None,
        }

    counts = run_in_parallel(target_store.spark, count_rows, specs)
    return (
        create_local_df(target_store.spark, counts, _COUNTS_SCHEMA)
        .join(feed_stats_df, "feed")
        .drop("feed")
    )
