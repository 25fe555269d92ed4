"""End-to-end pipeline for an extract: stage, history, current, warehouse and downstream sync."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.times import utc_date
from instep.model import (
    INSERT_TIME,
    RUN_ID,
    UPDATE_DAY,
    UPDATE_TIME,
    DeltaWindow,
    Layer,
    SyncMode,
    TableSpec,
)
from instep.operators.warehouse import WRITTEN_BY_RUN, WarehouseMapping
from instep.plans.downstream import SyncTask, sync_downstream
from instep.plans.table_load import TableLoad
from instep.plans.warehouse import write_warehouse
from instep.runtime import distinct_values
from instep.sources.extracts import InboundFolder
from instep.sources.store import Store
from instep.sources.table import Table

# Warehouse table property holding the run ids of the last write and the table version before it.
_LAST_WRITE = "last_chain_write"


def run_chain(
    store: Store,
    spec: TableSpec,
    inbound: InboundFolder,
    warehouse: Table,
    mapping: WarehouseMapping,
    downstream: Store,
    task: SyncTask,
    runs_per_load: int | None = None,
) -> list[int]:
    """Process each pending extract end to end and return the processed run ids.

    Every step is logged, so after a failure the next call resumes from the first incomplete step.
    Each step propagates only the rows changed by the runs being processed.
    """
    if task.mode is not SyncMode.INCREMENTAL:
        raise ValueError(
            "a chain sends only changed rows, so its task must be incremental"
        )

    load = TableLoad(store, spec, inbound.read)

    def load_warehouse(runs: Sequence[int]) -> None:
        changed_df = get_rows_loaded_by_runs(
            store.layer(spec, Layer.CURRENT), load.staged(runs), runs
        )
        properties = {
            _LAST_WRITE: {"runs": list(runs), "after": warehouse.version().number}
        }
        write_warehouse(
            warehouse,
            changed_df,
            mapping,
            F.col(RUN_ID),
            F.col(UPDATE_TIME),
            **properties,
        )

    def load_downstream(runs: Sequence[int]) -> None:
        version = warehouse.version()
        last_write = version.properties.get(_LAST_WRITE, {"runs": ()})
        start_version = (
            last_write["after"] if set(runs) <= set(last_write["runs"]) else 0
        )
        written_df = warehouse.changes_between(start_version, version.number)[0]
        changed_df = written_df.filter(F.col(WRITTEN_BY_RUN).isin(list(runs)))
        sync_downstream(changed_df, downstream, task, DeltaWindow(runs[-1]))

    post_load_steps = {"warehouse": load_warehouse, "downstream": load_downstream}
    return load.run(inbound.run_ids(), runs_per_load, then=post_load_steps)


def get_rows_loaded_by_runs(
    current: Table, staged_df: DataFrame, runs: Sequence[int]
) -> DataFrame:
    """Return the current rows loaded by ``runs``, pruned to the staged rows' date partitions."""
    days = distinct_values(
        staged_df.select(utc_date(INSERT_TIME).cast("string").alias("day")), "day"
    )
    partition_filter = F.col(UPDATE_DAY).isin([F.lit(day).cast("date") for day in days])
    return current.read().filter(partition_filter & F.col(RUN_ID).isin(list(runs)))
