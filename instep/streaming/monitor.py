"""Stream the run log to keep each batch's status, failures and overruns up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from instep.operators.merge import KeySet, upsert
from instep.operators.runs import (
    RUN_KEYS,
    RUN_TIME_LIMIT_MINUTES,
    summarize_batch_health,
    combine_run_states,
    get_run_states,
)
from instep.plans.writes import merge_into
from instep.runtime import create_empty_df
from instep.sources.ledger import RUN_LOG_SCHEMA
from instep.sources.store import Store
from instep.streaming.portions import follow


class RunMonitor:
    """Maintains a table of run states and a per-batch ``status`` table derived from it.

    A run's state consists of its earliest and latest log entries. Duplicate or out-of-order
    delivery affects neither, so the stream needs no watermark or deduplication.
    """

    def __init__(self, store: Store, limit_minutes: int = RUN_TIME_LIMIT_MINUTES):
        states_df = get_run_states(create_empty_df(store.spark, RUN_LOG_SCHEMA))
        self.store = store
        self.limit_minutes = limit_minutes
        self.stage = store.table("monitor", "stage", states_df.schema.toNullable())
        self.runs = store.table("monitor", "runs", states_df.schema.toNullable())
        self.status = store.table(
            "monitor", "status", summarize_batch_health(states_df).schema.toNullable()
        )

    def follow(self, log_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        checkpoint = self.store.stream_checkpoint("run_monitor")
        return follow(
            log_df, checkpoint, lambda batch_df, _: self.update(batch_df), interval
        )

    def update(self, log_df: DataFrame) -> None:
        """Merge new log entries and recompute the status of only the affected batches."""
        self.stage.replace(get_run_states(log_df))
        staged_df = self.stage.read()
        merge_into(
            self.runs,
            staged_df,
            RUN_KEYS,
            lambda target_df: combine_run_states(target_df, staged_df),
        )
        batch_keys = ["batch_name"]
        health_df = summarize_batch_health(
            KeySet(staged_df, batch_keys).matching(self.runs.read()), self.limit_minutes
        )
        merge_into(
            self.status,
            staged_df,
            batch_keys,
            lambda target_df: upsert(target_df, health_df, batch_keys),
        )
