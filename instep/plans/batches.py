"""Run batches from a store's control tables: replay requests first, then the regular window."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Row
from pyspark.sql import functions as F

from instep.functions.flags import FAILED, LOGGED_IN_PROGRESS, LOGGED_SUCCESS
from instep.model import DeltaWindow, make_run_id
from instep.operators.runs import get_successful_runs
from instep.operators.schedules import with_schedule_run
from instep.operators.windows import get_pending_replays
from instep.plans.transforms import Step, StepStatus, get_next_window, run_transform
from instep.plans.warehouse import mark_executed
from instep.sources.store import Store
from instep.sources.table import Table


@dataclass(frozen=True)
class BatchRun:
    window: DeltaWindow
    statuses: list[StepStatus]


@dataclass(frozen=True)
class BatchRunner:
    """Runs each batch's ``steps`` as configured in the store's ``control.batch_control`` table.

    ``control.run_log`` may hold runs that predate the store's own ledgers, in which case a batch
    resumes from its last successful run there. An unconfigured batch has no replay requests,
    schedules or lag.
    """

    store: Store
    steps: Mapping[str, Mapping[str, Step]]

    def run(self, batch_name: str, start: datetime) -> BatchRun:
        """Run the batch's oldest pending replay request, or its next window if there is none.

        The start time is first recorded on the batch's schedules. A request is marked executed
        once all steps succeed. Replays are logged under ``<batch>_ADHOC``, so they do not advance
        the regular watermark.
        """
        record_schedule_run(self.store, batch_name, start)
        if not (request := self._oldest_request(batch_name)):
            window = self.regular_window(batch_name, start)
            ledger = self.store.ledger(batch_name)
            return BatchRun(
                window, run_transform(ledger, self.steps[batch_name], [window])
            )

        bounds = (
            ts.astimezone(timezone.utc) for ts in (request.from_dt, request.to_dt)
        )
        result = self.replay(
            batch_name, DeltaWindow(make_run_id(start), *bounds, adhoc=True)
        )
        if not any(status.error for status in result.statuses):
            mark_executed(_control_table(self.store), batch_name, request.request_no)
        return result

    def replay(self, batch_name: str, window: DeltaWindow) -> BatchRun:
        """Run the batch's steps for an ad hoc window."""
        ledger = self.store.ledger(f"{batch_name}_ADHOC")
        ledger.record([window.run_id], LOGGED_IN_PROGRESS)
        statuses = run_transform(ledger, self.steps[batch_name], [window])
        failure = next((status.message for status in statuses if status.error), None)
        ledger.record(
            [window.run_id], FAILED if failure else LOGGED_SUCCESS, message=failure
        )
        return BatchRun(window, statuses)

    def regular_window(self, batch_name: str, start: datetime) -> DeltaWindow:
        """Return the window from the last successful run, minus ``lag_minutes``, to ``start``."""
        in_batch = F.col("batch_name") == batch_name
        lag = None
        watermark = None
        if (control := _control_table(self.store)).exists():
            [lag] = control.read().filter(in_batch).agg(F.max("lag_minutes")).first()
        if (log := self.store.table("control", "run_log")).exists():
            [watermark] = (
                get_successful_runs(log.read().filter(in_batch))
                .agg(F.max("started_at"))
                .first()
            )
        return get_next_window(
            self.store.ledger(batch_name), start, lag or 0, watermark
        )

    def _oldest_request(self, batch_name: str) -> Row | None:
        if not (control := _control_table(self.store)).exists():
            return None
        pending_df = get_pending_replays(
            control.read().filter(F.col("batch_name") == batch_name)
        )
        return pending_df.orderBy(F.asc_nulls_last("created_at"), "request_no").first()


def record_schedule_run(store: Store, batch_name: str, start: datetime) -> None:
    """Record the start of a run on the batch's active schedules in the control table."""
    if (control := _control_table(store)).exists():
        control.rewrite(lambda df: with_schedule_run(df, batch_name, start))


def _control_table(store: Store) -> Table:
    return store.table("control", "batch_control")
