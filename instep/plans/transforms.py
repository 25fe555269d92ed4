"""Run user-defined steps per delta window, returning a status for each instead of raising."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.flags import FAILED, LOGGED_IN_PROGRESS, LOGGED_SUCCESS, SUCCESS
from instep.functions.times import timestamp_literal
from instep.model import DeltaWindow, make_run_id
from instep.runtime import run_in_parallel
from instep.sources.ledger import Ledger, format_error
from instep.sources.table import Table

Step = Callable[[DeltaWindow], object]


@dataclass(frozen=True)
class StepStatus:
    """The outcome of one step for one run. ``job_id`` also tags the Spark jobs that it started."""

    run_id: int
    step: str
    job_id: str
    error: Exception | None = None

    @property
    def status(self) -> str:
        return FAILED if self.error else SUCCESS

    @property
    def message(self) -> str:
        return format_error(self.error) if self.error else ""


def get_next_window(
    ledger: Ledger,
    run_start: datetime,
    lag_minutes: int = 0,
    initial_watermark: datetime | None = None,
) -> DeltaWindow:
    """Return the delta window from the watermark, minus ``lag_minutes``, to ``run_start``.

    The watermark is the last successful run's window end, or ``initial_watermark`` if none is logged.
    """
    is_successful_run = F.col("task_name").isNull() & (
        F.col("status") == LOGGED_SUCCESS
    )
    success_dfs = (df.filter(is_successful_run) for df in ledger.newest_first())
    window_ends = (df.agg(F.max("started_at")).first()[0] for df in success_dfs)
    watermark = next(filter(None, window_ends), initial_watermark)
    window_start = watermark and watermark.astimezone(timezone.utc) - timedelta(
        minutes=lag_minutes
    )
    return DeltaWindow(make_run_id(run_start), window_start, run_start)


def run_step(ledger: Ledger, name: str, step: Step, window: DeltaWindow) -> StepStatus:
    """Run and log one step. Errors are returned in the status so that the batch can continue."""
    job_id = uuid.uuid4().hex
    spark_context = ledger.spark.sparkContext
    spark_context.addJobTag(job_id)
    try:
        with ledger.track([window.run_id], name):
            step(window)
    except Exception as error:
        return StepStatus(window.run_id, name, job_id, error)
    finally:
        spark_context.removeJobTag(job_id)
    return StepStatus(window.run_id, name, job_id)


def run_transform(
    ledger: Ledger, steps: Mapping[str, Step], windows: Sequence[DeltaWindow]
) -> list[StepStatus]:
    """Run load and post-load steps in order for each window, stopping at the first failure.

    Steps marked finished in the ledger are skipped, so the next call resumes where this one
    stopped. An ad hoc window always runs and is not logged as a batch run, because those entries
    determine the watermark for regular windows.
    """
    finished = ledger.finished([window.run_id for window in windows])
    statuses = []
    for window in windows:
        to_skip = set() if window.adhoc else finished
        if (window.run_id, None) in to_skip:
            continue
        logged_run_ids = [] if window.adhoc else [window.run_id]
        ledger.record(logged_run_ids, LOGGED_IN_PROGRESS)
        for name in (name for name in steps if (window.run_id, name) not in to_skip):
            statuses.append(run_step(ledger, name, steps[name], window))
            if statuses[-1].error:
                ledger.record(logged_run_ids, FAILED, message=statuses[-1].message)
                return statuses
        ledger.record(logged_run_ids, LOGGED_SUCCESS, started_at=window.end)
    return statuses


def append_per_run(
    ledger: Ledger,
    name: str,
    compute: Callable[[DeltaWindow], DataFrame],
    target: Table,
    windows: Sequence[DeltaWindow],
) -> list[StepStatus]:
    """Append the output of ``compute`` to the target table, atomically for each run.

    Runs execute in parallel and fail independently. Appends are idempotent: a run that has
    already been appended adds no rows.
    """

    def append(window: DeltaWindow) -> None:
        target.append(compute(window), once_as=f"{name}-{window.run_id}")

    return run_in_parallel(
        ledger.spark, lambda window: run_step(ledger, name, append, window), windows
    )


def run_sql_step(
    spark: SparkSession, sql_text: str, window: DeltaWindow, **tables: DataFrame
) -> DataFrame:
    """Run a SQL step, either a single query or a ``BEGIN ... END`` script.

    The SQL can use the parameters ``:run_id``, ``:window_from``, ``:window_to`` and ``:adhoc``,
    and reference each of the ``tables`` as ``{name}``.
    """
    parameters = {
        "run_id": window.run_id,
        "window_from": window.start and timestamp_literal(window.start),
        "window_to": window.end and timestamp_literal(window.end),
        "adhoc": window.adhoc,
    }
    return spark.sql(
        sql_text, {name: F.lit(value) for name, value in parameters.items()}, **tables
    )


def raise_first_failure(statuses: Iterable[StepStatus]) -> None:
    """Raise the first step error, if any, for callers that cannot accept a partial result."""
    for status in statuses:
        if status.error:
            raise status.error
