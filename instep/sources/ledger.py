"""Append-only log of start, success and failure events for runs and tasks."""

from __future__ import annotations

import json
import time
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.functions.flags import (
    FAILED,
    IN_PROGRESS,
    LOGGED_IN_PROGRESS,
    LOGGED_SUCCESS,
    SUCCESS,
)
from instep.operators.runs import latest_log_entry, get_latest_runs
from instep.runtime import collect_bounded, create_empty_df
from instep.sources import files

RUN_LOG_SCHEMA = (
    StructType()
    .add("log_id", "long")
    .add("batch_name", "string")
    .add("batch_run_id", "long")
    .add("task_name", "string")
    .add("status", "string")
    .add("log_level", "string")
    .add("started_at", "timestamp")
    .add("logged_at", "timestamp")
    .add("message", "string")
)

# Run IDs are start timestamps; a range of this size spans ten days.
_IDS_PER_PERIOD = 10**9


class BatchBusyError(RuntimeError):
    """Raised when the batch's latest run is still in progress or was killed before finishing."""


def format_error(error: BaseException) -> str:
    """Return an exception's type and first line, omitting any query plan or stack trace."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


class Ledger:
    """The run log for one batch, using the schema expected by :mod:`instep.operators.runs`.

    Entries without a task name describe a whole run. Entries are written as small JSON files
    without a Spark job, so failures can be logged even when the cluster cannot run tasks. Files
    are named by run ID range and partitioned by period, so the cost of a load does not grow with
    the size of the log.
    """

    def __init__(self, spark: SparkSession, folder: str, batch_name: str):
        self.spark = spark
        self.folder = folder
        self.batch_name = batch_name

    def read(self) -> DataFrame:
        return self._read(
            [self.folder] if files.exists(self.spark, self.folder) else []
        )

    def newest_first(self) -> Iterator[DataFrame]:
        """Yield one DataFrame of log entries per period, starting with the highest run IDs."""
        for period in sorted(
            files.list_child_names(self.spark, self.folder), key=int, reverse=True
        ):
            yield self._read([f"{self.folder}/{period}"])

    def record(
        self,
        run_ids: Iterable[int],
        status: str,
        task: str | None = None,
        message: str | None = None,
        started_at: datetime | None = None,
    ) -> None:
        """Log the same event for each run."""
        event = {
            "batch_name": self.batch_name,
            "task_name": task,
            "status": status,
            "log_level": "ERROR" if status == FAILED else "INFO",
            "started_at": started_at.isoformat() if started_at else None,
            "logged_at": datetime.now(timezone.utc).isoformat(),
            "message": message,
        }
        log_ids = count(time.time_ns())
        for period, runs in _group_by_period(run_ids):
            entries = (
                {"log_id": next(log_ids), "batch_run_id": run, **event} for run in runs
            )
            lines = map(json.dumps, entries)
            path = (
                f"{self.folder}/{period}/{runs[0]}_{runs[-1]}_{uuid.uuid4().hex}.json"
            )
            files.create_small_file(self.spark, path, "\n".join(lines))

    @contextmanager
    def track(
        self,
        run_ids: Sequence[int],
        task: str | None = None,
        message: str | None = None,
    ) -> Iterator[None]:
        """Log the outcome of the enclosed block and, for a whole run, its start.

        Success is logged with ``message``. On failure, the error is logged and re-raised.
        """
        started_at = datetime.now(timezone.utc) if task else None
        if task is None:
            self.record(run_ids, LOGGED_IN_PROGRESS)
        try:
            yield
        except BaseException as error:
            self.record(run_ids, FAILED, task, format_error(error), started_at)
            raise
        self.record(run_ids, LOGGED_SUCCESS, task, message, started_at)

    @contextmanager
    def exclusive_run(self, run_id: int, force: bool = False) -> Iterator[None]:
        """Like :meth:`track`, but raise :class:`BatchBusyError` if the latest run is in progress.

        A killed run cannot log its final status; ``force`` marks it as failed and proceeds.
        """
        latest_run = next(
            filter(None, (get_latest_runs(df).first() for df in self.newest_first())),
            None,
        )
        if latest_run and latest_run.status == IN_PROGRESS:
            if not force:
                raise BatchBusyError(
                    f"run {latest_run.batch_run_id} of {self.batch_name} has not ended"
                )
            self.record(
                [latest_run.batch_run_id], FAILED, message=f"given up for run {run_id}"
            )
        with self.track([run_id]):
            yield

    def finished(self, run_ids: Sequence[int]) -> set[tuple[int, str | None]]:
        """Return (run, task) pairs last logged as successful. Task ``None`` is the whole run."""
        if not (paths := self.files_of(run_ids)):
            return set()
        succeeded_df = (
            self._read(paths)
            .filter(F.col("batch_run_id").isin(list(run_ids)))
            .groupBy("batch_run_id", "task_name")
            .agg(latest_log_entry().alias("last"))
            .filter(F.col("last.status") == SUCCESS)
            .drop("last")
        )
        return {tuple(row) for row in collect_bounded(succeeded_df, "finished steps")}

    def files_of(self, run_ids: Iterable[int]) -> list[str]:
        """Return the log files that may contain these runs, listing only the relevant periods."""
        paths = []
        for period, runs in _group_by_period(run_ids):
            for name in files.list_child_names(
                self.spark, f"{self.folder}/{period}", "*.json"
            ):
                min_run_id, max_run_id = map(int, name.split("_")[:2])
                if bisect_left(runs, min_run_id) < bisect_right(runs, max_run_id):
                    paths.append(f"{self.folder}/{period}/{name}")
        return paths

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, RUN_LOG_SCHEMA)
        reader = self.spark.read.schema(RUN_LOG_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.json([files.literal_path(path) for path in paths])


def _group_by_period(run_ids: Iterable[int]) -> list[tuple[int, list[int]]]:
    periods = groupby(sorted(run_ids), key=lambda run_id: run_id // _IDS_PER_PERIOD)
    return [(period, list(runs)) for period, runs in periods]
