"""Scheduled load of one table from inbound files into the stage, history and current layers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.flags import FAILED
from instep.functions.names import column
from instep.functions.types import WIDE_NUMBER, is_wide_number, normalize_number_string
from instep.model import REASON, RUN_ID, Layer, TableSpec
from instep.operators.layers import add_audit_columns
from instep.plans.writes import append_history, merge_current
from instep.runtime import collect_bounded
from instep.sources.extracts import InboundFolder
from instep.sources.ledger import Ledger
from instep.sources.store import Store
from instep.sources.table import Table

# Each step processes a batch of run ids and must be idempotent.
Steps = Mapping[str, Callable[[Sequence[int]], None]]


def run_steps(
    ledger: Ledger,
    run_ids: Iterable[int],
    steps: Steps,
    runs_per_load: int | None = None,
) -> list[int]:
    """Execute the remaining steps of each incomplete run and return the ids of those runs.

    Consecutive runs with the same remaining steps are batched, up to ``runs_per_load`` at a time.
    Catching up on a backlog thus costs one merge per batch instead of per run, with the same result.
    """
    requested = sorted(set(run_ids))
    finished = ledger.finished(requested)
    pending = [run_id for run_id in requested if (run_id, None) not in finished]

    def get_remaining_steps(run_id: int) -> list[str]:
        return [name for name in steps if (run_id, name) not in finished]

    for step_names, group in groupby(pending, key=get_remaining_steps):
        group_runs = list(group)
        batch_size = runs_per_load or len(group_runs)
        for runs in (
            group_runs[i : i + batch_size]
            for i in range(0, len(group_runs), batch_size)
        ):
            with ledger.track(runs):
                for name in step_names:
                    with ledger.track(runs, name):
                        steps[name](runs)
    return pending


@dataclass(frozen=True)
class TableLoad:
    """Loads the rows that ``read_runs`` returns for a list of run ids into one table's layers.

    ``check`` validates the staged rows after the history append and before the merge. If it
    raises, the load stops and the next load resumes at the check.

    If a run has an invalid value in a wide-number column, the entire run is written to
    :attr:`quarantine` and revalidated by each later load. The other runs load normally.
    """

    store: Store
    spec: TableSpec
    read_runs: Callable[[Sequence[int]], DataFrame]
    keep_history: bool = True
    only_if_newer: bool = False
    check: Callable[[DataFrame], None] | None = None

    @property
    def ledger(self) -> Ledger:
        return self.store.ledger(f"{self.spec.module}.{self.spec.name}_LOAD")

    def run(
        self,
        run_ids: Iterable[int],
        runs_per_load: int | None = None,
        then: Steps | None = None,
    ) -> list[int]:
        """Load the pending runs, execute any ``then`` steps, and return the ids of those runs."""
        steps = {"stage": self._stage}
        if self.keep_history:
            steps["history"] = self._append_history
        if self.check:
            steps["check"] = lambda runs: self.check(self.staged(runs))
        steps["merge"] = self._merge
        if self._wide_columns:
            run_ids = self._without_unfit(sorted(run_ids))
        return run_steps(self.ledger, run_ids, {**steps, **(then or {})}, runs_per_load)

    def staged(self, runs: Sequence[int]) -> DataFrame:
        """Return the staged rows for ``runs``, restaging them if another load overwrote them."""
        stage = self.store.layer(self.spec, Layer.STAGE)
        if not set(runs) <= set(stage.version().properties.get("runs", ())):
            self._stage(runs)
        return stage.read().filter(F.col(RUN_ID).isin(list(runs)))

    @property
    def quarantine(self) -> Table:
        return self.store.table(f"{self.spec.module}_QUARANTINE", self.spec.name)

    @property
    def _wide_columns(self) -> list[str]:
        return [
            field.name for field in self.spec.columns if WIDE_NUMBER in field.metadata
        ]

    def _without_unfit(self, run_ids: list[int]) -> list[int]:
        """Quarantine and log pending runs with malformed or oversized wide numbers; return the rest."""
        finished = self.ledger.finished(run_ids)
        if not (
            pending := [run_id for run_id in run_ids if (run_id, None) not in finished]
        ):
            return []
        error_messages = [
            F.when(
                ~is_wide_number(column(name)),
                F.concat(F.lit(f"{name} is "), column(name)),
            )
            for name in self._wide_columns
        ]
        checked_df = self.read_runs(pending).withColumn(
            REASON, F.coalesce(*error_messages)
        )
        reasons_df = (
            checked_df.filter(F.col(REASON).isNotNull())
            .groupBy(RUN_ID)
            .agg(F.min(REASON))
        )
        if invalid_runs := dict(collect_bounded(reasons_df, "runs")):
            is_rejected = F.col(RUN_ID).isin(list(invalid_runs))
            self.quarantine.replace_where(
                is_rejected, checked_df.filter(is_rejected), [*map(str, invalid_runs)]
            )
        for run_id, reason in invalid_runs.items():
            self.ledger.record([run_id], FAILED, message=f"quarantined: {reason}")
        return [run_id for run_id in pending if run_id not in invalid_runs]

    def _stage(self, runs: Sequence[int]) -> None:
        normalized_cols = {
            name: normalize_number_string(column(name)) for name in self._wide_columns
        }
        stage_df = add_audit_columns(
            self.read_runs(runs).withColumns(normalized_cols), self.spec, Layer.STAGE
        )
        self.store.layer(self.spec, Layer.STAGE).replace(stage_df, runs=list(runs))

    def _append_history(self, runs: Sequence[int]) -> None:
        history = self.store.layer(self.spec, Layer.HISTORY)
        append_history(history, self.staged(runs), self.spec, runs)

    def _merge(self, runs: Sequence[int]) -> None:
        current = self.store.layer(self.spec, Layer.CURRENT)
        merge_current(current, self.staged(runs), self.spec, self.only_if_newer)


def load_table(
    store: Store,
    spec: TableSpec,
    inbound: InboundFolder,
    archive_folder: str,
    run_ids: Iterable[int] | None = None,
    runs_per_load: int | None = None,
    **options,
) -> list[int]:
    """Load a table's inbound files, archive them by run, and return the loaded run ids.

    By default every run in the inbound folder is considered. Completed runs are skipped, so the
    job is safe to rerun. ``options`` are passed to :class:`TableLoad`.
    """
    return TableLoad(store, spec, inbound.read, **options).run(
        inbound.run_ids() if run_ids is None else run_ids,
        runs_per_load,
        then={"archive": lambda runs: inbound.archive(runs, archive_folder)},
    )
