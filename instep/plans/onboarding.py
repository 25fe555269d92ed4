"""Onboard tables by converting request lists into table registry rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.model import BULK, REPORT
from instep.operators.layers import conform_columns
from instep.operators.merge import merge_update
from instep.operators.registry import renumber_ids
from instep.operators.requests import (
    ACCEPTED,
    TABLE_DATASTORE_KEYS,
    build_registry,
    resolve_bulk_candidates,
    evaluate_request_lists,
    select_report_candidates,
    unknown_modules,
)
from instep.runtime import materialize
from instep.sources.documents import (
    BULK_REQUEST_HEADERS,
    REPORT_REQUEST_HEADERS,
    read_lookup,
)
from instep.sources.extracts import export_csv
from instep.sources.store import Store
from instep.sources.table import Table


def onboard_bulk_tables(
    lists_df: DataFrame,
    registry_df: DataFrame,
    dictionary_df: DataFrame,
    columns_df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Return proposed registry rows for the datastores in the given request lists.

    The rows are exported for review to ``registry_rows`` in a new ``output_dir``. A list with an
    unknown module is skipped entirely, and its invalid rows are exported to ``unknown_modules``.
    """
    requests_df = read_lookup(
        lists_df.select("file_path", "content"), BULK_REQUEST_HEADERS
    )
    invalid_df = unknown_modules(requests_df, registry_df)
    export_csv(invalid_df, f"{output_dir}/unknown_modules")
    valid_df = requests_df.join(
        invalid_df.select("file_path").distinct(), "file_path", "left_anti"
    )
    return _propose_registry_rows(
        resolve_bulk_candidates(valid_df, dictionary_df),
        registry_df,
        columns_df,
        output_dir,
    )


def onboard_report_tables(
    lists_df: DataFrame, registry_df: DataFrame, output_dir: str
) -> DataFrame:
    """Like :func:`onboard_bulk_tables`, but for reports, whose keys are added manually later."""
    requests_df = read_lookup(
        lists_df.select("file_path", "content"), REPORT_REQUEST_HEADERS
    )
    return _propose_registry_rows(
        select_report_candidates(requests_df), registry_df, None, output_dir
    )


def _propose_registry_rows(
    candidates_df: DataFrame,
    registry_df: DataFrame,
    columns_df: DataFrame | None,
    output_dir: str,
) -> DataFrame:
    proposed_df = materialize(
        build_registry(candidates_df, registry_df, columns_df), "proposed"
    )
    export_schema = registry_df.drop("stage_schema").schema
    export_csv(
        conform_columns(proposed_df, export_schema), f"{output_dir}/registry_rows"
    )
    return proposed_df


@dataclass(frozen=True)
class RegistrationResult:
    """The request lists' ``outcomes``, and the name conflicts (``clashes``) behind rejections."""

    outcomes: DataFrame
    clashes: DataFrame

    def report_to(self, store: Store) -> None:
        """Append the results to ``audit.request_outcomes`` and ``audit.name_clashes``."""
        now = F.lit(datetime.now(timezone.utc))
        for name, df in (
            ("request_outcomes", self.outcomes),
            ("name_clashes", self.clashes),
        ):
            store.table("audit", name).append(df.withColumn("reported_at", now))


def register_tables(
    registry_table: Table,
    bulk_lists_df: DataFrame,
    report_lists_df: DataFrame,
    dictionary_df: DataFrame,
    columns_df: DataFrame | None = None,
) -> RegistrationResult:
    """Add request lists to the registry in path order, accepting or rejecting each list in full.

    New rows are flagged for a schema refresh. Without the ``columns_df`` metadata, their key lists
    stay empty until that refresh populates them.
    """
    registry_df = registry_table.read()
    bulk_df = read_lookup(
        bulk_lists_df.select("file_path", "content"), BULK_REQUEST_HEADERS
    )
    reports_df = read_lookup(
        report_lists_df.select("file_path", "content"), REPORT_REQUEST_HEADERS
    )
    deduped_df = (
        resolve_bulk_candidates(bulk_df, dictionary_df)
        .unionByName(select_report_candidates(reports_df))
        .groupBy("file_path", "source_type", *TABLE_DATASTORE_KEYS)
        .agg(F.min(F.struct("row_no", "module_code")).alias("first"))
        .select("file_path", "source_type", *TABLE_DATASTORE_KEYS, "first.*")
    )
    candidates_df = materialize(deduped_df, "candidates")
    lists_df = bulk_lists_df.select(
        "file_path", F.lit(BULK).alias("source_type")
    ).union(report_lists_df.select("file_path", F.lit(REPORT)))
    outcomes_df, conflicts_df = evaluate_request_lists(
        lists_df, candidates_df, unknown_modules(bulk_df, registry_df), registry_df
    )
    outcomes_df = materialize(outcomes_df, "outcomes")
    accepted_df = outcomes_df.filter(F.col("outcome") == ACCEPTED)
    new_rows_df = build_registry(
        candidates_df.join(accepted_df, "file_path", "left_semi"),
        registry_df,
        columns_df,
    )
    registry_table.append(conform_columns(new_rows_df, registry_df.schema))
    return RegistrationResult(outcomes_df, conflicts_df)


def renumber_registry(registry_table: Table) -> DataFrame:
    """Renumber registry ids to remove gaps, and return the old rows with their ``new_table_id``.

    Tables and archived files are stored by name, so loads are unaffected.
    """
    renumbered_df = renumber_ids(registry_table.read())
    assignments = {"table_id": "new_table_id"}
    registry_table.rewrite(
        lambda df: merge_update(df, renumbered_df, ["table_id"], assignments)
    )
    return renumbered_df
