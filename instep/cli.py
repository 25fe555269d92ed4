"""Command-line interface: one subcommand per scheduled job, each operating on a single store.

The registry and other metadata are stored in the ``control`` dataset and loaded with ``import``.
Scheduling is left to an external orchestrator. Commands that write to the same tables share a
lock, and a command fails to start while another holds it.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.model import DATA, KEYS, DeltaWindow, Layer, make_run_id
from instep.operators.catalogs import filter_by_environment
from instep.operators.lineage import compute_load_order
from instep.operators.reconciliation import reconcile_row_counts, reconcile_manifests
from instep.operators.registry import get_table_specs
from instep.operators.runs import run_ledger, task_ledger
from instep.plans import audit
from instep.plans.batches import BatchRunner, record_schedule_run
from instep.plans.deletes import reconcile_tables
from instep.plans.deployment import deploy_bulk_schemas, deploy_report_schemas
from instep.plans.downstream import run_sync_batch
from instep.plans.fetch import fetch_extracts
from instep.plans.intake import Intake, Records
from instep.plans.marts import Mart
from instep.plans.module_load import TableResult, refresh_and_load, replay_archive
from instep.plans.module_warehouse import WAREHOUSE_DATASET, load_warehouse_tables
from instep.plans.onboarding import register_tables
from instep.plans.publishing import publish_tables
from instep.plans.transforms import StepStatus, raise_first_failure
from instep.runtime import build_session
from instep.sources.database import Database
from instep.sources.documents import (
    flatten_status_json,
    read_header_names,
    read_support_files,
)
from instep.sources.store import Store
from instep.sources.table import Table
from instep.streaming.ingest import ingest_new_files

CONTROL_TABLES = (
    "table_registry",
    "batch_control",
    "source_columns",
    "data_dictionary",
    "catalog_columns",
    "support_files",
    "run_log",
)
SHOWN_ROWS = 200

# Ledger batch names that act as locks to prevent concurrent runs. A command that reads by time
# window also locks its source tables; otherwise it could miss rows from in-flight writes.
REPLICATION_LOCK = "REPLICATION"
WAREHOUSE_LOCK = "WAREHOUSE"
FETCH_LOCK = "FETCH"
AUDIT_LOCK = "AUDIT"
ALL_LOCKS = (REPLICATION_LOCK, WAREHOUSE_LOCK, FETCH_LOCK, AUDIT_LOCK)

Job = Callable[[Store, argparse.Namespace], None]
Parser = argparse.ArgumentParser


def _get_control_table(store: Store, name: str) -> Table:
    return store.table("control", name)


def _read_registry(store: Store) -> DataFrame:
    return _get_control_table(store, "table_registry").read()


def _read_support_files(store: Store, kind: str) -> DataFrame:
    return (
        _get_control_table(store, "support_files").read().filter(F.col("kind") == kind)
    )


def _get_table_filters(options: argparse.Namespace) -> dict[str, list[str]]:
    return {"modules": options.module, "table_ids": options.table}


def _read_new_records(
    store: Store, options: argparse.Namespace, file_kind: str
) -> Records:
    folders = [
        f"{options.landing}/run_id={run_id}" for run_id in options.run
    ] or options.landing
    return Intake(store).new_records(
        folders, _read_registry(store), file_kind, **_get_table_filters(options)
    )


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _save_and_show_report(store: Store, name: str, df: DataFrame, *order_by) -> None:
    """Write the full result to the table ``reports.<name>`` and print its first rows."""
    report = store.table("reports", name)
    report.replace(df)
    report.read().orderBy(*order_by).show(SHOWN_ROWS, truncate=False)
    print(
        f"All {report.read().count()} rows are in {report.path}/{report.version().paths[0]}"
    )


def _print_outcomes(outcomes: Mapping[str, TableResult]) -> None:
    for table_id, outcome in outcomes.items():
        print(f"{table_id}: {outcome.value}")


def _report_step_statuses(statuses: Sequence[StepStatus]) -> None:
    for step in statuses:
        print(f"{step.step}: {step.status} {step.message}")
    raise_first_failure(statuses)


def import_table(store: Store, options: argparse.Namespace) -> None:
    """Overwrite a control table with the contents of a Parquet file or folder."""
    _get_control_table(store, options.name).replace(
        store.spark.read.parquet(options.path)
    )


def gather(store: Store, options: argparse.Namespace) -> None:
    """Overwrite the support files table with the files in a folder's kind=<kind> subfolders."""
    _get_control_table(store, "support_files").replace(
        read_support_files(store.spark, options.folder)
    )


def register(store: Store, options: argparse.Namespace) -> None:
    """Add the tables requested in the support files to the registry."""
    registration = register_tables(
        _get_control_table(store, "table_registry"),
        _read_support_files(store, "bulk_request"),
        _read_support_files(store, "report_request"),
        _get_control_table(store, "data_dictionary").read(),
        _get_control_table(store, "source_columns").read(),
    )
    registration.report_to(store)
    _save_and_show_report(store, "request_outcomes", registration.outcomes, "file_path")
    _save_and_show_report(store, "name_clashes", registration.clashes, "file_path")


def deploy(store: Store, options: argparse.Namespace) -> None:
    """Create or migrate tables with a pending schema refresh."""
    registry = _get_control_table(store, "table_registry")
    columns = _get_control_table(store, "source_columns").read()
    sample_headers = read_header_names(_read_support_files(store, "sample_extract"))
    dictionary = _get_control_table(store, "data_dictionary").read()
    catalog = filter_by_environment(
        _get_control_table(store, "catalog_columns").read(), "source"
    )
    bulk_result = deploy_bulk_schemas(
        store, registry, columns, sample_headers, dictionary
    )
    report_result = deploy_report_schemas(store, registry, columns, catalog)
    for table_id, reason in {**bulk_result.skipped, **report_result.skipped}.items():
        print(f"{table_id} skipped: {reason}")


def fetch(store: Store, options: argparse.Namespace) -> None:
    """Download, decrypt and unpack new packages for the active schedules."""
    control = _get_control_table(store, "batch_control").read()
    key = options.key_file.read_bytes()
    log = fetch_extracts(store, control, options.remote, options.landing, key)
    counts = log.read().groupBy("run_id", "outcome").count()
    _save_and_show_report(store, "fetched_files", counts, F.desc("run_id"), "outcome")


def load(store: Store, options: argparse.Namespace) -> None:
    """Apply pending schema refreshes and load new data files into the history and current layers."""
    if options.batch:
        record_schedule_run(store, options.batch, options.now)
    layers = [Layer.CURRENT] if options.no_history else [Layer.HISTORY, Layer.CURRENT]
    registry = _get_control_table(store, "table_registry")
    records = _read_new_records(store, options, DATA)
    refresh = partial(deploy, store, options)
    outcomes = refresh_and_load(
        store, registry, refresh, records, layers, **_get_table_filters(options)
    )
    _print_outcomes(outcomes)


def deletes(store: Store, options: argparse.Namespace) -> None:
    """Soft-delete rows based on new key files."""
    records = _read_new_records(store, options, KEYS)
    settings = {
        "spare_later_runs": options.spare_later_runs,
        **_get_table_filters(options),
    }
    _print_outcomes(reconcile_tables(store, _read_registry(store), records, **settings))


def stream(store: Store, options: argparse.Namespace) -> None:
    """Apply pending schema refreshes, then ingest data and key files as they land."""
    if get_table_specs(_read_registry(store), pending=True):
        deploy(store, options)
    layers = [Layer.HISTORY, Layer.CURRENT]
    ingest_new_files(
        store,
        _read_registry(store),
        options.landing,
        layers,
        options.interval,
        flag_deletes=True,
    ).awaitTermination()


def replay(store: Store, options: argparse.Namespace) -> None:
    """Rebuild this store's tables from another store's archive."""
    archive = Intake(Store(store.spark, options.source)).archived_records()
    _save_and_show_report(
        store,
        "replayed_tables",
        replay_archive(archive, _read_registry(store), store),
        "table_id",
    )


def publish(store: Store, options: argparse.Namespace) -> None:
    """Register history tables, current tables and their views in the Spark catalog for querying."""
    metadata = (
        _get_control_table(store, name).read()
        for name in ("source_columns", "data_dictionary")
    )
    tables = publish_tables(
        store,
        _read_registry(store),
        *metadata,
        options.prefix,
        **_get_table_filters(options),
    )
    for published in tables:
        print(f"{published.spec.table_id}: {published.name}")


def warehouse(store: Store, options: argparse.Namespace) -> None:
    """Propagate changed and deleted rows to the warehouse tables listed in the registry."""
    _report_step_statuses(
        load_warehouse_tables(
            store, _read_registry(store), options.now, **_get_table_filters(options)
        )
    )


def transform(store: Store, options: argparse.Namespace) -> None:
    """Run SQL files in order for the batch's pending requests and then for its next window."""
    store.attach_views()
    mart = Mart(store, WAREHOUSE_DATASET)
    steps = {}
    for sql_path, keys in options.step:
        name = Path(sql_path).stem
        steps[name] = mart.sql_step(name, Path(sql_path).read_text(), keys.split(","))
    runner = BatchRunner(store, {options.batch: steps})
    if options.replay:
        window = DeltaWindow(make_run_id(options.now), *options.replay, adhoc=True)
        _report_step_statuses(runner.replay(options.batch, window).statuses)
        return
    while True:
        result = runner.run(options.batch, datetime.now(timezone.utc))
        _report_step_statuses(result.statuses)
        if not result.window.adhoc:
            return


def sync(store: Store, options: argparse.Namespace) -> None:
    """Copy warehouse tables to a downstream store or database according to a batch's task list."""
    sources = {
        name: table.read() for name, table in store.tables(options.dataset).items()
    }
    control = _get_control_table(store, "batch_control")
    downstream = Store(store.spark, options.downstream)
    database = options.jdbc and Database(
        store.spark, **json.loads(options.jdbc.read_text())
    )
    results = run_sync_batch(
        control,
        sources,
        downstream,
        options.batch,
        make_run_id(options.now),
        options.now,
        database,
    )
    _report_step_statuses([result.status for result in results])


def check_deliveries(store: Store, options: argparse.Namespace) -> None:
    """Load new manifests and statuses, and report mismatches with the received files."""
    statuses = _read_support_files(store, "status")
    received = Intake(store).received_files()
    manifests = audit.load_file_manifests(store, _read_support_files(store, "manifest"))
    audit.load_extract_status(store, statuses)
    manifest_checks = reconcile_manifests(
        manifests.read(), received.select("run_id", "file_name", "record_count")
    )
    row_count_checks = reconcile_row_counts(
        flatten_status_json(statuses), received, _read_registry(store)
    )
    for name, findings in (
        ("manifest_findings", manifest_checks),
        ("row_count_findings", row_count_checks),
    ):
        _save_and_show_report(
            store, name, findings.filter(F.col("verdict") != "OK"), F.desc("run_id")
        )


def sizes(store: Store, options: argparse.Namespace) -> None:
    """Show the row count and size in bytes of each table in a dataset, largest row count first."""
    table_sizes = audit.get_table_sizes(store.spark, store.tables(options.dataset))
    _save_and_show_report(
        store, f"sizes_{options.dataset}", table_sizes, F.desc("row_count")
    )


def superseded(store: Store, options: argparse.Namespace) -> None:
    """List folders not referenced by a dataset's recent table versions, for a retention job."""
    for table in store.tables(options.dataset).values():
        for folder in table.superseded_folders(options.keep_versions):
            print(folder)


def waves(store: Store, options: argparse.Namespace) -> None:
    """Show the table load order derived from the scripts in the support files."""
    load_order = compute_load_order(
        _read_support_files(store, "script"), options.schemas
    )
    _save_and_show_report(store, "load_waves", load_order, "load_wave", "table_name")


def status(store: Store, options: argparse.Namespace) -> None:
    """Show a batch's most recent runs, or their tasks."""
    build_report = task_ledger if options.tasks else run_ledger
    entries = build_report(store.ledger(options.batch).read())
    _save_and_show_report(
        store, f"status_{options.batch}", entries, F.desc("started_at")
    )


def build_parser() -> Parser:
    parser = Parser(prog="instep", description=__doc__)
    parser.add_argument("store", help="root folder of the environment")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Job, *positionals: str, locks: Sequence[str] = ()
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, gates=locks)
        for argument in positionals:
            subparser.add_argument(argument)
        if locks:
            subparser.add_argument(
                "--force", action="store_true", help="the last run was killed"
            )
        return subparser

    def add_table_filters(subparser: Parser) -> Parser:
        subparser.add_argument(
            "--module", action="append", default=[], help="default: all tables"
        )
        subparser.add_argument(
            "--table", action="append", default=[], metavar="TABLE_ID"
        )
        return subparser

    def add_ingest_command(name: str, job: Job) -> Parser:
        subparser = add_table_filters(
            add_command(name, job, "landing", locks=[REPLICATION_LOCK])
        )
        subparser.add_argument(
            "--run", action="append", default=[], type=int, help="default: all runs"
        )
        return subparser

    import_parser = add_command("import", import_table)
    import_parser.add_argument("name", choices=CONTROL_TABLES)
    import_parser.add_argument("path")
    add_command("gather", gather, "folder")
    add_command("register", register, locks=[REPLICATION_LOCK])
    add_command("deploy", deploy, locks=[REPLICATION_LOCK])
    publish_parser = add_table_filters(
        add_command("publish", publish, locks=[REPLICATION_LOCK])
    )
    publish_parser.add_argument(
        "--prefix", default="", help="put before each namespace's name"
    )

    fetch_parser = add_command("fetch", fetch, "remote", "landing", locks=[FETCH_LOCK])
    fetch_parser.add_argument(
        "--key-file", type=Path, required=True, help="holds the AES key's bytes"
    )
    load_parser = add_ingest_command("load", load)
    load_parser.add_argument("--no-history", action="store_true")
    load_parser.add_argument(
        "--batch", help="the batch whose active schedules are stamped"
    )
    add_ingest_command("deletes", deletes).add_argument(
        "--spare-later-runs", action="store_true"
    )
    stream_parser = add_command("stream", stream, "landing", locks=[REPLICATION_LOCK])
    stream_parser.add_argument(
        "--interval", help='such as "5 minutes"; default: catch up and stop'
    )
    add_command("replay", replay, "source", locks=[REPLICATION_LOCK])

    add_table_filters(add_command("warehouse", warehouse, locks=[WAREHOUSE_LOCK]))
    transform_parser = add_command(
        "transform", transform, "batch", locks=[REPLICATION_LOCK, WAREHOUSE_LOCK]
    )
    transform_parser.add_argument(
        "--step", nargs=2, action="append", required=True, metavar=("SQL", "KEYS")
    )
    transform_parser.add_argument(
        "--replay", nargs=2, type=_parse_utc_timestamp, metavar=("FROM", "TO")
    )
    sync_parser = add_command(
        "sync", sync, "batch", "downstream", locks=[WAREHOUSE_LOCK]
    )
    sync_parser.add_argument("--dataset", default=WAREHOUSE_DATASET)
    sync_parser.add_argument(
        "--jdbc", type=Path, help="JSON file with a database's url and properties"
    )

    add_command("audit", check_deliveries, locks=[AUDIT_LOCK])
    add_command("sizes", sizes, "dataset")
    # Acquire all locks: an in-flight write is not in any version yet, so it would look unused.
    superseded_parser = add_command(
        "superseded", superseded, "dataset", locks=ALL_LOCKS
    )
    superseded_parser.add_argument("--keep-versions", type=int, default=100)
    add_command("waves", waves).add_argument("schemas", nargs="+")
    add_command("status", status, "batch").add_argument("--tasks", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    store = Store(build_session(), options.store)
    with ExitStack() as stack:
        for lock in options.gates:
            run_id = make_run_id(datetime.now(timezone.utc))
            stack.enter_context(store.ledger(lock).exclusive_run(run_id, options.force))
        options.now = datetime.now(timezone.utc)
        options.job(store, options)
