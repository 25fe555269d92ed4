"""Streaming ingestion of the landing directory, processing each file exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from instep.model import Layer
from instep.operators.registry import get_table_specs
from instep.operators.routing import route_files
from instep.plans.deletes import reconcile_received
from instep.plans.intake import Intake
from instep.plans.module_load import ModuleLoad
from instep.runtime import iter_distinct_batches, read_with_batched_listing
from instep.sources.landing import landed_path, read_records
from instep.sources.store import Store
from instep.streaming.portions import follow, read_stream

MAX_FILES_PER_TRIGGER = 20_000

_LISTING_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("modificationTime", "timestamp")
    .add("length", "long")
    .add("content", "binary")
)


def ingest_new_files(
    store: Store,
    registry_df: DataFrame,
    landing_dir: str,
    layers: Sequence[Layer] = (Layer.HISTORY,),
    interval: str | None = None,
    flag_deletes: bool = False,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Archive each new file, quarantine it if invalid, and load it if it contains data.

    Only the file listing is streamed. Each micro-batch's files are then read by the batch reader,
    which can split a large file across tasks. The store's file log tracks received files, so
    replaying a micro-batch is idempotent. A multipart file is not read until its marker arrives.

    Key files are only archived, unless ``flag_deletes`` is set. The registry is read at startup,
    and files that were rejected under a different schema are then revalidated.
    """
    loader = ModuleLoad(store, registry_df, "STREAM_INGEST", layers)
    specs = get_table_specs(registry_df)
    keyed_specs = [spec for spec in specs if spec.keys]
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files_per_trigger}
    listing_df = read_with_batched_listing(
        store.spark,
        lambda session: read_stream(
            session, landing_dir, _LISTING_SCHEMA, "binaryFile", **options
        ),
    )

    def load_received() -> None:
        loader.load_received(specs)
        if flag_deletes:
            reconcile_received(store, keyed_specs, spare_later_runs=True)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        for paths in iter_distinct_batches(batch_df.dropna(), "path"):
            Intake(store).receive(
                route_files(read_records(store.spark, paths), registry_df)
            )
        load_received()

    intake = Intake(store)
    previous_receipt = intake.last_receipt()
    intake.reconsider(lambda df: route_files(df, registry_df))
    if intake.last_receipt() > previous_receipt:
        load_received()
    checkpoint = store.stream_checkpoint("landing")
    return follow(listing_df.select(landed_path()), checkpoint, process_batch, interval)
