"""Ingest landed files into a store, validating, archiving and logging each exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.operators.layers import conform_columns
from instep.operators.lookups import broadcast_if_small, join_lookup
from instep.operators.merge import get_latest_per_key
from instep.operators.records import (
    EXPECTED_COUNT,
    RECORD_COLUMNS,
    validate_records,
    summarize_file_validation,
)
from instep.operators.registry import get_table_specs
from instep.operators.routing import (
    FILE_KEYS,
    make_file_router,
    files_of,
    is_data_record,
)
from instep.runtime import distinct_values, iter_distinct_batches
from instep.sources.landing import list_files, read_records
from instep.sources.store import Store

# Every load reads the whole file log, so it is compacted after this many small writes.
MAX_LOG_WRITES = 30

# Raw records, as a single DataFrame or in batches of whole files.
Records = DataFrame | Iterable[DataFrame]

ARCHIVE_SCHEMA = (
    StructType()
    .add("record_id", "long")
    .add("run_id", "long")
    .add("landed_at", "timestamp")
    .add("file_name", "string")
    .add("record_no", "integer")
    .add("record_text", "string")
    .add(EXPECTED_COUNT, "long")
    .add("layout", "long")
    .add("reason", "string")
    .add("column_name", "string")
    .add("table_id", "string")
    .add("feed", "string")
    .add("file_kind", "string")
    .add("receipt", "integer")
)
FILE_LOG_SCHEMA = (
    StructType()
    .add("run_id", "long")
    .add("file_name", "string")
    .add("table_id", "string")
    .add("feed", "string")
    .add("file_kind", "string")
    .add("layout", "long")
    .add("record_count", "long")
    .add("reason", "string")
    .add("receipt", "integer")
)


class Intake:
    """Manages the three tables used to ingest raw files into a store.

    ``archive`` stores every record unmodified. It is partitioned by ``feed``, which identifies a
    table's files even if the table id changes, so each load reads only its own partitions.
    ``file_log`` has one row per file, and a file counts as ingested once it is logged.
    ``quarantine`` holds rejected files in full, with a reason on each invalid record. The log
    stores the schema hash (``layout``) used to validate each file, so that it can be revalidated
    after a schema change.

    Each :meth:`receive` call gets a batch number, ``receipt``, which loads use as a watermark.
    """

    def __init__(self, store: Store):
        partition_cols = ("feed", "file_kind", "receipt")
        self.archive = store.table("intake", "archive", ARCHIVE_SCHEMA, partition_cols)
        self.file_log = store.table("intake", "file_log", FILE_LOG_SCHEMA)
        self.quarantine = store.table("intake", "quarantine", ARCHIVE_SCHEMA)

    def last_receipt(self) -> int:
        return self.file_log.version().properties.get("receipt", 0)

    def new_records(
        self,
        landing_paths: str | Sequence[str],
        registry: DataFrame,
        file_kind: str,
        **criteria,
    ) -> Iterator[DataFrame]:
        """Read raw records from the selected tables' landed files that are not yet ingested.

        Yields batches of whole files until the listing is exhausted. Files are selected by name,
        so ingested files that remain in the landing folder are never reopened.
        """
        spark = registry.sparkSession
        table_ids = {spec.table_id for spec in get_table_specs(registry, **criteria)}
        files_df = files_of(
            list_files(spark, landing_paths), registry, file_kind, table_ids
        )
        return (
            read_records(spark, paths)
            for paths in iter_distinct_batches(self._unseen(files_df), "path")
        )

    def receive(self, routed_df: DataFrame) -> None:
        """Ingest the routed records of new files, in a single scan for all tables."""
        self._judge(self._unseen(routed_df))

    def take_in(
        self,
        records: Records,
        registry: DataFrame,
        file_kind: str,
        table_ids: Collection[str],
    ) -> None:
        """Revalidate rejected files and ingest new ones for the given tables and file kind."""
        router = make_file_router(registry, file_kind, table_ids)
        self.reconsider(router)
        for batch_df in [records] if isinstance(records, DataFrame) else records:
            self.receive(router(batch_df))

    def reconsider(self, router: Callable[[DataFrame], DataFrame]) -> None:
        """Revalidate rejected files from the archive if ``router`` assigns them a new schema.

        This recovers files that arrived before their table's registration or schema refresh.
        """
        if not self.file_log.exists():
            return
        is_rejected = F.col("reason").isNotNull() | F.col("feed").isNull()
        routed_df = router(
            self.received_files()
            .filter(is_rejected)
            .select(*FILE_KEYS, "receipt", "layout")
        )
        retry_df = routed_df.filter(
            F.col("column_types").isNotNull()
            & (F.col("layout") != _layout_fingerprint())
        )
        if receipts := distinct_values(retry_df, "receipt"):
            join_keys = [*FILE_KEYS, "receipt"]
            records_df = join_lookup(
                self._archived(receipts),
                retry_df.select(*join_keys),
                join_keys,
                "left_semi",
            )
            self._judge(router(records_df.select(*RECORD_COLUMNS, EXPECTED_COUNT)))

    def sound_records(self, receipts: Collection[int]) -> DataFrame:
        """Return the data records of the valid files in the given receipts."""
        return self._join_rejected(receipts, "left_anti").filter(is_data_record())

    def received_files(self) -> DataFrame:
        """Return the file log, deduplicated to the latest entry for each file."""
        return get_latest_per_key(self.file_log.read(), FILE_KEYS, ["receipt"])

    def archived_records(self) -> DataFrame:
        """Return one copy of every ingested file, as raw records that another store can load."""
        latest_df = self.received_files().select(*FILE_KEYS, "receipt")
        deduped_df = join_lookup(
            self.archive.read(), latest_df, [*FILE_KEYS, "receipt"], "left_semi"
        )
        return deduped_df.select(*RECORD_COLUMNS, EXPECTED_COUNT)

    def _judge(self, routed_df: DataFrame) -> None:
        receipt = self.last_receipt() + 1
        metadata_cols = {"layout": _layout_fingerprint(), "receipt": F.lit(receipt)}
        validated_df = validate_records(routed_df).withColumns(metadata_cols)
        self.archive.replace_where(
            F.col("receipt") == receipt,
            conform_columns(validated_df, ARCHIVE_SCHEMA),
            [str(receipt)],
        )
        summary_df = summarize_file_validation(self._archived([receipt]), "layout")
        self.file_log.append(
            summary_df.withColumn("receipt", F.lit(receipt)), receipt=receipt
        )
        if len(self.file_log.version().paths) > MAX_LOG_WRITES:
            self.file_log.rewrite(lambda df: df.hint("rebalance"))

        pending_receipts = range(
            self.quarantine.version().properties.get("receipt", 0) + 1, receipt + 1
        )
        self.quarantine.append(
            self._join_rejected(pending_receipts, "left_semi"), receipt=receipt
        )

    def _unseen(self, routed_df: DataFrame) -> DataFrame:
        if not self.file_log.exists():
            return routed_df
        return routed_df.join(self._logged(F.lit(True)), [*FILE_KEYS], "left_anti")

    def _archived(self, receipts: Collection[int]) -> DataFrame:
        records_df = self.archive.read_labelled([str(receipt) for receipt in receipts])
        return records_df.filter(F.col("receipt").isin(list(receipts)))

    def _join_rejected(self, receipts: Collection[int], how: str) -> DataFrame:
        is_rejected = (
            F.col("receipt").isin(list(receipts)) & F.col("reason").isNotNull()
        )
        rejected_df = self._logged(is_rejected, "receipt")
        return self._archived(receipts).join(rejected_df, [*FILE_KEYS, "receipt"], how)

    def _logged(self, condition: Column, *extra_cols: str) -> DataFrame:
        """Return matching file log entries, broadcast if small to avoid shuffling the records."""
        files_df = (
            self.file_log.read().filter(condition).select(*FILE_KEYS, *extra_cols)
        )
        return files_df if self.file_log.is_small() else broadcast_if_small(files_df)


def _layout_fingerprint() -> Column:
    """Hash the list of column types that a routed file is validated against."""
    return F.xxhash64("column_types", F.array_size("column_types"))
