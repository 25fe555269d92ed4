"""Read and write a table's typed CSV extracts with Spark's built-in CSV data source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from instep.functions.names import column
from instep.functions.types import to_canonical_string
from instep.model import (
    AUDIT_FIELDS,
    FILE_NAME,
    INSERT_TIME,
    RECORD_ID,
    RUN_ID,
    TableSpec,
)
from instep.runtime import create_empty_df
from instep.sources import files
from instep.sources.sizing import small_tasks

# Extract format: header row, quotes escaped by doubling, preserved whitespace and UTC timestamps.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
READ_OPTIONS = {**CSV_FORMAT, "multiLine": True, "mode": "FAILFAST"}
WRITE_OPTIONS = {
    **CSV_FORMAT,
    "quoteAll": True,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable (one task per file), so cap the records per file.
    "maxRecordsPerFile": 500_000,
}


def read_extract(
    spark: SparkSession, paths: str | list[str], schema: StructType, **options
) -> DataFrame:
    """Read CSV files, applying ``schema`` by position. A malformed record fails the job."""
    return spark.read.schema(schema).options(**{**READ_OPTIONS, **options}).csv(paths)


def read_key_snapshot(
    spark: SparkSession, paths: str | list[str], spec: TableSpec
) -> DataFrame:
    """Read the files of one full key snapshot."""
    return read_extract(spark, paths, spec.key_file_columns)


def read_optional_extract(
    spark: SparkSession, folder: str, pattern: str, schema: StructType
) -> DataFrame:
    """Read a folder's files that match a glob. Return an empty DataFrame if there are none."""
    if not files.exists(spark, folder):
        return create_empty_df(spark, schema)
    return read_extract(
        spark, files.literal_path(folder), schema, pathGlobFilter=pattern
    )


def export_csv(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
    **options,
) -> None:
    """Write CSV files that round-trip through :func:`read_extract`, except for empty strings.

    Empty strings are read back as null. Unless ``append`` is set, the folder must not exist yet.
    """
    output_cols = [
        (
            to_canonical_string(column(f.name), f.dataType).alias(f.name)
            if isinstance(f.dataType, DecimalType)
            else column(f.name)
        )
        for f in df.schema
    ]
    writer = df.select(*output_cols).write.options(**{**WRITE_OPTIONS, **options})
    with small_tasks(df):
        writer.mode("append" if append else "errorifexists").partitionBy(
            *partition_by
        ).csv(folder)


@dataclass(frozen=True)
class InboundFolder:
    """A table's inbound folder, with one ``_metadata_run_id=<id>`` partition per run.

    If ``stamped`` is set, files have two trailing audit columns: each record's delivery order and
    load time. Otherwise, record ids are generated on read and the current time is used.
    ``options`` are passed to the file format, for example ``encoding`` or ``compression``.
    """

    spark: SparkSession
    folder: str
    columns: StructType
    stamped: bool = False
    file_format: str = "csv"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def file_schema(self) -> StructType:
        audit_fields = (
            [AUDIT_FIELDS[RECORD_ID], AUDIT_FIELDS[INSERT_TIME]] if self.stamped else []
        )
        return StructType([*self.columns, *audit_fields, AUDIT_FIELDS[RUN_ID]])

    def run_ids(self) -> list[int]:
        partition_names = files.list_child_names(self.spark, self.folder, f"{RUN_ID}=*")
        return sorted(int(name.partition("=")[2]) for name in partition_names)

    def read(self, run_ids: Sequence[int]) -> DataFrame:
        """Read the given runs and add the audit columns required by the staging table."""
        options = {
            **(READ_OPTIONS if self.file_format == "csv" else {}),
            **self.options,
        }
        run_paths = [
            files.literal_path(f"{self.folder}/{name}")
            for name in _run_folders(run_ids)
        ]
        reader = self.spark.read.schema(self.file_schema).options(
            **options, basePath=self.folder
        )
        df = reader.load(run_paths, self.file_format)
        audit_cols = {FILE_NAME: F.col("_metadata.file_name")}
        if not self.stamped:
            audit_cols[RECORD_ID] = F.monotonically_increasing_id()
            audit_cols[INSERT_TIME] = F.lit(datetime.now(timezone.utc))
        return df.withColumns(audit_cols)

    def deliver(self, df: DataFrame) -> None:
        """Append staged or history rows as inbound files, e.g. to feed another environment."""
        df = df.select(*map(column, self.file_schema.names))
        if self.file_format == "csv":
            export_csv(df, self.folder, [RUN_ID], append=True, **self.options)
        else:
            with small_tasks(df):
                df.write.save(
                    self.folder, self.file_format, "append", [RUN_ID], **self.options
                )

    def archive(self, run_ids: Sequence[int], archive_folder: str) -> None:
        """Copy the runs' files to the archive, leaving the inbound folder unchanged."""
        files.copy_folders(
            self.spark, self.folder, _run_folders(run_ids), archive_folder
        )


def _run_folders(run_ids: Sequence[int]) -> list[str]:
    return [f"{RUN_ID}={run_id}" for run_id in run_ids]
