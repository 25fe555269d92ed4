"""Read the landing directory as one row per raw CSV record.

A file for run R is stored at ``<folder>/run_id=R/<name>``. A very large file may instead be a
directory ``<folder>/run_id=R/file_name=<name>/`` of parts, concatenated in name order. A multipart
file is complete once its directory contains the marker ``records=<number of data records>``.

The first line is always the header, so an unbalanced quote in it cannot consume data rows. After
it, a line break ends a record unless an odd number of quotes precedes it. Files that fit in one
task are split here, and larger ones by :mod:`instep.sources.blocks`, with identical results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from instep.functions.csv_text import has_valid_quoting, split_fields, strip_bom
from instep.functions.names import decode_uri
from instep.operators.lookups import broadcast_if_small
from instep.operators.records import EXPECTED_COUNT, RECORD_COLUMNS
from instep.operators.routing import FILE_KEYS, is_data_record
from instep.runtime import materialize
from instep.sources import files
from instep.sources.blocks import read_in_blocks
from instep.sources.files import save_on_executor

WHOLE_FILE_BYTES = 32 << 20
# A file is written in parts only if it has more records than this.
RECORDS_PER_PART = 20_000
RECORDS_PER_TASK = 250_000

# Landing path suffix: the run ID, then either a directory with a part or marker, or a plain file.
LANDED_PATH = r"/run_id=(-?\d+)/(?:file_name=([^/]+)/(?:records=(\d+)(?:/[^/]+)?|[^/]+)|([^/]+))\z"

# Spark's placeholder for an empty value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_IN_NAME = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""

_RECORD_PATTERN = r'(?!\z)(\A[^\n]*+|(?:[^"\n]++|"[^"]*+"?+)*+)\n?'
_UNQUOTED_LINE_BREAK = r'\A(?:[^"\n]++|"[^"]*+")*+\n'
_IDS_PER_MICROSECOND = 1024


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List each landed file's ``run_id``, ``file_name`` and ``path`` without opening it."""
    files_df = files.read_files(spark, paths)
    parsed_df = files_df.select(
        *_parse_file_uri(F.col("_metadata.file_path")), landed_path()
    )
    return parsed_df.dropna(subset="path")


def landed_path() -> Column:
    """Return ``path`` for a plain file, the file's directory for a marker, or null for a part."""
    folder = F.regexp_extract(
        "path", r"(?s)\A(.*/file_name=[^/]+)/records=\d+(?:/[^/]+)?\z", 1
    )
    is_part = F.col("path").rlike(r"/file_name=[^/]+/[^/]+\z")
    return F.when(folder != "", folder).when(~is_part, F.col("path")).alias("path")


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the landing directory, or a subset of its runs or files, as raw records.

    ``record_id`` gives the delivery order within a run: by arrival time, file name and position.
    ``promised_count`` is the expected record count from the file's marker, if it has one.
    """
    files_df = files.read_files(spark, paths)
    metadata_df = materialize(_describe_files(files_df), "listing")
    is_large = (F.array_size("parts") > 1) | (F.col("length") > whole_file_bytes)
    parts_df = metadata_df.filter(is_large).select(
        *FILE_KEYS, F.explode("parts").alias("uri")
    )
    parts_df = parts_df.withColumn("part", F.xxhash64("uri"))
    # Safe to collect: the driver already holds these paths from Spark's file listing.
    large_files = [
        [*parts]
        for _, parts in groupby(
            sorted(parts_df.collect()), key=lambda row: row[: len(FILE_KEYS)]
        )
    ]

    uri = F.col("_metadata.file_path")
    in_large_file = F.xxhash64(uri).isin(
        [row.part for parts in large_files for row in parts]
    )
    is_marker = F.regexp_extract(uri, LANDED_PATH, 3) != ""
    records_df = _split_whole_files(files_df.filter(~in_large_file & ~is_marker))
    if large_files:
        split_df = read_in_blocks(
            spark, [{row.part: row.uri for row in parts} for parts in large_files]
        )
        text = F.col("record_text")
        text = F.when(is_data_record(), text).otherwise(strip_bom(text))
        split_df = split_df.join(broadcast_if_small(parts_df), "part").withColumn(
            "record_text", text
        )
        records_df = records_df.union(split_df.select(*records_df.columns))
    return (
        records_df.join(broadcast_if_small(metadata_df.drop("parts")), [*FILE_KEYS])
        .withColumn("record_id", F.col("first_id") + F.col("record_no"))
        .withColumn("record_no", F.col("record_no").cast("int"))
        .withColumn("record_text", F.regexp_replace("record_text", r"\r\z", ""))
        .select(*RECORD_COLUMNS, EXPECTED_COUNT)
    )


def write_records(
    records_df: DataFrame, landing_dir: str, records_per_part: int = RECORDS_PER_PART
) -> None:
    """Write records to a landing directory as their source CSV files, in parts and with markers.

    A file without a header gets an empty one, so its first record remains a data record. A record
    with an unquoted line break has its fields quoted, so it is read back as a single record.
    """
    header_struct = F.when(
        ~is_data_record(), F.struct("record_id", "record_text")
    ).alias("header")
    header = F.translate(
        F.coalesce(F.min("header")["record_text"], F.lit("")), "\n", " "
    )
    # Grouping by the header pre-aggregates all data records of a file into one row.
    summary_df = (
        records_df.groupBy(*FILE_KEYS, header_struct).count().groupBy(*FILE_KEYS)
    )
    count = F.sum(F.when(F.col("header").isNull(), F.col("count")).otherwise(0))
    summary_df = materialize(
        summary_df.agg(header.alias("record_text"), count.alias("records")), "files"
    )

    text, quote = F.col("record_text"), F.lit('"')
    quoted = F.concat(quote, F.array_join(split_fields(text), '","'), quote)
    needs_quoting = (
        text.contains("\n") & text.rlike(_UNQUOTED_LINE_BREAK) & has_valid_quoting(text)
    )
    sort_keys = [*FILE_KEYS, "record_no", "record_id"]
    part = F.floor(F.greatest("record_no", F.lit(0)) / records_per_part)
    total_records = summary_df.agg(F.sum("records")).first()[0] or 0
    num_partitions = max(
        records_df.sparkSession.sparkContext.defaultParallelism,
        total_records // RECORDS_PER_TASK,
    )
    lines_df = (
        records_df.filter(is_data_record())
        .select(
            *sort_keys,
            F.when(needs_quoting, quoted).otherwise(text).alias("record_text"),
        )
        .unionByName(summary_df.drop("records"), allowMissingColumns=True)
        .repartitionByRange(num_partitions, *FILE_KEYS, part)
        .sortWithinPartitions(*sort_keys)
    )
    line = F.concat_ws("", text, F.lit("\r\n"))
    _write_landing_files(
        lines_df, landing_dir, F.format_string("part-%010d", part), line
    )
    markers_df = summary_df.repartition(num_partitions, *FILE_KEYS)
    _write_landing_files(
        markers_df, landing_dir, F.format_string("records=%d", "records"), F.lit("\n")
    )


def _write_landing_files(
    df: DataFrame, landing_dir: str, name: Column, content: Column
) -> None:
    """Write a task's consecutive rows per file to its directory, using the first row's ``name``.

    Spark's writer would stage every directory and then move them into place sequentially. Markers
    already tell readers when a file is complete, so tasks write directly to the final location.
    """
    landing_dir = files.qualify_path(df.sparkSession, landing_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (run_id, file_name), file_rows in groupby(rows, key=itemgetter(0, 1)):
            escaped = re.sub(
                _UNSAFE_IN_NAME, lambda match: f"%{ord(match[0]):02X}", file_name or ""
            )
            *_, output_name, first_line = next(file_rows)
            path = f"{landing_dir}/run_id={run_id}/file_name={escaped or _HIVE_DEFAULT_PARTITION}/{output_name}"
            with SpooledTemporaryFile(WHOLE_FILE_BYTES) as buffer:
                for line in chain([first_line], map(itemgetter(-1), file_rows)):
                    buffer.write(line)
                buffer.seek(0)
                if not save_on_executor(buffer, path):
                    raise FileExistsError(
                        f"{path} has landed before with other content"
                    )
            yield pa.record_batch({"path": [path]})

    output_df = df.select(
        *FILE_KEYS, name.alias("name"), content.cast("binary").alias("content")
    )
    output_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _describe_files(files_df: DataFrame) -> DataFrame:
    """Return ``parts``, ``length``, ``landed_at`` and ``first_id`` for each complete file.

    IDs are timestamp-based. Each file reserves one ID per byte, and later files start after them.
    """
    uri = F.col("_metadata.file_path")
    folder, expected_count = (
        F.regexp_extract(uri, LANDED_PATH, group) for group in (2, 3)
    )
    metadata_df = files_df.groupBy(*_parse_file_uri(uri)).agg(
        F.collect_list(F.when(expected_count == "", uri)).alias("parts"),
        F.sum("length").alias("length"),
        F.max("modificationTime").alias("landed_at"),
        F.max(expected_count.try_cast("long")).alias(EXPECTED_COUNT),
        F.max((folder == "") | (expected_count != "")).alias("is_complete"),
    )
    window = Window.partitionBy("run_id").orderBy("landed_at", "file_name")
    id_offset = F.sum(F.col("length") + 1).over(window) - F.col("length") - 1
    base_id = F.unix_micros("landed_at") * _IDS_PER_MICROSECOND - F.col("taken")
    offsets_df = metadata_df.filter("is_complete").withColumn("taken", id_offset)
    return offsets_df.withColumn(
        "first_id", F.col("taken") + F.max(base_id).over(window)
    )


def _parse_file_uri(uri: Column) -> list[Column]:
    """Extract the run ID and file name from a URI. Spark double-encodes directory names."""
    run_id, folder, name = (
        F.regexp_extract(uri, LANDED_PATH, group) for group in (1, 2, 4)
    )
    path_error = F.raise_error(
        F.concat(F.lit("not directly in a folder run_id=<number>: "), uri)
    )
    escaped = (
        F.when(name != "", name)
        .when(folder == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(decode_uri(folder))
    )
    return [
        F.coalesce(run_id.try_cast("long"), path_error).alias("run_id"),
        decode_uri(escaped).alias("file_name"),
    ]


def _split_whole_files(files_df: DataFrame) -> DataFrame:
    content = F.col("content").cast("string")
    content_df = files_df.select(
        *_parse_file_uri(F.col("_metadata.file_path")), content
    )
    records = F.regexp_extract_all(
        strip_bom(F.col("content")), F.lit(_RECORD_PATTERN), 1
    )
    return content_df.select(
        *FILE_KEYS, F.posexplode(records).alias("record_no", "record_text")
    )
