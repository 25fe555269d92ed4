"""Fetch the source's encrypted extract packages into the landing folder.

The source writes packages to ``<remote>/<schedule id>/<run id>/<name>``, on any file system that
Spark can read. A package is a ZIP archive of extract files, encrypted with AES-GCM in the format
of Spark's ``aes_encrypt``. Packages are downloaded, decrypted and unpacked on the executors.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from instep.operators.schedules import list_schedules
from instep.runtime import iter_distinct_batches, ship_module_to_executors
from instep.sources import files
from instep.sources.files import save_on_executor
from instep.sources.store import Store
from instep.sources.table import Table

FETCH_LOG_SCHEMA = (
    StructType()
    .add("schedule_id", "string")
    .add("run_id", "long")
    .add("package_name", "string")
    .add("file_name", "string")
    .add("size_bytes", "long")
    .add("outcome", "string")
)
PACKAGE_KEYS = FETCH_LOG_SCHEMA.names[:3]

LANDED = "LANDED"
NOT_DECRYPTED = "NOT_DECRYPTED"
NOT_UNPACKED = "NOT_UNPACKED"
NAME_TAKEN = "NAME_TAKEN"

_PACKAGE_PATH_PATTERN = r"/([^/]+)/(-?\d+)/([^/]+)\z"

ship_module_to_executors(__name__)


def fetch_extracts(
    store: Store, control_df: DataFrame, remote: str, landing: str, key: bytes
) -> Table:
    """Extract new packages for active schedules into ``landing`` and return the fetch log table.

    A package counts as fetched once any of its files has landed. A package that fails to decrypt
    or unpack is logged and retried on the next call, without affecting the others.
    """
    spark = store.spark
    log = store.table("audit", "fetch_log", FETCH_LOG_SCHEMA)
    if not files.exists(spark, remote):
        return log
    active_df = (
        list_schedules(control_df).where("is_active").select("schedule_id").distinct()
    )
    fetched_df = (
        log.read().where(F.col("outcome") == LANDED).select(*PACKAGE_KEYS).distinct()
    )
    pending_df = (
        _parse_package_paths(files.read_files(spark, remote))
        .join(active_df, "schedule_id", "left_semi")
        .join(fetched_df, PACKAGE_KEYS, "left_anti")
    )
    for paths in iter_distinct_batches(pending_df, "path"):
        packages_df = _parse_package_paths(files.read_files(spark, paths))
        decrypted_df = packages_df.select(
            *PACKAGE_KEYS, F.try_aes_decrypt("content", F.lit(key)).alias("zipped")
        )
        unpack = partial(_unpack_packages, files.qualify_path(spark, landing))
        log.append(decrypted_df.mapInArrow(unpack, FETCH_LOG_SCHEMA))
    return log


def _parse_package_paths(df: DataFrame) -> DataFrame:
    schedule, run, name = (
        F.regexp_extract("path", _PACKAGE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_df = df.withColumns(
        dict(zip(PACKAGE_KEYS, (schedule, run.try_cast("long"), name)))
    )
    return parsed_df.where(F.col("run_id").isNotNull())


def _unpack_packages(
    landing: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = []
        for package in batch.to_pylist():
            folder = f"{landing}/run_id={package['run_id']}"
            entries += [
                package | entry
                for entry in _unpack_archive(package.pop("zipped"), folder)
            ]
        yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(FETCH_LOG_SCHEMA))


def _unpack_archive(zip_bytes: bytes | None, folder: str) -> list[dict]:
    """Verify all checksums, then extract the archive into ``folder``, flattening its directories."""
    if zip_bytes is None:
        return [{"outcome": NOT_DECRYPTED}]
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        is_valid = archive.testzip() is None
    except (zipfile.BadZipFile, zlib.error):
        is_valid = False
    if not is_valid:
        return [{"outcome": NOT_UNPACKED}]

    entries = []
    for member in archive.infolist():
        name = posixpath.basename(member.filename.replace("\\", "/"))
        if name.strip("."):
            with archive.open(member) as content:
                outcome = (
                    LANDED
                    if save_on_executor(content, f"{folder}/{name}")
                    else NAME_TAKEN
                )
            entries.append(
                {"file_name": name, "size_bytes": member.file_size, "outcome": outcome}
            )
    return entries
