"""Folder listings, small control files and distributed copies on the cluster's file systems."""

from __future__ import annotations

import hashlib
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.runtime import read_with_batched_listing, ship_module_to_executors

COPY_BUFFER_BYTES = 8 << 20
MAX_FILES_SAMPLED = 32

ship_module_to_executors(__name__)


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's config."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it in listings."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted child names matching a glob, or an empty list if the folder is missing."""
    fs, glob = _resolve(spark, f"{literal_path(folder)}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob) or ()]


def get_last_child_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last name :func:`list_child_names` would list, without fetching the others."""
    fs, glob = _resolve(spark, f"{literal_path(folder)}/{pattern}")
    statuses = fs.globStatus(glob)
    return statuses[-1].getPath().getName() if statuses else None


def get_size_and_file_count(spark: SparkSession, path: str) -> tuple[int, int]:
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def input_size_exceeds(df: DataFrame, limit_bytes: int) -> bool:
    """Check whether the total input file size exceeds a limit, stopping as soon as it does."""
    sizes = (
        get_size_and_file_count(df.sparkSession, unquote(uri))[0]
        for uri in df.inputFiles()
    )
    return any(total > limit_bytes for total in accumulate(sizes))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files from a sample."""
    uris = sorted(df.inputFiles())
    sampled_uris = uris[:: len(uris) // MAX_FILES_SAMPLED + 1]
    sampled_bytes = sum(
        get_size_and_file_count(df.sparkSession, unquote(uri))[0]
        for uri in sampled_uris
    )
    return sampled_bytes * len(uris) // max(len(sampled_uris), 1)


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    fs, target = _resolve(spark, path)
    temp_path = target.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise FileExistsError(path)


def read_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return one row per file at or under the paths. ``content`` is read only if selected."""
    escaped_paths = [*map(literal_path, [paths] if isinstance(paths, str) else paths)]

    def read_binary_files(session: SparkSession) -> DataFrame:
        reader = session.read.format("binaryFile").option("recursiveFileLookup", True)
        return reader.load(escaped_paths).select("*", "_metadata")

    return read_with_batched_listing(spark, read_binary_files)


def _resolve_on_executor(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path with PyArrow, since Python tasks cannot access JVM file systems."""
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), uri_path
    scheme = "s3" if scheme == "s3a" else scheme
    fs, root = arrow_fs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return fs, root.rstrip("/") + uri_path


def save_on_executor(content: BinaryIO, path: str) -> bool:
    """Stream ``content`` to a new file from a task and return whether the file now matches it.

    The write is atomic and idempotent. An existing file is compared by checksum instead of being
    overwritten, so retried or duplicate task attempts are safe.
    """
    fs, target = _resolve_on_executor(path)
    if fs.get_file_info(target).type != arrow_fs.FileType.NotFound:
        with fs.open_input_stream(target, compression=None) as existing:
            return _checksum(existing) == _checksum(content)
    folder = posixpath.dirname(target)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None) as sink:
        shutil.copyfileobj(content, sink, COPY_BUFFER_BYTES)
    fs.move(temp_path, target)
    return True


def _checksum(content: BinaryIO) -> bytes:
    digest = hashlib.sha256()
    while chunk := content.read(COPY_BUFFER_BYTES):
        digest.update(chunk)
    return digest.digest()


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            fs, source = _resolve_on_executor(file["path"])
            with fs.open_input_stream(source, compression=None) as content:
                if not save_on_executor(content, file["target"]):
                    raise FileExistsError(
                        f"{file['target']} differs from {file['path']}"
                    )
        yield batch.select(["length"])


def copy_folders(
    spark: SparkSession, source: str, subfolders: Sequence[str], target: str
) -> None:
    """Copy the given subfolders of ``source`` to ``target``, file by file on the executors."""
    source, target = qualify_path(spark, source), qualify_path(spark, target)
    files_df = read_files(spark, [f"{source}/{name}" for name in subfolders]).select(
        "path", "length"
    )
    relative_path = F.substr("path", F.lit(len(source) + 1))
    copy_plan_df = files_df.withColumn("target", F.concat(F.lit(target), relative_path))
    copy_plan_df.mapInArrow(_copy_files, "length long").write.format("noop").mode(
        "append"
    ).save()
