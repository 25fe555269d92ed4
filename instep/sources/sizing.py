"""Bound the size of write tasks regardless of input size.

Spark sizes tasks by compressed bytes. A merge sorts each task's rows, and Parquet data takes about
twenty times its file size in memory, so a default 128 MB split needs gigabytes.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from instep.sources import files

SPLIT_BYTES = 16 << 20
# A row group is read by a single task, so it must not exceed the split size.
ROW_GROUP_BYTES = SPLIT_BYTES // 2
SHUFFLE_READ_BYTES = 32 << 20
# Shuffle data is about four times the size of the input files.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 8 << 20
# A task writes to this many partitions concurrently before falling back to a sort-based write.
OPEN_FILES_PER_TASK = 16

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_conf_lock = threading.Lock()
_active_dfs: list[DataFrame] = []
_conf_restore_stack = ExitStack()


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily limit the task size for computing ``rows``, preserving any stricter settings.

    A streaming micro-batch is already split into tasks when it arrives. To avoid buffering rows in
    those tasks too, partitioned writes send each row directly to its output file.

    The settings are session-wide, so they are restored only when the last thread exits.
    """
    spark = rows.sparkSession
    num_partitions = (
        files.estimate_input_bytes(rows) // INPUT_BYTES_PER_SHUFFLE_PARTITION
    )
    limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        # Preserve the default number of small files per task.
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_READ_BYTES,
    }
    try:
        with _conf_lock:
            _active_dfs.append(rows)
            for key, limit in limits.items():
                if _parse_bytes(spark.conf.get(key)) > limit:
                    _override_conf(spark, key, limit)
            shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
            if num_partitions > int(
                spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or shuffle_partitions
            ):
                _override_conf(spark, _INITIAL_PARTITIONS_CONF, num_partitions)
            if int(spark.conf.get(_MAX_WRITERS_CONF)) == 0:
                _override_conf(spark, _MAX_WRITERS_CONF, OPEN_FILES_PER_TASK)
        yield
    finally:
        with _conf_lock:
            _active_dfs.pop()
            if not _active_dfs:
                _conf_restore_stack.close()


def _override_conf(spark: SparkSession, key: str, value: int) -> None:
    if (previous_value := spark.conf.get(key, None)) is None:
        _conf_restore_stack.callback(spark.conf.unset, key)
    else:
        _conf_restore_stack.callback(spark.conf.set, key, previous_value)
    spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    """Parse a size setting such as ``4096``, ``16m`` or ``64MB`` into bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size[-1].isdigit()
        else int(size[:-1]) << 10 * ("kmgtp".index(size[-1]) + 1)
    )
