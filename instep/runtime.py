"""Spark session setup and helpers for materializing and collecting intermediate results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Control data (registry rows, run ids, task lists) drives jobs, so it is collected to the driver.
MAX_CONTROL_ROWS = 200_000

# Maximum number of listed files to process per batch.
PORTION_SIZE = 20_000

# Config key and default for the number of tables or tasks processed concurrently.
CONCURRENT_JOBS = ("spark.instep.concurrentJobs", "8")

# Adaptive query execution coalesces small shuffle partitions, but never adds any.
CLUSTER_SHUFFLE_PARTITIONS = 8192

# Starting a task costs far more than listing one path.
LISTING_TASKS_PER_CORE = 2
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # INT96 timestamps have no statistics, so delta window filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A merge rewrites whole files, so cap file size regardless of shuffle partition size.
    "spark.sql.files.maxRecordsPerFile": "5000000",
    # Each table generates its own code, so a module load exceeds the default of 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "instep",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. The library also works with any session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    has_partition_conf = spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    )
    if not has_partition_conf and not _is_local(spark):
        spark.conf.set("spark.sql.shuffle.partitions", CLUSTER_SHUFFLE_PARTITIONS)
    return spark


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with an independent copy of the current session's configuration."""
    cloned = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned.conf.getAll.items():
        # Cluster-level configs cannot be set at runtime and already apply to all sessions.
        with suppress(AnalysisException):
            cloned.conf.set(key, value)
    return cloned


def read_with_batched_listing(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read_fn``, listing its paths with a few tasks per core instead of one per path.

    A stream keeps using the listing config of the session that created it, so the files are read
    in a cloned session and passed back through a global temp view.
    """
    listing_session = clone_session(spark)
    num_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    listing_session.conf.set(
        _LISTING_PARALLELISM_CONF,
        min(num_tasks, int(spark.conf.get(_LISTING_PARALLELISM_CONF))),
    )
    view_name = f"listed_{uuid.uuid4().hex}"
    read_fn(listing_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="instep-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to the checkpoint directory.

    The result survives executor loss, and its file sizes let Spark choose a join strategy.
    """
    scratch_path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect control data, raising instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"more than {limit} {description}; run the job on a narrower selection"
        )
    return collected


def distinct_values(rows: DataFrame, col_name: str) -> list:
    """Return the sorted distinct values of a non-null control column, such as a run id."""
    distinct_rows = collect_bounded(
        rows.select(col_name).distinct(), f"values of {col_name}"
    )
    return sorted(row[0] for row in distinct_rows)


def iter_distinct_batches(rows: DataFrame, col_name: str) -> Iterator[list]:
    """Yield a column's sorted distinct values, such as file paths, with no limit on the total.

    Values are fetched one partition at a time and batched in lists of up to :data:`PORTION_SIZE`.
    """
    values = (
        row[0]
        for row in rows.select(col_name).distinct().orderBy(col_name).toLocalIterator()
    )
    while batch := list(islice(values, PORTION_SIZE)):
        yield batch


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a local relation from control rows, so reading it needs no Python worker."""
    schema = _to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.read.load([], "parquet", _to_struct_type(schema)).limit(0)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so small tables share the cluster."""
    with ThreadPoolExecutor(int(spark.conf.get(*CONCURRENT_JOBS))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def ship_module_to_executors(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialized with tasks.

    Executors then need pyarrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
