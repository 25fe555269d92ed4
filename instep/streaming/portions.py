"""Read a directory as a stream and process it in micro-batches.

A micro-batch can be replayed after a restart, so every handler in this package is idempotent.
None uses a watermark: state is persisted in tables, and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from instep.sources.extracts import READ_OPTIONS

# By default Spark ignores files a week older than the newest, which could skip restored files.
UNLIMITED_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read the files arriving in a directory as a stream with an explicit schema."""
    defaults = {
        "maxFileAge": UNLIMITED_FILE_AGE,
        **(READ_OPTIONS if file_format == "csv" else {}),
    }
    return spark.readStream.load(folder, file_format, schema, **{**defaults, **options})


def follow(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its unique key, resuming from the checkpoint.

    The key is stable across replays. A new checkpoint produces new keys, so its micro-batches are
    not mistaken for retries of those already committed.

    With an ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Otherwise it
    processes all available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )
    return writer.foreachBatch(process_batch).start()
