"""Row numbering and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.runtime import materialize

# Maximum group size to sort and number in a single task.
MAX_GROUP_ROWS = 100_000


def add_row_numbers(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``, splitting skewed groups across tasks.

    Group sizes are checked first. If any exceeds ``max_group_rows``, the rows are range
    partitioned, and each range is numbered separately and offset by the preceding ranges' counts.
    """
    if (
        df.groupBy(*partition_by)
        .count()
        .filter(F.col("count") > max_group_rows)
        .isEmpty()
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return df.withColumn(output_col, row_number.cast("long"))

    # Range boundaries are sampled, so materialize to give both downstream plans the same ones.
    partitioned = df.repartitionByRange(*partition_by, *order_by)
    ranges = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    ranges = ranges.withColumn("_group", F.struct(*partition_by))
    running_count = F.sum("count").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = (
        ranges.groupBy("_group", "_range")
        .count()
        .select("_group", "_range", (running_count - F.col("count")).alias("_offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    with_offsets = ranges.join(offsets, ["_group", "_range"])
    return with_offsets.select(
        *df.columns, (F.col("_offset") + row_number).alias(output_col)
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by))
    )
