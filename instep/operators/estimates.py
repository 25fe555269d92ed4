"""Approximate statistics on delivered data. Tasks shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.keys import normalize_key_parts, normalize_key
from instep.functions.names import column
from instep.functions.times import whole_seconds_between
from instep.model import INSERT_TIME, RUN_ID, TableSpec

# 2 ** 16 HyperLogLog buckets give a standard error of 0.4%.
SKETCH_BITS = 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_distinct_keys(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """Estimate the distinct key count of each run and the cumulative count after it."""
    # xxhash64 skips nulls, so also hash a null indicator for each key part.
    parts = normalize_key_parts(spec.columns, spec.keys).values()
    key_hash = F.xxhash64(*(term for part in parts for term in (part, part.isNull())))
    run_sketches = delivered.groupBy(F.col(RUN_ID).alias("run_id")).agg(
        F.count("*").alias("staged_rows"),
        F.hll_sketch_agg(key_hash, SKETCH_BITS).alias("keys"),
    )
    cumulative_sketch = F.hll_union_agg("keys").over(Window.orderBy("run_id"))
    return run_sketches.select(
        "run_id",
        "staged_rows",
        F.hll_sketch_estimate("keys").alias("run_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def estimate_replication_lag(
    delivered: DataFrame, spec: TableSpec, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-run percentiles of the lag from source update to load, in seconds."""
    lag = whole_seconds_between(column(spec.order_by), INSERT_TIME)
    quantiles = F.percentile_approx(
        lag, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    timestamped = delivered.filter(column(spec.order_by).isNotNull())
    return timestamped.groupBy(F.col(RUN_ID).alias("run_id")).agg(
        F.count("*").alias("row_count"),
        F.max(lag).alias("max_lag_seconds"),
        *(quantiles[i].alias(f"lag_p{p}") for i, p in enumerate(percentiles)),
    )


def find_heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Find the key values that account for at least ``share`` of all rows, in a single scan.

    Values below ``share / 2`` are never reported. The sketch tracks enough values to keep its
    error under ``share / 20``, and the threshold is midway between ``share / 2`` and ``share``.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(100 / share)
    values = df.select(
        normalize_key(column(key), df.schema[key].dataType).alias("value")
    )
    summary = values.agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k(value, {top_k}, {max_tracked})").alias("top"),
    )
    return (
        summary.select("total", F.inline("top"))
        .filter(F.col("count") >= F.col("total") * (0.75 * share))
        .select(F.col("item").alias(key), F.col("count").alias("estimated_rows"))
    )
