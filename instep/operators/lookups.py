"""Helpers for joining per-group aggregates back to their rows when join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.names import column
from instep.runtime import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 128 << 20


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate that has one row per join key.

    In a direct join, the aggregate's size is unknown until both sides have been shuffled, and
    Spark cannot split a skewed join whose input ends in an aggregate. Once materialized, the
    lookup is broadcast if its files are small; otherwise hot keys are split across tasks.
    """
    return df.join(materialize(lookup, "lookup"), list(on), how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise leave it to shuffle."""
    return F.broadcast(df) if is_broadcastable(df, max_rows) else df


def is_broadcastable(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows and few enough string bytes to broadcast."""
    string_cols = [column(name) for name, dtype in df.dtypes if dtype == "string"]
    row_count, *byte_sizes = df.agg(
        F.count("*"), *(F.sum(F.octet_length(col)) for col in string_cols)
    ).first()
    return (
        row_count <= max_rows
        and sum(filter(None, byte_sizes)) <= MAX_BROADCAST_TEXT_BYTES
    )
