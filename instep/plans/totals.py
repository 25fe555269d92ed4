"""Post-load step that incrementally refreshes grouped totals, such as account balances."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.types import NUMERIC, exact_difference
from instep.plans.writes import SOURCE_VERSION, merge_into, source_version
from instep.runtime import materialize
from instep.sources.table import Table


def refresh_totals(
    totals: Table,
    source: Table,
    group_cols: Sequence[str],
    sums: Mapping[str, str],
    count_column: str = "line_count",
) -> None:
    """Refresh the row count and ``sums`` (output column to source column) for each group.

    Only source files added or removed since the last refresh are read, and their rows are added to
    or subtracted from the totals. A row that changes group is subtracted from its old group, and
    empty groups are deleted. Falls back to a full recompute if that would read no more files.

    The source version is committed atomically with the totals, so a retry cannot double count.
    """
    applied_version = source_version(totals)
    latest_version = source.version().number
    if applied_version == latest_version and totals.exists():
        return
    measure_cols = [count_column, *sums]

    def to_signed_deltas(df: DataFrame, positive: bool) -> DataFrame:
        deltas = [F.lit(1 if positive else -1).cast("long").alias(count_column)]
        for name, source_col in sums.items():
            zero = F.lit(0).cast(data_type := df.schema[source_col].dataType)
            value = F.coalesce(source_col, zero)
            # Spark's unary minus rounds a decimal to 34 digits.
            negated = exact_difference(zero, value) if data_type == NUMERIC else -value
            deltas.append((value if positive else negated).alias(name))
        return df.select(*group_cols, *deltas)

    def sum_by_group(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )

    source_df, (added_df, removed_df) = source.read(
        latest_version
    ), source.changes_between(applied_version, latest_version)
    if len(added_df.inputFiles()) + len(removed_df.inputFiles()) >= len(
        source_df.inputFiles()
    ):
        totals.replace(
            sum_by_group(to_signed_deltas(source_df, True)),
            **{SOURCE_VERSION: latest_version},
        )
        return

    # Rows that were only copied to a new file cancel out here, so their groups are not rewritten.
    net_df = sum_by_group(
        to_signed_deltas(added_df, True).unionByName(
            to_signed_deltas(removed_df, False)
        )
    )
    has_changed = reduce(operator.or_, (F.col(name) != 0 for name in measure_cols))
    deltas_df = materialize(net_df.filter(has_changed), "movements")

    def apply_deltas(totals_df: DataFrame) -> DataFrame:
        updated_df = sum_by_group(totals_df.unionByName(deltas_df))
        return updated_df.filter(F.col(count_column) > 0).to(totals_df.schema)

    merge_into(
        totals, deltas_df, group_cols, apply_deltas, **{SOURCE_VERSION: latest_version}
    )
