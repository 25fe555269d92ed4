"""Change history analysis over a table's delivered row versions.

Each function takes a DataFrame with a stage or history table schema. Before a key's versions are
ordered, they are deduplicated to one per run. This bounds each window partition by the number of
runs, however often the key changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from instep.functions.keys import integration_id, key_columns, normalize_key_parts
from instep.functions.names import column, quoted
from instep.model import INSERT_TIME, RECORD_ID, RUN_ID, TableSpec
from instep.operators.merge import max_row_by, get_latest_per_key
from instep.operators.warehouse import INTEGRATION_ID


def get_latest_per_run(
    delivered: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest version of each key per run, with the key, run and given columns."""
    required_columns = dict.fromkeys([RUN_ID, *spec.keys, *spec.run_order, *columns])
    projected = delivered.select(*map(quoted, required_columns))
    return get_latest_per_key(
        projected, [*spec.keys, RUN_ID], spec.run_order, aggregates
    )


def _key_window_by_run(spec: TableSpec) -> WindowSpec:
    return Window.partitionBy(*normalize_key_parts(spec.columns, spec.keys)).orderBy(
        RUN_ID
    )


def _with_key_parts(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.withColumns(normalize_key_parts(spec.columns, spec.keys))


def deduplicate_versions(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate rows on all source columns, counting how many times each was delivered."""
    return delivered.groupBy(*map(quoted, spec.columns.names)).agg(
        F.min(RECORD_ID).alias("first_record_id"),
        F.count("*").alias("times_sent"),
        F.min(RUN_ID).alias("first_run_id"),
        F.max(RUN_ID).alias("last_run_id"),
    )


def build_version_intervals(
    delivered: DataFrame, spec: TableSpec, tracked: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 intervals for each key's ``tracked`` values in the current table."""
    versions = _with_key_parts(
        get_latest_per_run(delivered, spec, [INSERT_TIME, *tracked]), spec
    )
    key_window = _key_window_by_run(spec)
    values = F.struct(*map(quoted, tracked))
    has_changed = ~values.eqNullSafe(F.lag(values).over(key_window))
    return (
        versions.withColumn("_changed", has_changed)
        .filter("_changed")
        .select(
            integration_id(spec.columns, spec.keys).alias(INTEGRATION_ID),
            F.row_number().over(key_window).alias("period_no"),
            *map(quoted, tracked),
            F.col(INSERT_TIME).alias("valid_from"),
            F.lead(INSERT_TIME).over(key_window).alias("valid_to"),
        )
    )


def merge_statistics(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each run's inserts and updates to the current table without running the merge.

    Of the ``updated_keys``, ``unchanged_keys`` were redelivered with identical values and
    ``older_keys`` were overwritten with older data.
    """
    latest = get_latest_per_run(
        delivered, spec, spec.columns.names, {"_rows": F.count("*")}
    )
    new, old = F.col("_new"), F.col("_old")
    transitions = (
        _with_key_parts(latest, spec)
        .withColumn("_new", F.struct(*map(quoted, spec.columns.names)))
        .withColumn("_old", F.lag(new).over(_key_window_by_run(spec)))
    )
    is_older = (
        new[spec.order_by] < old[spec.order_by] if spec.order_by else F.lit(False)
    )
    return transitions.groupBy(F.col(RUN_ID).alias("run_id")).agg(
        F.sum("_rows").alias("staged_rows"),
        F.count_if(old.isNull()).alias("inserted_keys"),
        F.count(old).alias("updated_keys"),
        F.count_if(new == old).alias("unchanged_keys"),
        F.count_if(is_older).alias("older_keys"),
    )


def refused_runs(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the runs per key that an ``only_if_newer`` merge would reject as stale."""
    candidates = _with_key_parts(get_latest_per_run(delivered, spec, []), spec)
    # Inside a struct, null sorts before any timestamp instead of making the comparison null.
    recency = F.struct(column(spec.order_by))
    flagged = candidates.withColumn(
        "_refused", recency < F.max(recency).over(_key_window_by_run(spec))
    )
    counts = flagged.groupBy(
        *normalize_key_parts(spec.columns, spec.keys),
        integration_id(spec.columns, spec.keys).alias(INTEGRATION_ID),
    ).agg(F.count_if("_refused").alias("refused_runs"))
    return counts.select(INTEGRATION_ID, "refused_runs")


def find_stale_rows(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys whose current row is older than a previously delivered version."""
    versions = delivered.groupBy(*key_columns(spec.columns, spec.keys)).agg(
        max_row_by(spec.delivery_order, spec.keys).alias("_current"),
        max_row_by(spec.recency_order).alias("_newest"),
    )
    current_updated_at = column(spec.order_by)
    newest_updated_at = F.col("_newest")[spec.order_by]
    return (
        versions.select("_current.*", "_newest")
        .filter(~current_updated_at.eqNullSafe(newest_updated_at))
        .select(
            integration_id(spec.columns, spec.keys).alias(INTEGRATION_ID),
            F.col(RECORD_ID).alias("current_record_id"),
            current_updated_at.alias("current_update_date"),
            F.col("_newest")[RECORD_ID].alias("newest_record_id"),
            newest_updated_at.alias("newest_update_date"),
        )
    )
