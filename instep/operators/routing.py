"""Route landed files to registered tables by file name."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.csv_text import build_record_pattern
from instep.functions.names import feed_name, file_ending, file_prefix
from instep.functions.types import get_pattern_for_type_name
from instep.model import BULK, DATA, KEYS, REPORT
from instep.operators.registry import (
    file_name_parts,
    iter_tables_by_id,
    is_keyed,
    key_names,
)
from instep.runtime import distinct_values, create_local_df

# A file name redelivered in a different run counts as a separate file.
FILE_KEYS = ("run_id", "file_name")

# A file name (suffix, prefix) pair.
Route = tuple[str, str]

MAX_PUSHED_PREFIXES = 8

_ROUTE_LAYOUT_SCHEMA = """
    ending string, prefix string, table_id string, feed string, file_kind string,
    column_names array<string>, column_types array<string>, key_positions array<int>,
    sound_record string"""


def is_data_record() -> Column:
    """Return a predicate that excludes the file header (record 0)."""
    return F.col("record_no") != 0


def get_file_layouts(registry: DataFrame) -> DataFrame:
    """Return the file name ``prefix`` and ``ending`` and the columns per table and file kind.

    ``column_names`` and ``column_types`` are null for tables that were never deployed.
    ``key_positions`` is 1-based and is null for tables that cannot be merged.
    """
    source_type = F.col("source_type")
    stage_schema = F.col("stage_schema")
    key_fields = F.filter(
        stage_schema, lambda field: F.array_contains(key_names(), field["name"])
    )
    columns = {
        DATA: stage_schema,
        KEYS: F.when(source_type == BULK, key_fields).otherwise(stage_schema),
    }

    def build_layout(kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("file_kind"),
            file_prefix(*file_name_parts(), kind).alias("prefix"),
            file_ending(source_type, kind).alias("ending"),
            columns[kind]["name"].alias("column_names"),
            columns[kind]["type"].alias("column_types"),
        )

    positions = F.transform(
        "keys", lambda key: F.array_position("column_names", key).cast("int")
    )
    return (
        registry.filter(source_type.isin(BULK, REPORT))
        .withColumn("keys", F.when(is_keyed(), key_names()))
        .withColumn("feed", feed_name(*file_name_parts()))
        .select(
            "table_id",
            "feed",
            "keys",
            F.inline(F.array(build_layout(DATA), build_layout(KEYS))),
        )
        .filter(F.col("prefix").isNotNull())
        .withColumn("key_positions", positions)
        .drop("keys")
    )


def route_files(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``table_id``, ``file_kind`` and the file layout to each row based on ``file_name``.

    The layout consists of the :func:`get_file_layouts` columns and ``sound_record``, the regex for
    a valid record. All added columns are null for files that match no table. Report names can be
    prefixes of one another, so the longest matching prefix is used, with ties broken by the lowest
    table id.

    The registry's size is checked as it is collected. Prefixes are then extracted with a single
    regex and layouts are broadcast-joined, so even record-level input is routed without a shuffle.
    """
    route_layouts = _get_route_layouts(registry)
    return _join_route_layouts(df, route_layouts, route_layouts, "left")


def files_of(
    df: DataFrame,
    registry: DataFrame,
    file_kind: str,
    table_ids: Collection[str] | None = None,
) -> DataFrame:
    """Return the :func:`route_files` rows for one file kind, optionally limited to ``table_ids``.

    A file name filter is pushed down to the scan so that it can skip other files.
    """
    return make_file_router(registry, file_kind, table_ids)(df)


def make_file_router(
    registry: DataFrame, file_kind: str, table_ids: Collection[str] | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable :func:`files_of` transform, reading the registry only once."""
    route_layouts = _get_route_layouts(registry)
    selected_layouts = {
        route: layout
        for route, layout in route_layouts.items()
        if layout["file_kind"] == file_kind
        and (table_ids is None or layout["table_id"] in table_ids)
    }
    name = F.col("file_name")
    prefixes = _common_prefixes(
        {prefix for _, prefix in selected_layouts}, MAX_PUSHED_PREFIXES
    )
    suffixes = {suffix for suffix, _ in selected_layouts}
    pushdown_filter = _any_of(map(name.startswith, prefixes)) & _any_of(
        map(name.endswith, suffixes)
    )
    candidate_routes = [
        (suffix, prefix)
        for suffix, prefix in route_layouts
        if prefix.startswith(tuple(prefixes))
    ]
    return lambda df: _join_route_layouts(
        df.filter(pushdown_filter), candidate_routes, selected_layouts, "inner"
    )


def _get_route_layouts(registry: DataFrame) -> dict[Route, dict]:
    """Map each route to its layout, using the lowest table id when tables share a route."""
    route_layouts = {}
    for layout in iter_tables_by_id(get_file_layouts(registry)):
        route_layouts.setdefault((layout.ending, layout.prefix), layout.asDict())
    return route_layouts


def _join_route_layouts(
    df: DataFrame,
    routes: Collection[Route],
    route_layouts: Mapping[Route, dict],
    how: str,
) -> DataFrame:
    """Find the longest route that matches each row's file name and join that route's layout."""
    name = F.col("file_name")
    suffix = prefix = F.lit("")
    for route_suffix, group in groupby(sorted(routes), key=itemgetter(0)):
        pattern = rf"(?s)\A{_longest_match_pattern([text for _, text in group])}(?=.{{{len(route_suffix)}}})"
        suffix = F.when(name.endswith(route_suffix), route_suffix).otherwise(suffix)
        prefix = F.when(
            name.endswith(route_suffix), F.regexp_extract(name, pattern, 0)
        ).otherwise(prefix)
    # Non-nullable join keys avoid an inferred null filter that would evaluate the regex twice.
    keyed = df.withColumns({"ending": suffix, "prefix": F.coalesce(prefix, F.lit(""))})
    layout_rows = [
        layout | {"sound_record": _valid_record_pattern(layout["column_types"] or ())}
        for layout in route_layouts.values()
    ]
    layouts_df = create_local_df(df.sparkSession, layout_rows, _ROUTE_LAYOUT_SCHEMA)
    return keyed.join(F.broadcast(layouts_df), ["ending", "prefix"], how).drop(
        "ending", "prefix"
    )


def _common_prefixes(strings: Collection[str], max_prefixes: int) -> list[str]:
    """Truncate strings to the greatest length that leaves at most ``max_prefixes`` distinct."""
    length = max(map(len, strings), default=0)
    while len(prefixes := {text[:length] for text in strings}) > max_prefixes:
        length -= 1
    return sorted(prefixes)


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _valid_record_pattern(type_names: Sequence[str]) -> str:
    return build_record_pattern(
        [get_pattern_for_type_name(name) for name in type_names]
    )


def _longest_match_pattern(strings: Sequence[str]) -> str:
    """Build a longest-match trie regex for ``strings``, matching shared prefixes only once."""
    branches = [
        re.escape(first_char) + _longest_match_pattern([text[1:] for text in group])
        for first_char, group in groupby(
            sorted(filter(None, strings)), key=itemgetter(0)
        )
    ]
    if "" in strings:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def summarize_landed_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its data ``record_count``, including malformed records."""
    return records.groupBy(*FILE_KEYS).agg(
        F.count_if(is_data_record()).alias("record_count")
    )


def compute_delivery_coverage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify each table as MISSING, EMPTY or DELIVERED for every run that has data files."""
    received = (
        files_of(summarize_landed_files(records), registry, DATA)
        .groupBy("run_id", "table_id")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("record_count").alias("record_count"),
        )
    )
    table_ids = F.lit(distinct_values(registry, "table_id")).cast("array<string>")
    expected = (
        received.select("run_id")
        .distinct()
        .withColumn("table_id", F.explode(table_ids))
    )
    delivery_status = (
        F.when(F.col("file_count") == 0, "MISSING")
        .when(F.col("record_count") == 0, "EMPTY")
        .otherwise("DELIVERED")
    )
    counts = expected.join(received, ["table_id", "run_id"], "left").fillna(0)
    return counts.withColumn("delivery", delivery_status)
