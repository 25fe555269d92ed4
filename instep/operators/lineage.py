"""Warehouse table references and table-level lineage, extracted from load scripts.

Scripts are rows of ``file_path`` and ``content``. They are searched as case-insensitive text. The
SQL is not parsed, so references inside comments also count.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.binding import let
from instep.operators.graph import longest_path_lengths, shortest_paths
from instep.runtime import materialize

IDENTIFIER_CHAR_PATTERN = "[A-Z0-9_]"
WRITE_KEYWORD = "INTO"


def _extract_tokens(schemas: Sequence[str]) -> Column:
    """Extract a script's ``SCHEMA.TABLE`` references and write keywords in order of appearance."""
    schema_pattern = "|".join(re.escape(schema.upper()) for schema in schemas)
    token_pattern = rf"(?:{schema_pattern})\.{IDENTIFIER_CHAR_PATTERN}++|{WRITE_KEYWORD}(?!{IDENTIFIER_CHAR_PATTERN})"
    pattern = rf"(?<!{IDENTIFIER_CHAR_PATTERN})(?=({token_pattern}))"
    return F.regexp_extract_all(F.upper("content"), F.lit(pattern), 1)


def extract_table_references(scripts: DataFrame, schemas: Sequence[str]) -> DataFrame:
    """Return the distinct tables in ``schemas`` that each script references, without a shuffle."""
    references = F.array_distinct(
        F.array_remove(_extract_tokens(schemas), WRITE_KEYWORD)
    )
    return scripts.select("file_path", F.explode(references).alias("mention")).select(
        "file_path",
        F.substring_index("mention", ".", 1).alias("schema_name"),
        F.substring_index("mention", ".", -1).alias("table_name"),
    )


def extract_script_lineage(scripts: DataFrame, schemas: Sequence[str]) -> DataFrame:
    """Return the tables each script ``writes`` (the first after each INTO) and ``reads``."""

    def classify_references(tokens: Column) -> Column:
        def filter_references(is_write: bool) -> Column:
            matches = F.filter(
                tokens,
                lambda _, i: F.get(tokens, i - 1).eqNullSafe(WRITE_KEYWORD) == is_write,
            )
            return F.array_distinct(F.array_remove(matches, WRITE_KEYWORD))

        return F.struct(
            filter_references(True).alias("writes"),
            filter_references(False).alias("reads"),
        )

    return scripts.select(
        "file_path",
        F.inline(F.array(let(_extract_tokens(schemas), classify_references))),
    )


def _build_lineage_edges(lineage: DataFrame) -> DataFrame:
    targets = lineage.select("reads", F.explode("writes").alias("dst"))
    edges = targets.select(F.explode("reads").alias("src"), "dst")
    return edges.filter(F.col("src") != F.col("dst")).distinct()


def compute_downstream_impact(scripts: DataFrame, schemas: Sequence[str]) -> DataFrame:
    """Return the downstream tables to reload after each table, with their distance in hops."""
    paths = shortest_paths(
        _build_lineage_edges(extract_script_lineage(scripts, schemas))
    )
    return paths.withColumnsRenamed(
        {"src": "upstream_table", "dst": "downstream_table"}
    )


def compute_load_order(scripts: DataFrame, schemas: Sequence[str]) -> DataFrame:
    """Assign each table the first load wave after its dependencies (null if blocked by a cycle)."""
    lineage = materialize(extract_script_lineage(scripts, schemas), "scripts")
    nodes = lineage.select(
        F.explode(F.concat("writes", "reads")).alias("node")
    ).distinct()
    edges = _build_lineage_edges(lineage)
    in_degrees = edges.groupBy(F.col("dst").alias("node")).count()
    return (
        longest_path_lengths(nodes, edges)
        .join(in_degrees, "node", "left")
        .select(
            F.col("node").alias("table_name"),
            F.col("steps").alias("load_wave"),
            F.coalesce("count", F.lit(0)).alias("feeder_count"),
        )
    )
