"""Spark catalog views over the active data files of stored tables.

Views are persistent with a metastore. Without one, they last until the application exits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from instep.functions.names import quoted
from instep.sources import files


def build_catalog_name(*parts: str) -> str:
    """Build a quoted, qualified name. Invalid identifiers are sanitized and given a hash suffix."""

    def sanitize(part: str) -> str:
        sanitized = re.sub(r"\W", "_", part, flags=re.ASCII)
        return (
            part
            if sanitized == part
            else f"{sanitized}_{hashlib.sha256(part.encode()).hexdigest()[:6]}"
        )

    return ".".join(quoted(sanitize(part)) for part in parts)


def define_view(
    spark: SparkSession,
    view_name: str,
    folder: str,
    paths: Sequence[str],
    schema: StructType,
    column_aliases: Mapping[str, str],
) -> None:
    """Create or replace a view over Parquet paths in a folder, creating its namespace if needed."""
    has_data = any(
        files.get_size_and_file_count(spark, f"{folder}/{path}")[0] for path in paths
    )
    select_list = ", ".join(
        f"CAST({quoted(field.name) if has_data else 'NULL'} AS {field.dataType.simpleString()})"
        f" AS {quoted(column_aliases.get(field.name, field.name))}"
        for field in schema
    )
    root = files.qualify_path(spark, folder)
    joined_paths = ",".join(map(files.literal_path, paths))
    path_glob = f"{files.literal_path(root)}/" + (
        joined_paths if len(paths) == 1 else f"{{{joined_paths}}}"
    )
    base_path = re.sub(r"(['\\])", r"\\\1", root)
    from_clause = f"FROM parquet.{quoted(path_glob)} WITH (basePath = '{base_path}')"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {view_name.rpartition('.')[0]}")
    query = f"SELECT {select_list} {from_clause if has_data else 'LIMIT 0'}"
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
