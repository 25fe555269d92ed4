"""Validate request lists and convert the requested datastores and reports into registry rows.

Requests are rows of ``file_path``, ``row_no``, ``module_code``, ``datastore_name`` and, for
reports, ``source_table_name``. A candidate is a request resolved to one source table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions.names import layer_table_name
from instep.model import BULK, LAYER_NAME_COLUMNS, REPORT
from instep.operators.columns import get_datastore_keys
from instep.operators.graph import connected_components
from instep.operators.lookups import join_lookup
from instep.operators.registry import assign_table_ids
from instep.runtime import materialize, ship_module_to_executors

ACCEPTED = "ACCEPTED"
ALREADY_REGISTERED = "ALREADY_REGISTERED"
UNKNOWN_MODULE = "UNKNOWN_MODULE"

TABLE_DATASTORE_KEYS = ["source_table_name", "datastore_name"]
NAME_CLAIM_KEYS = ["source_type", "name_kind", "name"]

ship_module_to_executors(__name__)


def unknown_modules(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the requests whose module is null or not in the registry."""
    return requests.join(
        registry.select("module_code").distinct(), "module_code", "left_anti"
    )


def resolve_bulk_candidates(
    requests: DataFrame, data_dictionary: DataFrame
) -> DataFrame:
    """Resolve each requested datastore to the base tables that contain its key columns."""
    base_tables = (
        data_dictionary.filter(F.col("primary_key_column") == "Yes")
        .select("database_table", "view_object")
        .toDF(*TABLE_DATASTORE_KEYS)
        .dropna()
        .distinct()
    )
    return requests.join(base_tables, "datastore_name").withColumn(
        "source_type", F.lit(BULK)
    )


def select_report_candidates(requests: DataFrame) -> DataFrame:
    """Return the report requests that specify both a table and a module."""
    complete_requests = requests.dropna(subset=["source_table_name", "module_code"])
    return complete_requests.withColumn("source_type", F.lit(REPORT))


def build_registry(
    candidates: DataFrame, registry: DataFrame, column_metadata: DataFrame | None = None
) -> DataFrame:
    """Assign IDs, layer table names and key lists to candidates and flag them for a schema refresh.

    Key lists come from the ``column_metadata`` of bulk datastores. They are empty for reports,
    whose keys the source does not describe, and when no metadata is given.
    """
    tables = assign_table_ids(
        candidates, registry, ["file_path", "row_no", "source_table_name"]
    )
    key_lists = {"primary_key": F.lit(""), "incremental_key": F.lit("")}
    if column_metadata is not None:
        datastore_keys = get_datastore_keys(column_metadata).withColumn(
            "source_type", F.lit(BULK)
        )
        tables = join_lookup(
            tables, datastore_keys, ["source_type", "datastore_name"], "left"
        )
        key_lists = {
            name: F.coalesce(name, default) for name, default in key_lists.items()
        }
    module = F.col("module_code")
    source_table = F.col("source_table_name")
    layer_names = {
        name: layer_table_name(module, source_table, layer, F.col("source_type"))
        for layer, name in LAYER_NAME_COLUMNS.items()
    }
    flags = {
        "run_ddl_flag": F.lit(True),
        "specific_cols": F.lit(False),
        "track_name": module,
    }
    return tables.withColumns(layer_names | key_lists | flags)


def evaluate_request_lists(
    request_lists: DataFrame,
    candidates: DataFrame,
    rejected: DataFrame,
    registry: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Accept or reject request lists as if processed sequentially in ``file_path`` order.

    A list is accepted unless it is in ``rejected`` or one of its tables or datastores conflicts
    with the registry or an earlier accepted list. Returns one row per list with its outcome, and
    one row per conflicting name with the owning list in ``taken_by`` (null for the registry).
    """
    pairs = candidates.select(
        "file_path", "source_type", *TABLE_DATASTORE_KEYS
    ).distinct()
    claims = _build_name_claims(pairs)
    registered = _build_name_claims(registry).select(*NAME_CLAIM_KEYS).distinct()
    rejected = rejected.select("file_path").distinct()
    ineligible = (
        claims.join(registered, NAME_CLAIM_KEYS, "left_semi")
        .select("file_path")
        .union(rejected)
    )
    eligible = claims.join(ineligible.distinct(), "file_path", "left_anti")

    accepted = _resolve_name_conflicts(
        eligible.select("file_path", *NAME_CLAIM_KEYS).distinct()
    )
    owners = accepted.withColumnRenamed("file_path", "taken_by").unionByName(
        registered, allowMissingColumns=True
    )
    is_conflict = F.col("taken_by").isNull() | (F.col("taken_by") < F.col("file_path"))
    conflicts = materialize(
        claims.join(owners, NAME_CLAIM_KEYS).filter(is_conflict), "clashes"
    )

    def count_per_list(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("file_path").agg(F.count("*").alias(output_col))

    outcome = (
        F.when(F.col("refusals") > 0, UNKNOWN_MODULE)
        .when(F.col("clashes") > 0, ALREADY_REGISTERED)
        .otherwise(ACCEPTED)
    )
    conflicting_pairs = conflicts.select("file_path", *TABLE_DATASTORE_KEYS).distinct()
    outcomes = (
        request_lists.join(count_per_list(pairs, "candidates"), "file_path", "left")
        .join(count_per_list(conflicting_pairs, "clashes"), "file_path", "left")
        .join(count_per_list(rejected, "refusals"), "file_path", "left")
        .fillna(0)
        .select(
            "file_path",
            "source_type",
            "candidates",
            "clashes",
            outcome.alias("outcome"),
        )
    )
    return (
        outcomes,
        conflicts.select("file_path", *NAME_CLAIM_KEYS, "taken_by").distinct(),
    )


def _build_name_claims(df: DataFrame) -> DataFrame:
    """Explode each row into a table name claim and a datastore name claim, skipping nulls."""
    names = F.create_map(
        F.lit("TABLE"),
        F.col("source_table_name"),
        F.lit("DATASTORE"),
        F.col("datastore_name"),
    )
    claims = df.select("*", F.explode(names).alias("name_kind", "name"))
    return claims.filter(F.col("name").isNotNull())


def _resolve_name_conflicts(claims: DataFrame) -> DataFrame:
    """Return the claims of lists that acquire all their names when processed in order.

    A list that is first to claim each of its names is always accepted, and lists that conflict
    with it are rejected. This resolves most lists, even if many request the same name. The rest
    form connected components with no names in common, each resolved in a single ordered pass.
    """
    claims = materialize(claims, "claims")
    first_claims = (
        claims.groupBy(*NAME_CLAIM_KEYS).agg(F.min("file_path")).drop(*NAME_CLAIM_KEYS)
    )
    blocked_lists = claims.select("file_path").exceptAll(first_claims)
    accepted = materialize(
        claims.join(blocked_lists, "file_path", "left_anti"), "claims"
    )
    resolved = (
        claims.join(accepted, NAME_CLAIM_KEYS, "left_semi")
        .select("file_path")
        .distinct()
    )
    unresolved = materialize(claims.join(resolved, "file_path", "left_anti"), "claims")
    if unresolved.isEmpty():
        return accepted

    edges = unresolved.join(
        unresolved.groupBy(*NAME_CLAIM_KEYS).agg(F.min("file_path").alias("dst")),
        NAME_CLAIM_KEYS,
    )
    components = connected_components(edges.withColumnRenamed("file_path", "src"))
    with_component = unresolved.join(
        components.toDF("file_path", "group"), "file_path", "left"
    )
    partitioned = with_component.repartition(F.coalesce("group", "file_path"))
    ordered = partitioned.sortWithinPartitions("file_path")
    newly_accepted = ordered.select("file_path", *NAME_CLAIM_KEYS).mapInArrow(
        _resolve_claims_sequentially, claims.schema
    )
    return accepted.unionByName(newly_accepted)


def _resolve_claims_sequentially(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    claims = (claim for batch in batches for claim in batch.to_pylist())
    claimed_keys = set()
    for _, list_claims in groupby(claims, key=itemgetter("file_path")):
        claims_by_key = {
            itemgetter(*NAME_CLAIM_KEYS)(claim): claim for claim in list_claims
        }
        if claimed_keys.isdisjoint(claims_by_key):
            claimed_keys.update(claims_by_key)
            yield pa.RecordBatch.from_pylist(list(claims_by_key.values()))
