"""Publish replicated tables to the catalog so any session can query them without this library."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.model import BULK, Layer, TableSpec
from instep.operators.columns import resolve_friendly_names
from instep.operators.registry import select_tables, get_table_specs
from instep.plans.deployment import resolve_view_name_conflicts
from instep.runtime import run_in_parallel, materialize
from instep.sources.catalog import build_catalog_name
from instep.sources.store import Store

VIEW = "VIEW"


@dataclass(frozen=True)
class PublishedObject:
    """A catalog object for a table. Its ``layer`` is ``HISTORY``, ``CURRENT`` or ``VIEW``."""

    spec: TableSpec
    layer: str
    name: str


def publish_tables(
    store: Store,
    registry: DataFrame,
    columns: DataFrame,
    dictionary: DataFrame,
    prefix: str = "",
    **criteria,
) -> list[PublishedObject]:
    """Publish the stored tables selected by ``modules`` or ``table_ids``. This is idempotent.

    Each is published under its registered name in the namespaces ``<prefix><module>_HISTORY`` and,
    if it has a key, ``..._CURRENT``. A keyed bulk table is also published in ``..._VIEW``, with
    column names from ``dictionary``. All reflect later loads. ``prefix`` isolates environments.
    """
    # Reserve names for unselected tables too, so that a name never depends on the selection.
    objects = _assign_catalog_names(get_table_specs(registry), prefix)
    selected_df = select_tables(registry, **criteria).select(
        "table_id", "datastore_name"
    )
    join_condition = F.col("object_name") == F.col("datastore_name")
    columns = columns.join(selected_df, join_condition, "left_semi")
    entries_df = dictionary.join(
        selected_df, F.col("view_object") == F.col("datastore_name"), "left_semi"
    )
    aliases_df = resolve_friendly_names(columns, entries_df).join(
        selected_df, join_condition
    )
    aliases_df = materialize(
        aliases_df.select("table_id", "stored_name", "view_name"), "names"
    )

    def publish_object(obj: PublishedObject) -> PublishedObject | None:
        table = store.layer(obj.spec, _stored_layer(obj.layer))
        view_columns = {}
        if not table.exists():
            return None
        if obj.layer == VIEW:
            table_aliases_df = aliases_df.filter(
                F.col("table_id") == obj.spec.table_id
            ).drop("table_id")
            aliases = dict(sorted(table_aliases_df.collect()))
            view_columns = resolve_view_name_conflicts(
                {n: aliases.get(n, n) for n in obj.spec.columns.names}
            )
        table.publish_in_catalog(obj.name, view_columns)
        return obj

    def publish_table(spec: TableSpec) -> list[PublishedObject]:
        table_objects = (obj for obj in objects if obj.spec.table_id == spec.table_id)
        return [*filter(None, map(publish_object, table_objects))]

    return [
        *chain(
            *run_in_parallel(
                store.spark, publish_table, get_table_specs(registry, **criteria)
            )
        )
    ]


def _stored_layer(layer: str) -> Layer:
    return Layer.CURRENT if layer == VIEW else Layer[layer]


def _assign_catalog_names(
    specs: Sequence[TableSpec], prefix: str
) -> list[PublishedObject]:
    """Assign catalog names, appending the table id to a name that is already taken.

    The catalog is case-insensitive, so names that differ only in case also collide.
    """
    objects: dict[str, PublishedObject] = {}
    for spec in specs:
        has_view = spec.keys and spec.source_type == BULK
        layers = {
            Layer.HISTORY.name: True,
            Layer.CURRENT.name: spec.keys,
            VIEW: has_view,
        }
        for layer in filter(layers.get, layers):
            namespace = f"{prefix}{spec.module}_{layer}"
            table_name = spec.layer_name(_stored_layer(layer))
            if (name := build_catalog_name(namespace, table_name)).lower() in objects:
                name = build_catalog_name(namespace, f"{table_name}_{spec.table_id}")
            objects[name.lower()] = PublishedObject(spec, layer, name)
    return list(objects.values())
