"""Storage for one environment: a root directory of datasets, run logs and stream checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from instep.model import Layer, TableSpec
from instep.runtime import new_scratch_path
from instep.sources import files
from instep.sources.ledger import Ledger
from instep.sources.table import Table


def folder_name(name: str) -> str:
    """Encode a name from metadata as a single path segment to prevent path traversal."""
    if not name:
        raise ValueError("a dataset, table or batch needs a name")
    return quote(name, safe="").replace(".", "%2E")


class Store:
    """Provides access to the tables under one root. Each module has one dataset per layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, label))

    def folder(self, *names: str) -> str:
        return "/".join([self.root, *map(folder_name, names)])

    def table(
        self,
        dataset: str,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        return Table(
            self.spark, self.folder("tables", dataset, name), schema, partition_by
        )

    def layer(self, spec: TableSpec, layer: Layer) -> Table:
        dataset = f"{spec.module}_{layer.name}"
        schema = spec.layer_schema(layer)
        return self.table(dataset, spec.layer_name(layer), schema, layer.partition_by)

    def datasets(self) -> list[str]:
        return [
            unquote(name)
            for name in files.list_child_names(self.spark, self.folder("tables"))
        ]

    def tables(self, dataset: str) -> dict[str, Table]:
        """List a dataset's directory and return its existing tables, keyed by name."""
        table_names = map(
            unquote, files.list_child_names(self.spark, self.folder("tables", dataset))
        )
        candidates = {name: self.table(dataset, name) for name in table_names}
        return {name: table for name, table in candidates.items() if table.exists()}

    def attach_views(self) -> None:
        """Register all of the store's published views in this session."""
        for dataset in self.datasets():
            for table in self.tables(dataset).values():
                table.attach_views()

    def ledger(self, batch_name: str) -> Ledger:
        return Ledger(self.spark, self.folder("ledger", batch_name), batch_name)

    def stream_checkpoint(self, stream_name: str) -> str:
        return self.folder("streams", stream_name)
