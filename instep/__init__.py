"""Keep analytics tables in sync with batch extracts from an ERP system, using Apache Spark."""

from instep.model import DeltaWindow, Layer, TableSpec
from instep.runtime import build_session
from instep.sources.store import Store
from instep.sources.table import Table

__all__ = ["DeltaWindow", "Layer", "Store", "Table", "TableSpec", "build_session"]
