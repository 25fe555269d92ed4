"""Naming conventions for columns, tables, table ids and extract files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.model import BULK, DATA, KEYS, REPORT, Layer


def quoted(name: str) -> str:
    """Quote an identifier that comes from metadata and may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def decode_uri(text: Column) -> Column:
    """Percent-decode a file URI component, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def snake_name(name: Column) -> Column:
    """Convert a name to upper snake case: ``LastUpdateDate`` becomes ``LAST_UPDATE_DATE``."""
    separated = F.regexp_replace(name, "(?=[A-Z][a-z])", "_")
    return F.regexp_replace(
        F.upper(F.replace(separated, F.lit("__"), F.lit("_"))), r"\A_", ""
    )


def layer_table_name(
    module: Column, table: Column, layer: Layer, source_type: Column
) -> Column:
    """Build the name ``[LAYER_][MODULE_]TABLE[_BIP]`` without duplicating the module prefix."""
    module_prefix = F.concat(module, F.lit("_"))
    return F.concat(
        F.lit(layer.prefix),
        F.when(table.startswith(module_prefix), "").otherwise(module_prefix),
        table,
        F.when(source_type == REPORT, f"_{REPORT}").otherwise(""),
    )


def format_table_id(module: Column, source_type: Column, number: Column) -> Column:
    """Format an id as ``FA_052`` (bulk) or ``FA_BIP_052`` (report), never truncating the number."""
    infix = F.when(source_type == REPORT, f"_{REPORT}_").otherwise("_")
    return F.concat(module, infix, F.format_string("%03d", number))


def table_number(table_id: Column) -> Column:
    """Extract the numeric suffix of a table id, or null if there is none."""
    return F.regexp_extract(table_id, r"_(\d+)\z", 1).try_cast("long")


def file_prefix(
    source_type: Column, datastore: Column, table: Column, file_kind: str
) -> Column:
    """Return the filename prefix for a table's data or key files."""
    bulk_prefix = F.concat(
        F.lit("file_"), F.translate(F.lower(datastore), ".", "_"), F.lit("-batch")
    )
    report_prefix = F.concat(F.lit("PK_"), table) if file_kind == KEYS else table
    return F.when(source_type == BULK, bulk_prefix).otherwise(report_prefix)


def file_ending(source_type: Column, file_kind: str) -> Column:
    """Return the file extension for a table's data or key files."""
    return F.when(
        source_type == BULK, ".pecsv" if file_kind == KEYS else ".csv"
    ).otherwise(".csv")


def file_pattern(
    source_type: Column, datastore: Column, table: Column, file_kind: str
) -> Column:
    """Build the glob pattern that matches a table's data or key files."""
    prefix = file_prefix(source_type, datastore, table, file_kind)
    return F.concat(prefix, F.lit("*"), file_ending(source_type, file_kind))


def feed_name(source_type: Column, datastore: Column, table: Column) -> Column:
    """Build the feed name for a table's files. Unlike its id, it changes only if filenames do."""
    return F.concat(
        source_type, F.lit("_"), file_prefix(source_type, datastore, table, DATA)
    )
