"""A versioned, copy-on-write Parquet table with atomic commits.

Spark cannot overwrite a directory it is reading, and a partial overwrite loses data. Each write
therefore goes to a new directory and is then committed by a numbered manifest under ``_versions``
that lists the table's paths. Readers always see a consistent snapshot, and a failed job leaves the
table unchanged. Files are never deleted. Only one writer process per table is supported.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from instep.functions.flags import is_true
from instep.functions.names import quoted
from instep.operators.layers import conform_columns, rename_view_columns
from instep.runtime import collect_bounded, create_empty_df
from instep.sources import catalog, files
from instep.sources.sizing import ROW_GROUP_BYTES, small_tasks

# Within these limits, finding the affected files costs more than rewriting the whole table.
SMALL_TABLE_BYTES = 32 << 20
SMALL_TABLE_FILES = 200

WRITE_ID = "_write_id"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``paths`` are write directories or files, relative to the table root.

    ``labels`` optionally tags writes with their contents, such as the loads of a history table.
    """

    number: int
    schema: StructType | None
    partition_by: Sequence[str] = ()
    paths: Sequence[str] = ()
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    properties: Mapping = field(default_factory=dict)

    def paths_for(self, labels: Collection[str]) -> list[str]:
        """Return paths that may match any of the labels. Unlabelled writes are always included."""
        requested = set(labels)
        pruned_dirs = {
            write_dir
            for write_dir, write_labels in self.labels.items()
            if requested.isdisjoint(write_labels)
        }
        return [path for path in self.paths if _write_dir_of(path) not in pruned_dirs]


class Table:
    """A stored table. Until its first write it reads as empty, with the declared ``schema``.

    Extra keyword arguments to the write methods are committed as ``properties`` atomically with
    the data, so a job can record its progress without a second step that could fail.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._declared = Version(0, schema, tuple(partition_by))
        self._last_seen: Version | None = None
        self._switching = threading.Lock()

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest. Version 0 is the table before its creation."""
        if number is None:
            return self._latest()
        if number == 0:
            return self._declared
        manifest = json.loads(
            files.read_small_file(self.spark, self._version_file(number))
        )
        return Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def is_small(self) -> bool:
        total_bytes = total_files = 0
        for path in self.version().paths:
            size, count = files.get_size_and_file_count(
                self.spark, f"{self.path}/{path}"
            )
            total_bytes = total_bytes + size
            total_files = total_files + count
            if total_bytes > SMALL_TABLE_BYTES or total_files > SMALL_TABLE_FILES:
                return False
        return True

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        version = self.version(number)
        return self._scan(version, version.paths)

    def read_labelled(self, labels: Collection[str]) -> DataFrame:
        """Read the writes that may match any of the labels, without listing other writes."""
        version = self.version()
        return self._scan(version, version.paths_for(labels))

    def read_with_files(self) -> DataFrame:
        """Read the table with ``_file`` and ``_file_size`` columns for each row's source file."""
        version = self.version()
        return self._scan(version, version.paths, with_files=True)

    def changes_between(self, earlier: int, later: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows in added files and the rows in removed files between two versions."""
        old_version = self.version(earlier)
        new_version = self.version(later)
        old_dirs = {_write_dir_of(path) for path in old_version.paths}
        added = [
            path for path in new_version.paths if _write_dir_of(path) not in old_dirs
        ]
        retained = set(new_version.paths) - set(added)
        removed = set(old_version.paths) - retained
        if not retained <= set(old_version.paths):
            removed = _data_files(self._scan(old_version, removed)) - retained
        return self._scan(new_version, added), self._scan(
            old_version if removed else new_version, removed
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._switch(lambda version: version)

    def replace(
        self, df: DataFrame, schema: StructType | None = None, **properties
    ) -> None:
        """Overwrite the table. ``schema`` defaults to the declared one, then to ``df.schema``."""
        schema = schema or self._declared.schema or df.schema.toNullable()
        write_dir = self._write(df, schema, self.version().partition_by)
        self._switch(
            lambda version: replace(version, schema=schema, paths=[write_dir]),
            properties,
        )

    def truncate(self, schema: StructType | None = None) -> None:
        """Remove all rows, optionally changing the schema."""
        self._switch(
            lambda version: replace(version, schema=schema or version.schema, paths=[])
        )

    def append(self, df: DataFrame, once_as: str = "", **properties) -> None:
        """Append rows. Threads that share this instance may append concurrently.

        ``once_as`` is an idempotency key: the append is skipped if a live write has that label.
        """
        base_version = self.version()
        if any(
            once_as in write_labels for write_labels in base_version.labels.values()
        ):
            return
        schema = base_version.schema or df.schema.toNullable()
        write_dir = self._write(df, schema, base_version.partition_by)
        labels = [once_as] if once_as else []
        self._switch(
            lambda v: _with_write(v, schema, v.paths, write_dir, labels), properties
        )

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        labels: Collection[str] = (),
        **properties,
    ) -> None:
        """Replace the rows matching ``condition`` with ``df``, so that retries are idempotent.

        ``labels`` identify the data that the condition selects. Writes with other labels are
        pruned from the scan, so the cost of a first attempt does not grow with the table.
        """
        base_version = self.version()
        schema = base_version.schema or df.schema.toNullable()
        candidate_paths = (
            base_version.paths_for(labels) if labels else base_version.paths
        )
        touched, retained = self._split_files(
            base_version, candidate_paths, lambda target_df: target_df.filter(condition)
        )
        df = conform_columns(df, schema, strict=True)
        if touched:
            df = (
                self._scan(base_version, touched)
                .filter(~is_true(condition))
                .unionByName(df)
            )
        label_sets = [
            labels,
            *(
                base_version.labels.get(write_dir)
                for write_dir in set(map(_write_dir_of, touched))
            ),
        ]
        labels = set().union(*label_sets) if all(label_sets) else ()
        self._swap(base_version, schema, retained, df, labels, properties)

    def rewrite(
        self, transform: Transform, affected: Transform | None = None, **properties
    ) -> None:
        """Rewrite the table by applying ``transform`` to its rows.

        ``affected`` optionally filters the table to the rows being changed. Only the files that
        contain those rows are then passed to ``transform`` and rewritten.
        """
        base_version = self.version()
        touched, retained = base_version.paths, []
        if affected:
            touched, retained = self._split_files(
                base_version, base_version.paths, affected
            )
        self._swap(
            base_version,
            base_version.schema,
            retained,
            transform(self._scan(base_version, touched)),
            (),
            properties,
        )

    def publish_view(self, name: str, column_names: Mapping[str, str]) -> None:
        """Create or replace a temporary view that renames columns and reflects later writes."""
        views = {**self.version().properties.get("views", {}), name: dict(column_names)}
        self._switch(lambda version: version, {"views": views})

    def publish_in_catalog(
        self, name: str, column_names: Mapping[str, str] | None = None
    ) -> None:
        """Like :meth:`publish_view`, but create a catalog view that other sessions can query.

        The view references the table's live files and stores no data. Each write redefines it.
        """
        current_views = self.version().properties.get("catalog_views", {})
        if current_views == (
            updated_views := {**current_views, name: dict(column_names or {})}
        ):
            self._define_catalog_views(self.version())
        else:
            self._switch(lambda version: version, {"catalog_views": updated_views})

    def attach_views(self) -> None:
        """Register the table's published views in this session."""
        for name, column_names in self.version().properties.get("views", {}).items():
            rename_view_columns(self.read(), column_names).createOrReplaceTempView(
                quoted(name)
            )

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """Return directories that no recent version references, for a retention job to expire."""
        latest = self.version().number
        recent_versions = range(max(latest - keep_versions, 0) + 1, latest + 1)
        referenced_dirs = {
            _write_dir_of(path)
            for number in recent_versions
            for path in self.version(number).paths
        }
        write_dirs = files.list_child_names(self.spark, self.path, f"{WRITE_ID}=*")
        return [
            f"{self.path}/{name}" for name in write_dirs if name not in referenced_dirs
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _latest(self) -> Version:
        """Find the latest version by exponential search from the cached one, avoiding a listing."""
        cached_number = number = self._last_seen.number if self._last_seen else 0
        step = 1
        while step:
            found = files.exists(self.spark, self._version_file(number + step))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if number == 0 and self._last_seen is None:
            # The earliest versions may have been expired.
            latest_file = files.get_last_child_name(
                self.spark, f"{self.path}/_versions", "*.json"
            )
            number = int(latest_file.removesuffix(".json")) if latest_file else 0
        if self._last_seen is None or number > cached_number:
            self._last_seen = self.version(number)
        return self._last_seen

    def _swap(
        self,
        base_version: Version,
        schema: StructType,
        kept: Sequence[str],
        df: DataFrame,
        labels: Collection[str],
        properties: Mapping,
    ) -> None:
        """Write ``df`` and commit it with the ``kept`` paths. Fail if ``base_version`` is stale."""
        write_dir = self._write(df, schema, base_version.partition_by)

        def build_version(version: Version) -> Version:
            if version.number != base_version.number:
                raise RuntimeError(f"{self.path} was changed by another writer")
            return _with_write(version, schema, kept, write_dir, labels)

        self._switch(build_version, properties)

    def _switch(
        self, update: Callable[[Version], Version], properties: Mapping | None = None
    ):
        with self._switching:
            updated = update(self.version())
            live_dirs = set(map(_write_dir_of, updated.paths))
            version = replace(
                updated,
                number=updated.number + 1,
                labels={
                    write_dir: labels
                    for write_dir, labels in updated.labels.items()
                    if write_dir in live_dirs
                },
                properties={**updated.properties, **(properties or {})},
            )
            manifest = json.dumps(
                {**vars(version), "schema": version.schema.jsonValue()}
            )
            files.create_small_file(
                self.spark, self._version_file(version.number), manifest
            )
            self._last_seen = version
            self._define_catalog_views(version)
        if "views" in version.properties:
            self.attach_views()

    def _define_catalog_views(self, version: Version) -> None:
        for name, column_names in version.properties.get("catalog_views", {}).items():
            catalog.define_view(
                self.spark, name, self.path, version.paths, version.schema, column_names
            )

    def _write(
        self, df: DataFrame, schema: StructType, partition_by: Sequence[str]
    ) -> str:
        write_dir = f"{WRITE_ID}=w{uuid.uuid4().hex[:16]}"
        conformed_df = conform_columns(df, schema, strict=True)
        writer = conformed_df.write.option("parquet.block.size", ROW_GROUP_BYTES)
        with small_tasks(conformed_df):
            writer.partitionBy(*partition_by).parquet(f"{self.path}/{write_dir}")
        return write_dir

    def _scan(
        self, version: Version, paths: Iterable[str], with_files: bool = False
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        full_paths = [files.literal_path(f"{self.path}/{path}") for path in paths]
        if not full_paths:
            empty_df = create_empty_df(self.spark, version.schema)
            file_defaults = {"_file": F.lit(""), "_file_size": F.lit(0).cast("long")}
            return empty_df.withColumns(file_defaults) if with_files else empty_df
        schema = StructType([*version.schema, StructField(WRITE_ID, StringType())])
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*full_paths)
        )
        select_exprs = [quoted(name) for name in version.schema.names]
        if with_files:
            select_exprs += [
                "_metadata.file_path AS _file",
                "_metadata.file_size AS _file_size",
            ]
        return df.selectExpr(*select_exprs)

    def _split_files(
        self, version: Version, candidate_paths: Sequence[str], affected: Transform
    ) -> tuple[set[str], list[str]]:
        """Return the candidate files with affected rows, and a minimal list of all other paths."""
        if not candidate_paths:
            return set(), list(version.paths)
        candidate_df = self._scan(version, candidate_paths, with_files=True)
        live_files = _data_files(candidate_df)
        touched_df = affected(candidate_df).select("_file").distinct()
        with small_tasks(touched_df):
            touched = {
                _relative_path(row[0])
                for row in collect_bounded(touched_df, "files", len(live_files))
            }
        touched_dirs = {_write_dir_of(path) for path in touched}
        untouched = [
            path for path in version.paths if _write_dir_of(path) not in touched_dirs
        ]
        return touched, untouched + sorted(
            p for p in live_files - touched if _write_dir_of(p) in touched_dirs
        )


def _with_write(
    version: Version,
    schema: StructType,
    kept: Sequence[str],
    write_dir: str,
    labels: Collection[str],
) -> Version:
    updated_labels = (
        {**version.labels, write_dir: sorted(labels)} if labels else version.labels
    )
    return replace(
        version, schema=schema, paths=[*kept, write_dir], labels=updated_labels
    )


def _data_files(df: DataFrame) -> set[str]:
    return {_relative_path(uri) for uri in df.inputFiles()}


def _relative_path(uri: str) -> str:
    return unquote(uri[uri.rindex(f"/{WRITE_ID}=") + 1 :])


def _write_dir_of(path: str) -> str:
    return path.partition("/")[0]
