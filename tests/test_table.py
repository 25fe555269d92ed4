import subprocess
import sys
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from instep import Layer, Store
from instep.operators.layers import SchemaMismatchError
from instep.plans import fetch
from instep.runtime import collect_bounded, run_in_parallel, new_scratch_path
from instep.sources import files
from tests.support import (
    ITEMS,
    make_df,
    collect_rows,
    make_stored_table,
    collect_values,
)

SCHEMA = "id long, part string"


@pytest.fixture
def parts(spark, store):
    """A table whose partition values all need escaping in a path."""
    df = make_df(spark, SCHEMA, [(1, "a b"), (2, "[50%]/*"), (3, None)])
    return make_stored_table(store, "odd name/1.0", df, partition_by=["part"])


def test_unwritten_table_reads_as_empty_if_schema_is_declared(store):
    table = store.layer(ITEMS, Layer.CURRENT)
    assert not table.exists()
    assert table.read().columns == ITEMS.layer_schema(Layer.CURRENT).names
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        store.table("test", "undeclared").read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, parts):
    snapshot_df = parts.read()
    parts.replace(make_df(spark, SCHEMA, [(9, "z")]))
    assert collect_values(snapshot_df, "id") == [1, 2, 3]
    assert collect_values(parts.read(), "id") == [9]


def test_failed_write_leaves_table_unchanged(parts):
    def fail_on_id_two(df):
        return df.withColumn(
            "id", F.when(df.id == 2, F.raise_error("no")).otherwise(df.id)
        )

    with pytest.raises((PySparkException, Py4JJavaError)):
        parts.rewrite(fail_on_id_two)
    assert collect_values(parts.read(), "id") == [1, 2, 3]


def test_rewrite_replaces_only_files_with_affected_rows(parts):
    original_files = set(parts.read().inputFiles())
    parts.rewrite(lambda df: df.replace(1, 10), affected=lambda df: df.filter("id = 1"))
    assert collect_rows(parts.read()) == [(2, "[50%]/*"), (3, None), (10, "a b")]
    assert len(original_files & set(parts.read().inputFiles())) == 2

    parts.rewrite(lambda df: df.limit(0), lambda df: df.filter("id = 2"))
    changes = [
        [collect_values(df, "id") for df in parts.changes_between(n, 3)]
        for n in range(4)
    ]
    assert changes == [[[3, 10], []], [[10], [1, 2]], [[], [2]], [[], []]]


def test_replace_where_is_idempotent(spark, parts):
    for _ in range(2):
        parts.replace_where(
            F.col("part") == "a b", make_df(spark, SCHEMA, [(7, "a b"), (8, "a b")])
        )
    assert collect_values(parts.read(), "id") == [2, 3, 7, 8]


def test_labels_prune_files_without_missing_matching_rows(spark, store):
    table = store.table("test", "labelled")

    def replace_by_label(*rows):
        labels = [part for _, part in rows]
        single_partition_df = make_df(spark, SCHEMA, rows).coalesce(1)
        table.replace_where(F.col("part").isin(labels), single_partition_df, labels)

    replace_by_label((1, "a"), (2, "b"))
    replace_by_label((3, "c"))
    replace_by_label((4, "a"))
    assert collect_values(table.read_labelled(["b"]), "id") == [2, 4]
    assert table.read_labelled(["new"]).inputFiles() == []

    table.append(make_df(spark, SCHEMA, [(5, "c")]))
    replace_by_label((6, "c"))
    assert collect_rows(table.read()) == [(2, "b"), (4, "a"), (6, "c")]


def test_writes_are_visible_across_table_instances(spark, store, parts):
    store.table("test", "odd name/1.0").append(make_df(spark, SCHEMA, [(4, "x")]))
    assert collect_values(parts.read(), "id") == [1, 2, 3, 4]


def test_concurrent_appends_commit_exactly_once(spark, store):
    table = store.table("test", "shared")
    for _ in range(2):
        run_in_parallel(
            spark,
            lambda n: table.append(spark.range(n, n + 1), once_as=f"#{n}"),
            range(6),
        )
    assert collect_values(table.read(), "id") == list(range(6))


def test_rewrite_raises_on_write_conflict(spark, parts):
    def append_during_rewrite(df):
        parts.append(make_df(spark, SCHEMA, [(4, "x")]))
        return df

    with pytest.raises(RuntimeError, match="another writer"):
        parts.rewrite(append_during_rewrite)
    assert collect_values(parts.read(), "id") == [1, 2, 3, 4]


def test_append_applies_defaults_and_enforces_schema(spark, store):
    history = store.layer(ITEMS, Layer.HISTORY)
    history.append(spark.range(1))
    [(delete_flag, insert_time)] = collect_rows(
        history.read(), "_metadata_deleted", "_metadata_insert_time"
    )
    assert delete_flag == "N" and insert_time is not None
    for incompatible_schema in ("id string", "id long, surplus int"):
        with pytest.raises(SchemaMismatchError):
            history.append(make_df(spark, incompatible_schema, [()]))


def test_view_reflects_new_writes_and_attaches_to_other_sessions(spark, store, parts):
    parts.publish_view("swapped", {"id": "part", "part": "id"})
    parts.append(make_df(spark, SCHEMA, [(4, "x")]))
    assert collect_values(spark.table("swapped"), "part") == [1, 2, 3, 4]
    other_session = spark.newSession()
    Store(other_session, store.root).attach_views()
    assert other_session.table("swapped").inputFiles() == parts.read().inputFiles()


def test_superseded_folders_are_listed_but_not_deleted(spark, parts):
    parts.replace(make_df(spark, SCHEMA, [(9, "z")]))
    [superseded_folder] = parts.superseded_folders()
    assert Path(superseded_folder).is_dir()
    assert parts.superseded_folders(keep_versions=2) == []


def test_table_names_do_not_allow_path_traversal(spark, store):
    table = make_stored_table(store, "../../outside", spark.range(1))
    assert (
        Path(table.path).resolve().parent
        == Path(store.root, "tables", "test").resolve()
    )
    assert list(store.tables("test")) == ["../../outside"]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), "rows", limit=3)


def test_scratch_path_is_under_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.checkpoint.dir": "hdfs://shared/"}.get
    )
    assert new_scratch_path(spark, "label").startswith("hdfs://shared/label-")


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "label")


def test_executor_functions_unpickle_without_importing_package(tmp_path):
    pickled_functions = cloudpickle.dumps([files._copy_files, fetch._unpack_packages])
    worker_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'instep' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
    )
