"""Tests for syncing to a JDBC database, using Spark's bundled Derby in memory in the test JVM."""

import uuid
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from instep import DeltaWindow
from instep.model import SyncMode
from instep.plans.downstream import SyncTask, sync_downstream
from instep.sources.database import Database
from tests.support import at, make_df, collect_rows, collect_values

SCHEMA = "integration_id string, data_source_num_id int, label string, tgt_update_dt timestamp"
BEFORE = [("1", 34, "a", at(1)), ("1", 7, "other system", at(1)), ("2", 34, "b", at(1))]
AFTER = [
    ("1", 34, None, at(30)),
    ("2", 34, "not in the window", at(1)),
    ("3", 34, "ü", at(30)),
]


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(spark, f"jdbc:derby:memory:d{uuid.uuid4().hex}", {"create": "true"})


@pytest.fixture
def copy_twice(spark, store, database):
    """Sync the first day's rows, then sync the second day's twice to simulate a retry."""

    def run_syncs(mode):
        task = SyncTask("t", mode)
        first_window = DeltaWindow(1, None, at(2))
        second_window = DeltaWindow(2, at(2), at(40))
        for rows, window in [
            (BEFORE, first_window),
            (AFTER, second_window),
            (AFTER, second_window),
        ]:
            sync_downstream(make_df(spark, SCHEMA, rows), store, task, window, database)
        return database.read("t")

    return run_syncs


def test_incremental_sync_upserts_on_id_and_source(copy_twice):
    assert collect_rows(copy_twice(SyncMode.INCREMENTAL)) == [
        BEFORE[1],
        AFTER[0],
        BEFORE[2],
        AFTER[2],
    ]


def test_full_sync_overwrites_target(copy_twice):
    assert collect_rows(copy_twice(SyncMode.FULL)) == AFTER


def test_snapshot_sync_retains_one_snapshot_per_date(copy_twice):
    daily_counts_df = copy_twice(SyncMode.SNAPSHOT).groupBy("snapshot_date").count()
    assert collect_rows(daily_counts_df) == [
        (date(2024, 1, 1), 3),
        (date(2024, 1, 2), 3),
    ]


def test_failed_replace_leaves_target_unchanged(spark, database):
    database.replace("t", spark.range(2), ["id"])
    with pytest.raises(Py4JJavaError, match="surplus"):
        database.replace("t", spark.range(5).selectExpr("id", "id AS surplus"), ["id"])
    assert collect_values(database.read("t"), "id") == [0, 1]


def test_has_table_requires_exact_name_match(spark, database):
    database.replace("a1b", spark.range(2), ["id"])
    assert [database.has_table(name) for name in ("a1b", "a_b")] == [True, False]


def test_merge_deduplicates_rows_when_task_commits_twice(spark, database, monkeypatch):
    original_write = Database._write
    duplicate_dfs = [spark.range(1)]

    def write_with_duplicate(self, table, df, *args):
        original_write(
            self, table, df.union(duplicate_dfs.pop()) if duplicate_dfs else df, *args
        )

    monkeypatch.setattr(Database, "_write", write_with_duplicate)
    database.merge("t", spark.range(3), ["id"])
    assert collect_values(database.read("t"), "id") == [0, 1, 2]
