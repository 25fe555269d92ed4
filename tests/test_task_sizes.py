"""Tests that the task count scales with input size while task size stays bounded."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from instep import Layer
from instep.sources import landing, sizing
from instep.sources.extracts import export_csv, read_extract
from instep.streaming.portions import read_stream
from instep.streaming.tables import sync_current
from tests.support import ITEMS, make_item_changes, collect_rows, make_stored_table

SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def wide_rows(spark, tmp_path):
    """Yield 40,000 rows of 1 kB, each with its input partition ID in ``task``.

    At the default split size, a single task reads all rows.
    """
    text_col = F.concat(
        *(F.sha2(F.concat("id", F.lit(f"-{n}")), 512) for n in range(8))
    )
    writer = spark.range(0, 40_000, 1, 1).withColumn("text", text_col).write
    writer.option("parquet.block.size", 1 << 20).parquet(
        str(tmp_path / "wide"), compression="none"
    )
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield spark.read.parquet(str(tmp_path / "wide")).withColumn(
        "task", F.spark_partition_id()
    )
    spark.conf.unset("spark.sql.files.minPartitionNum")


def rows_per_task(df):
    return [count for _, count in collect_rows(df.groupBy("task").count())]


def test_table_write_uses_small_input_splits(store, wide_rows):
    counts = rows_per_task(make_stored_table(store, "rows", wide_rows).read())
    assert sum(counts) == 40_000 and max(counts) < 20_000
    assert rows_per_task(wide_rows) == [40_000]


def test_shuffle_partitions_scale_with_input_size(store, wide_rows, setting):
    setting("spark.sql.shuffle.partitions", "1")
    shuffled_df = wide_rows.repartition("id").withColumn("task", F.spark_partition_id())
    assert len(rows_per_task(make_stored_table(store, "rows", shuffled_df).read())) > 1


@pytest.mark.parametrize(("chosen", "used"), [("1GB", str(16 << 20)), ("2m", "2m")])
def test_split_size_is_capped_then_restored_after_last_write(
    spark, store, setting, chosen, used
):
    setting(SPLIT_SIZE_CONF, chosen)
    with sizing.small_tasks(spark.range(1)):
        with pytest.raises(PySparkException, match="refused"):
            make_stored_table(
                store, "rows", spark.range(1).filter(F.raise_error("refused").isNull())
            )
        assert spark.conf.get(SPLIT_SIZE_CONF) == used
    assert spark.conf.get(SPLIT_SIZE_CONF) == chosen


def test_block_read_is_unaffected_by_split_size_change(spark, tmp_path, setting):
    records = ["A,B", *(f'{n},"two\nlines"' for n in range(20))]
    (folder := tmp_path / "run_id=1").mkdir()
    (folder / "a.csv").write_text("\n".join(records))
    setting(SPLIT_SIZE_CONF, "100")
    records_df = landing.read_records(spark, str(tmp_path), whole_file_bytes=0)
    setting(SPLIT_SIZE_CONF, "70")
    assert collect_rows(records_df, "record_no", "record_text") == list(
        enumerate(records)
    )


def test_csv_export_uses_small_input_splits(spark, tmp_path, wide_rows):
    export_csv(wide_rows, str(tmp_path / "out"), ["task"])
    counts = rows_per_task(read_extract(spark, str(tmp_path / "out"), wide_rows.schema))
    assert sum(counts) == 40_000 and max(counts) < 20_000


def test_data_staged_by_one_task_is_read_by_multiple_tasks(store, wide_rows):
    staged_df = make_stored_table(store, "stage", wide_rows.coalesce(1)).read()
    copied_table = make_stored_table(
        store, "copy", staged_df.withColumn("task", F.spark_partition_id())
    )
    counts = rows_per_task(copied_table.read())
    assert sum(counts) == 40_000 and max(counts) < 20_000


def test_micro_batch_uses_concurrent_writers_for_date_partitions(
    spark, store, tmp_path, monkeypatch
):
    changes_df = make_item_changes(
        spark, *((run_id, key, "a", 1) for key in (1, 2) for run_id in (1, 3, 5))
    )
    changes_df.coalesce(1).write.parquet(str(tmp_path / "in"))
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, path):
        writer_limits.append(
            int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    stream_df = read_stream(spark, str(tmp_path / "in"), changes_df.schema)
    sync_current(store, ITEMS, stream_df).awaitTermination()
    history_df = store.layer(ITEMS, Layer.HISTORY).read()
    assert min(writer_limits) > len(history_df.inputFiles()) == 3
    assert history_df.count() == 6
