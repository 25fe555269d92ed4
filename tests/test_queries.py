"""Test each built-in query against its reference SQL or its documented error bounds."""

import importlib
import math
import statistics
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from instep.queries import (
    files,
    files_sql,
    history,
    history_sql,
    warehouse,
    warehouse_sql,
)
from instep.queries.__main__ import find_queries, main
from tests.support import row_multiset, collect_rows, connect_duckdb_views


def queries_with_sql():
    for name, query in find_queries().items():
        statements = vars(importlib.import_module(f"{query.__module__}_sql"))
        if name.upper() in statements:
            yield pytest.param(query, statements[name.upper()], id=name)


def assert_matches_sql(result, duck, sql):
    actual = result.toArrow()
    expected = duck.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert row_multiset(actual) == row_multiset(expected)


@pytest.fixture(scope="module")
def started(request, spark, dataset):
    """Run the selected queries concurrently, since one query on small tables leaves most cores idle."""
    tests = [item for item in request.session.items if "started" in item.fixturenames]
    selected = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(query, spark, dataset) for query in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(started, duck, query, sql):
    result = started[query].result()
    assert_matches_sql(result, duck, sql)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "EvalPython"))


def assert_queries_match_sql(spark, data_dir, names):
    def compare(name):
        assert_matches_sql(
            find_queries()[name](spark, str(data_dir)),
            connect_duckdb_views(data_dir),
            statements[name],
        )

    statements = {param.id: param.values[1] for param in queries_with_sql()}
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(compare, names.split()))


@pytest.mark.parametrize(
    ("any_table_size", "names"),
    [
        (
            "large table",
            "upsert_current_delivery warehouse_delete_job registry_warehouse_job",
        ),
        (
            "large table",
            "ingest_transform_sync_job stream_warehouse_upsert wide_number_load_job",
        ),
        (
            "large table and change",
            "warehouse_load_job warehouse_delete_job stream_sync_current",
        ),
    ],
    indirect=["any_table_size"],
)
def test_jobs_match_sql_with_nulls_and_duplicates_at_any_size(
    spark, dataset, any_table_size, names
):
    if not (data_dir := Path(dataset).with_name("odd")).exists():
        pytest.skip("there is no copy of the tables with nulls and repeats")
    assert_queries_match_sql(spark, data_dir, names)


def test_handles_pre_gregorian_timestamps_and_38_digit_totals(spark, duck, tmp_path):
    date_shift = "- to_days(191400)"
    large_decimal = f"{'9' * 28}.123456789::DECIMAL(38, 9)"
    replacements = {
        "key_snapshots": f"taken_at {date_shift} AS taken_at",
        "invoice_changes": f"loaded_at {date_shift} AS loaded_at",
        "warehouse_invoices": f"tgt_update_dt {date_shift} AS tgt_update_dt",
        "journal_line_changes": f"""loaded_at {date_shift} AS loaded_at,
            if(record_id % 400 = 0, {large_decimal}, entered_dr) AS entered_dr""",
    }
    for table, columns in replacements.items():
        relation = duck.sql(f"SELECT * REPLACE ({columns}) FROM {table}")
        relation.write_parquet(str(tmp_path / f"{table}.parquet"))
    names = """post_load_balances_job stream_load_and_delete refresh_key_table sql_transform_job
        delete_reconciliation_job warehouse_delete_job unloaded_source_keys rebuild_current_as_of"""
    assert_queries_match_sql(spark, tmp_path, names)


def test_cli_runs_query_and_writes_output(spark, dataset, tmp_path, monkeypatch):
    monkeypatch.setattr("instep.queries.__main__.build_session", lambda: spark)
    main(["merge_statistics", dataset, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_rows(output_df) == collect_rows(
        history.merge_statistics(spark, dataset)
    )


def test_transform_status_reports_each_run(spark, dataset, duck):
    result = warehouse.transform_status(spark, dataset)
    assert_matches_sql(
        result.drop("job_id", "job_message"),
        duck,
        warehouse_sql.RATE_CONVERSION_OUTCOMES,
    )
    jobs = collect_rows(result, "job_id", "job_status", "job_message")
    assert len({job_id for job_id, _, _ in jobs}) == len(jobs)
    assert all((message == "") == (status == "SUCCESS") for _, status, message in jobs)


def test_table_sizes_counts_rows_and_bytes(spark, dataset, duck):
    result = files.table_sizes(spark, dataset)
    assert_matches_sql(result.drop("size_bytes"), duck, files_sql.TABLE_ROW_COUNTS)
    assert all(
        size > 0
        for row_count, size in collect_rows(result, "row_count", "size_bytes")
        if row_count
    )


def test_downstream_sync_exports_rows_selected_by_each_task(spark, dataset, duck):
    tasks = duck.sql(
        f"SELECT unnest(sync_tasks) FROM batch_control WHERE batch_name = '{warehouse.SYNC_BATCH}'"
    ).fetchall()
    expected = Counter()
    for task_no, (task,) in enumerate(tasks, 1):
        if (
            task
            and task["skip_task"] == "N"
            and task["source_table"] == "DW_AR_INVOICES"
        ):
            expected.update(
                (task_no, task["task_name"], *row)
                for row in expected_sync_rows(duck, task)
            )
    assert (
        row_multiset(warehouse.downstream_sync_job(spark, dataset).toArrow())
        == expected
    )


def expected_sync_rows(duck, task):
    optional_columns = ["invoice_amount", "status", "delete_flag"]
    if task["column_list"] is not None:
        selected_columns = task["column_list"].lower().replace(" ", "").split(",")
        optional_columns = [
            name if name in selected_columns else "NULL" for name in optional_columns
        ]
    try:
        rows = duck.sql(
            f"SELECT tgt_update_dt, integration_id, data_source_num_id, {', '.join(optional_columns)} "
            f"FROM warehouse_invoices WHERE {(task['custom_filter'] or '').strip() or 'true'}"
        ).fetchall()
    except duckdb.Error:
        return
    start = task[
        (
            "custom_extract_dt"
            if task["force_custom_flag"] == "Y"
            else "previous_extract_dt"
        )
    ]
    end = task["current_extract_dt"]
    is_snapshot = task["snapshot_flag"] == "Y"
    for updated_at, *values in rows:
        in_window = (start is None or updated_at > start) and (
            end is None or updated_at <= end
        )
        if in_window or is_snapshot or task["full_load_flag"] == "Y":
            yield (*values, end.date() if is_snapshot and end else None)


def test_distinct_key_estimates_are_within_five_percent(spark, dataset, duck):
    exact = sorted(duck.sql(history_sql.EXACT_DISTINCT_KEYS).fetchall())
    estimated = collect_rows(history.approx_distinct_keys(spark, dataset))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=3)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, dataset, duck):
    exact = dict(duck.sql(history_sql.SORTED_REPLICATION_LAGS).fetchall())
    estimated = collect_rows(history.approx_replication_lag(spark, dataset))
    assert [row[0] for row in estimated] == sorted(exact)
    for run_id, count, max_lag, *quantiles in estimated:
        lags = exact[run_id]
        assert (count, max_lag) == (len(lags), lags[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert lags[min_rank - 1] <= value <= lags[max_rank - 1]


def test_approx_hot_journals_finds_heavy_hitters_and_excludes_infrequent_keys(
    spark, dataset, duck
):
    exact = dict(duck.sql(history_sql.ROWS_PER_JOURNAL).fetchall())
    total = sum(exact.values())
    estimated = dict(collect_rows(history.approx_hot_journals(spark, dataset)))
    assert {
        journal for journal, row_count in exact.items() if row_count >= total / 100
    } <= set(estimated)
    for journal, estimate in estimated.items():
        assert exact[journal] >= total / 200
        assert abs(estimate - exact[journal]) <= math.ceil(total / 200)


def test_duration_model_beats_median_baseline_on_holdout_extracts(spark, dataset, duck):
    measured = duck.sql(files_sql.MEASURED_EXTRACTS).fetchall()
    predicted = collect_rows(files.extract_duration_model(spark, dataset))
    assert [row[:3] for row in predicted] == sorted(
        row[:3] for row in measured if not row[3]
    )
    median = statistics.median(
        seconds for _, _, seconds, is_training in measured if is_training
    )

    def mean_absolute_log_error(predictions):
        log_actuals = (math.log1p(row[2]) for row in predicted)
        return statistics.mean(
            abs(a - math.log1p(pred)) for a, pred in zip(log_actuals, predictions)
        )

    assert mean_absolute_log_error(
        row[3] for row in predicted
    ) <= 0.7 * mean_absolute_log_error([median] * len(predicted))
