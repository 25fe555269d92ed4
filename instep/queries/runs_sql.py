"""DuckDB SQL equivalents of the queries in :mod:`instep.queries.runs`."""

from instep.queries.inputs_sql import RUNS

_LATEST_RUNS = f"""{RUNS},
latest AS (
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY batch_name ORDER BY logged_at DESC, log_id DESC) = 1)"""

_SCHEDULES = """
schedules AS (
    SELECT batch_name, generate_subscripts(schedules, 1)::INT AS schedule_no,
           unnest(schedules, recursive := true)
    FROM batch_control)"""

RUN_LEDGER = f"""
WITH {RUNS},
marked AS (
    SELECT *, task_name IS NOT NULL AND row_number() OVER (
        PARTITION BY batch_name, batch_run_id, task_name
        ORDER BY logged_at DESC, log_id DESC) = 1 AS ends_task
    FROM log),
counted AS (
    SELECT batch_name, batch_run_id,
           count(*) FILTER (task_name IS NULL AND status = 'IN_PROGRESS') AS attempts,
           count(*) FILTER (ends_task AND status = 'SUCCESS') AS tasks_succeeded,
           count(*) FILTER (ends_task AND status = 'FAILED') AS tasks_failed,
           last(message ORDER BY logged_at, log_id) FILTER (status = 'FAILED') AS error
    FROM marked GROUP BY ALL)
SELECT batch_name, batch_run_id, status AS run_status, started_at,
       if(status IN ('SUCCESS', 'FAILED'), logged_at, NULL) AS ended_at,
       attempts, tasks_succeeded, tasks_failed, replace(error, chr(10), '') AS last_error
FROM runs JOIN counted USING (batch_name, batch_run_id)
"""

TASK_LEDGER = f"""
WITH {RUNS}
SELECT batch_name, batch_run_id, task_name, status AS task_status, started_at, logged_at,
       floor((epoch_us(logged_at) - epoch_us(started_at)) / 1e6)::BIGINT AS seconds,
       count(*) FILTER (status = 'FAILED') OVER task AS failures, message
FROM log WHERE task_name IS NOT NULL
WINDOW task AS (PARTITION BY batch_name, batch_run_id, task_name)
QUALIFY row_number() OVER (task ORDER BY logged_at DESC, log_id DESC) = 1
"""

LATEST_RUN = f"""
WITH {_LATEST_RUNS}
SELECT batch_name, batch_run_id, status, logged_at FROM latest
"""

BATCH_GATE = f"""
WITH {_LATEST_RUNS},
tasks AS (SELECT batch_name, unnest(sync_tasks) AS task FROM batch_control)
SELECT batch_name, r.batch_run_id,
       len([s FOR s IN [r.status, l.status] IF s = 'IN_PROGRESS']) AS in_progress_count,
       if(l.batch_run_id <> r.batch_run_id AND l.status = 'IN_PROGRESS', 1, 0)::BIGINT
           AS other_in_progress_count,
       if(r.status > 'A', r.status, 'A') AS run_status,
       if(l.batch_run_id <> r.batch_run_id AND l.status > 'A', l.status, 'A') AS other_status,
       (SELECT count(DISTINCT task.task_name) FROM tasks t
        WHERE t.batch_name = r.batch_name AND task.skip_task = 'N') AS task_count
FROM runs r JOIN latest l USING (batch_name)
"""

DELTA_WINDOWS = f"""
WITH {RUNS}
SELECT batch_name, batch_run_id, status IS NOT DISTINCT FROM 'SUCCESS' AS succeeded,
       (SELECT max(e.started_at) FROM runs e
        WHERE e.batch_name = r.batch_name AND e.status = 'SUCCESS' AND e.started_at < r.started_at)
           - to_minutes(coalesce(lag_minutes, 0)) AS window_from,
       started_at AS window_to
FROM runs r LEFT JOIN batch_control USING (batch_name)
"""

DELTA_WINDOW_COVERAGE = f"""
WITH {RUNS},
windows AS (
    SELECT started_at AS window_to, lag(started_at) OVER (ORDER BY started_at) AS window_from
    FROM runs WHERE batch_name = 'AR_INVOICE_LOAD' AND status = 'SUCCESS' GROUP BY started_at),
changes AS (SELECT DISTINCT *, coalesce(invoice_id, 0) AS invoice FROM invoice_changes)
SELECT window_to, window_from, count(record_id) AS changed_rows,
       count(DISTINCT invoice) AS changed_invoices,
       count(*) FILTER (loaded_at > window_to) AS missed_rows
FROM windows LEFT JOIN changes
  ON last_update_date > coalesce(window_from, '-infinity') AND last_update_date <= window_to
GROUP BY ALL
"""

REPLAY_WINDOWS = f"""
WITH {RUNS},
pending AS (
    FROM (SELECT batch_name, generate_subscripts(replay_requests, 1) AS position,
                 unnest(replay_requests, recursive := true) FROM batch_control)
    WHERE is_enabled AND status = 'NOT EXECUTED' AND from_dt IS NOT NULL AND to_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_name, task_name ORDER BY created_at NULLS LAST, position) = 1)
SELECT batch_name, task_name,
       coalesce(from_dt, last_start - to_minutes(coalesce(lag_minutes, 0))) AS window_from,
       coalesce(to_dt, TIMESTAMPTZ '2024-03-05 06:00:00+00') AS window_to,
       position IS NOT NULL AS adhoc_flag
FROM (SELECT DISTINCT batch_name, task_name FROM log WHERE task_name IS NOT NULL)
LEFT JOIN pending USING (batch_name, task_name)
LEFT JOIN (SELECT batch_name, max(started_at) AS last_start
           FROM runs WHERE status = 'SUCCESS' GROUP BY ALL) USING (batch_name)
LEFT JOIN batch_control USING (batch_name)
"""

EXTRACT_START_POINTS = rf"""
WITH {_SCHEDULES},
chosen AS (
    SELECT batch_name, schedule_id, dag_run_id,
           if(regexp_full_match(last_run_time, '\d\d?/\d\d?/\d\d \d\d?:\d\d?:\d\d? [AP]M'),
              try_strptime(
                  regexp_replace(regexp_replace(last_run_time, '/(\d\d) ', '/20\1 '),
                                 ' 00?:', ' 12:'),
                  '%m/%d/%Y %I:%M:%S %p'),
              NULL) AT TIME ZONE 'UTC' AS last_run_at
    FROM schedules WHERE is_active
    QUALIFY row_number() OVER (
        PARTITION BY batch_name ORDER BY last_run_at DESC NULLS LAST, schedule_no) = 1)
SELECT batch_name,
       coalesce(((tgt_update_dt AT TIME ZONE 'UTC')::DATE - 1)::TEXT, '1900-01-01')
           AS lookback_date,
       schedule_id, dag_run_id, last_run_at
FROM batch_control FULL JOIN (SELECT DISTINCT batch_name FROM run_log) USING (batch_name)
LEFT JOIN chosen USING (batch_name)
"""

DUE_SYNC_TASKS = r"""
SELECT batch_name, task_no, task_name, source_table,
       CASE 'Y' WHEN snapshot_flag THEN 'SNAPSHOT' WHEN full_load_flag THEN 'FULL'
                ELSE 'INCREMENTAL' END AS mode,
       if(force_custom_flag = 'Y', custom_extract_dt, previous_extract_dt) AS window_from,
       current_extract_dt AS window_to, custom_filter,
       lower(regexp_replace(column_list, '\s', '', 'g')) AS column_list
FROM (SELECT batch_name, generate_subscripts(sync_tasks, 1)::INT AS task_no,
             unnest(sync_tasks, recursive := true)
      FROM batch_control)
WHERE skip_task = 'N'
"""

STAMP_ACTIVE_SCHEDULES = f"""
WITH {_LATEST_RUNS}, {_SCHEDULES}
SELECT batch_name, schedule_no, schedule_id, is_active, last_run_time,
       coalesce(if(is_active, batch_run_id::VARCHAR, NULL), dag_run_id) AS dag_run_id,
       is_active IS TRUE AND batch_run_id IS NOT NULL AS was_stamped
FROM schedules LEFT JOIN latest USING (batch_name)
"""

SEARCH_RUN_LOG = """
SELECT log_id, row_number() OVER (ORDER BY logged_at DESC, log_id DESC)::INT AS line_no,
       batch_name, batch_run_id, task_name, logged_at, message
FROM (SELECT DISTINCT * FROM run_log)
WHERE contains(batch_name, 'DOWNSTREAM_SYNC') AND log_level = 'ERROR'
QUALIFY line_no <= 1000
"""
