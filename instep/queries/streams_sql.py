"""DuckDB SQL that reproduces the final results of :mod:`instep.queries.streams`."""

from instep.queries.inputs_sql import (
    ABSENT_FROM_LATEST,
    FILES,
    INVOICE_SNAPSHOTS,
    INVOICES,
    JOURNALS,
    RUNS,
)

STREAM_INGEST_FILES = f"""
WITH {FILES}
SELECT run_id, file_name, table_id,
       CASE WHEN kind IS DISTINCT FROM 'DATA' THEN 'IGNORED' WHEN sound THEN 'LOADED'
            ELSE 'REJECTED' END AS outcome,
       if(outcome = 'LOADED', record_count, 0) AS history_rows
FROM judged_files
"""

STREAM_SYNC_CURRENT = f"""
WITH {JOURNALS}
SELECT integration_id, record_id, run_id, account_id, entered_dr, entered_cr, status, description,
       last_update_date, loaded_at AS _metadata_update_time, history_rows
FROM journal_current
"""

STREAM_WAREHOUSE_UPSERT = f"""
WITH {INVOICES}
SELECT integration_id, (c.invoice_date AT TIME ZONE 'UTC')::DATE AS invoice_date, c.invoice_amount,
       c.status, collector_code, 34 AS data_source_num_id, 'N' AS delete_flag,
       run_id AS etl_proc_wid, loaded_at AS tgt_update_dt
FROM invoice_current c LEFT JOIN warehouse_invoices USING (integration_id)
UNION ALL
SELECT integration_id, invoice_date, invoice_amount, status, collector_code, data_source_num_id,
       delete_flag, etl_proc_wid, tgt_update_dt
FROM warehouse_invoices ANTI JOIN invoice_current USING (integration_id)
"""

STREAM_LOAD_AND_DELETE = f"""
WITH {INVOICES}, {INVOICE_SNAPSHOTS}
SELECT integration_id, record_id, invoice_amount, status,
       if({ABSENT_FROM_LATEST} AND (SELECT max(taken_at) FROM latest_keys) >= loaded_at, 'Y', 'N')
           AS _metadata_deleted
FROM invoice_current
"""

STREAM_RUN_MONITOR = f"""
WITH {RUNS}
SELECT batch_name, last(batch_run_id ORDER BY logged_at, log_id) AS latest_run_id,
       last(status ORDER BY logged_at, log_id) AS latest_status, count(*) AS run_count,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       count(*) FILTER (status = 'IN_PROGRESS') AS open_runs,
       count(*) FILTER (status IN ('SUCCESS', 'FAILED')
                        AND logged_at > started_at + INTERVAL 60 MINUTE) AS overrun_runs
FROM runs GROUP BY ALL
"""
