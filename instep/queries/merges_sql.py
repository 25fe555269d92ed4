"""DuckDB SQL equivalents of the queries in :mod:`instep.queries.merges`."""

from instep.queries.inputs_sql import (
    ABSENT_FROM_LATEST,
    INVOICE_SNAPSHOTS,
    INVOICES,
    JOURNAL_SNAPSHOTS,
    JOURNALS,
)

LATEST_PER_KEY = f"""
WITH {JOURNALS}
SELECT run_id, integration_id, record_id, je_header_id, je_line_num, entered_dr, entered_cr,
       status, description, last_update_date, staged_rows
FROM journal_winners
"""

UPSERT_CURRENT_DELIVERY = f"""
WITH {JOURNALS}, {JOURNAL_SNAPSHOTS},
earlier AS (FROM journal_versions WHERE run_id < (SELECT max(run_id) FROM journal_versions)),
merged AS (
    SELECT *, CASE WHEN run_id IN (SELECT run_id FROM earlier) THEN 'UNTOUCHED'
                   WHEN integration_id IN (SELECT integration_id FROM earlier) THEN 'UPDATE'
                   ELSE 'INSERT' END AS merge_action
    FROM journal_current)
SELECT integration_id, merge_action, je_header_id, je_line_num, account_id, entered_dr,
       entered_cr, status, description, last_update_date,
       first_loaded_at AS _metadata_insert_time, loaded_at AS _metadata_update_time,
       if(merge_action = 'UNTOUCHED' AND {ABSENT_FROM_LATEST}, 'Y', 'N') AS _metadata_deleted
FROM merged
"""

UPSERT_ONLY_IF_NEWER = f"""
WITH {INVOICES},
judged AS (
    SELECT *, EXISTS (
        FROM invoice_winners stored
        WHERE stored.integration_id = w.integration_id AND stored.run_id < w.run_id
          AND stored.last_update_date > coalesce(w.last_update_date, '-infinity')) AS refused
    FROM invoice_winners w)
SELECT integration_id, record_id, run_id, invoice_amount, status, last_update_date,
       count(*) FILTER (refused) OVER (PARTITION BY integration_id) AS refused_runs
FROM judged
QUALIFY row_number() OVER (PARTITION BY integration_id ORDER BY refused, run_id DESC) = 1
"""

MERGE_UPDATE_MATCHED_ONLY = f"""
WITH {INVOICES}
SELECT w.integration_id, data_source_num_id,
       if(c.record_id IS NULL, w.status, c.status) AS status,
       if(c.record_id IS NULL, w.invoice_amount, c.invoice_amount) AS invoice_amount,
       delete_flag, coalesce(c.loaded_at, tgt_update_dt) AS tgt_update_dt,
       c.record_id IS NOT NULL AS was_matched
FROM warehouse_invoices w
LEFT JOIN invoice_current c
  ON c.integration_id = if(data_source_num_id = 34, w.integration_id, NULL)
"""

APPEND_HISTORY = """
SELECT record_id, je_header_id, je_line_num, entered_dr, entered_cr, status, last_update_date,
       loaded_at AS _metadata_insert_time, 'N' AS _metadata_deleted,
       run_id::VARCHAR AS _metadata_dag_run_id, (loaded_at AT TIME ZONE 'UTC')::DATE AS insert_day
FROM journal_line_changes
"""

FRIENDLY_VIEW = f"""
WITH {INVOICES}, {INVOICE_SNAPSHOTS}
SELECT record_id, invoice_id AS trx_id, invoice_number AS trx_number,
       customer_id AS bill_to_customer_id, invoice_date AS trx_date, invoice_amount AS trx_amount,
       first_loaded_at AS _metadata_insert_time, loaded_at AS _metadata_update_time,
       if({ABSENT_FROM_LATEST}, 'Y', 'N') AS _metadata_deleted,
       run_id::VARCHAR AS _metadata_dag_run_id
FROM invoice_current
"""

EXPORT_CSV_ROUND_TRIP = """
SELECT * REPLACE (
    nullif(invoice_number, '') AS invoice_number, nullif(currency_code, '') AS currency_code,
    nullif(exchange_rate, '') AS exchange_rate, nullif(status, '') AS status,
    nullif(comments, '') AS comments)
FROM invoice_changes
"""
