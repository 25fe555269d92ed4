"""DuckDB SQL that computes exact results for the queries in :mod:`instep.queries.history`."""

from instep.queries.inputs_sql import INVOICES, JOURNALS

_SOURCE_COLUMNS = """je_header_id, je_line_num, ledger_id, account_id, period_name, effective_date,
    currency_code, entered_dr, entered_cr, status, description, last_updated_by, last_update_date"""

DISTINCT_DELIVERED_VERSIONS = f"""
SELECT min(record_id) AS first_record_id, je_header_id, je_line_num, last_update_date,
       count(*) AS times_sent, min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM journal_line_changes GROUP BY {_SOURCE_COLUMNS}
"""

VERSION_INTERVALS = f"""
WITH {INVOICES},
beginnings AS (
    FROM invoice_winners WINDOW of_key AS (PARTITION BY integration_id ORDER BY run_id)
    QUALIFY lag(run_id) OVER of_key IS NULL
         OR customer_id IS DISTINCT FROM lag(customer_id) OVER of_key
         OR invoice_amount IS DISTINCT FROM lag(invoice_amount) OVER of_key
         OR status IS DISTINCT FROM lag(status) OVER of_key)
SELECT integration_id, (row_number() OVER in_turn)::INT AS period_no, customer_id, invoice_amount,
       status, loaded_at AS valid_from, lead(loaded_at) OVER in_turn AS valid_to
FROM beginnings WINDOW in_turn AS (PARTITION BY integration_id ORDER BY run_id)
"""

MERGE_STATISTICS = f"""
WITH {JOURNALS},
steps AS (
    SELECT run_id, staged_rows, lag(run_id) OVER of_key IS NULL AS inserted,
           json_array({_SOURCE_COLUMNS}, entered_dr::TEXT, entered_cr::TEXT)::TEXT AS sent,
           sent = lag(sent) OVER of_key AS unchanged,
           last_update_date < lag(last_update_date) OVER of_key AS older
    FROM journal_winners WINDOW of_key AS (PARTITION BY integration_id ORDER BY run_id))
SELECT run_id, sum(staged_rows)::BIGINT AS staged_rows, count(*) FILTER (inserted) AS inserted_keys,
       count(*) FILTER (NOT inserted) AS updated_keys,
       count(*) FILTER (unchanged) AS unchanged_keys, count(*) FILTER (older) AS older_keys
FROM steps GROUP BY ALL
"""

STALE_CURRENT_ROWS = f"""
WITH {JOURNALS},
newest AS (
    FROM journal_versions WHERE last_update_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY integration_id
        ORDER BY last_update_date DESC, run_id DESC, record_id DESC) = 1)
SELECT integration_id, c.record_id AS current_record_id, c.last_update_date AS current_update_date,
       n.record_id AS newest_record_id, n.last_update_date AS newest_update_date
FROM journal_current c JOIN newest n USING (integration_id)
WHERE c.last_update_date IS NULL OR c.last_update_date < n.last_update_date
"""

# Exact baselines for validating the three approximate queries.
EXACT_DISTINCT_KEYS = f"""
WITH {JOURNALS}
SELECT run_id, sum(staged_rows)::BIGINT AS staged_rows, count(*) AS run_keys,
       (SELECT count(DISTINCT integration_id) FROM journal_versions v WHERE v.run_id <= w.run_id)
           AS keys_so_far
FROM journal_winners w GROUP BY run_id
"""

SORTED_REPLICATION_LAGS = """
SELECT run_id, list_sort(list(
           floor((epoch_us(loaded_at) - epoch_us(last_update_date)) / 1e6)::BIGINT)) AS lags
FROM journal_line_changes WHERE last_update_date IS NOT NULL GROUP BY ALL
"""

ROWS_PER_JOURNAL = """
SELECT coalesce(je_header_id, 0) AS je_header_id, count(*) AS row_count
FROM journal_line_changes GROUP BY ALL
"""
