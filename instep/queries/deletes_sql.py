"""DuckDB SQL equivalents of the queries in :mod:`instep.queries.deletes`."""

from instep.queries.inputs_sql import (
    ABSENT_FROM_LATEST,
    FLAGGED_RECORDS,
    INVOICE_SNAPSHOTS,
    JOURNAL_KEY,
    JOURNAL_SNAPSHOTS,
    JOURNALS,
    QUALIFY_LATEST_PER_KEY,
)

DELETE_RECONCILIATION_JOB = f"""
WITH {JOURNALS}, {JOURNAL_SNAPSHOTS}
SELECT integration_id, record_id, je_header_id, je_line_num, loaded_at AS _metadata_update_time,
       if({ABSENT_FROM_LATEST}, 'Y', 'N') AS _metadata_deleted
FROM journal_current
"""

REGISTRY_SOFT_DELETE_JOB = f"""
WITH {FLAGGED_RECORDS}
SELECT table_id, record_id, snapshot_run_id, if(deleted, 'Y', 'N') AS _metadata_deleted
FROM flagged_records
"""

WAREHOUSE_DELETE_JOB = f"""
WITH {INVOICE_SNAPSHOTS},
absences AS (
    SELECT integration_id, max(taken_at) AS last_absent
    FROM (SELECT taken_at, integration_id
          FROM (SELECT DISTINCT taken_at FROM snapshot_keys), warehouse_invoices
          WHERE data_source_num_id = 34
          EXCEPT FROM snapshot_keys)
    GROUP BY ALL)
SELECT integration_id, data_source_num_id,
       CASE WHEN data_source_num_id <> 34 OR NOT EXISTS (FROM snapshot_keys) THEN delete_flag
            ELSE if({ABSENT_FROM_LATEST}, 'Y', 'N') END AS delete_flag,
       tgt_update_dt, coalesce(last_absent, plp_tgt_update_dt) AS plp_tgt_update_dt
FROM warehouse_invoices LEFT JOIN absences USING (integration_id)
"""

REFRESH_KEY_TABLE = f"""
SELECT DISTINCT je_header_id, je_line_num, {JOURNAL_KEY} AS integration_id, taken_at AS createdate
FROM key_snapshots WHERE source_table = 'JOURNAL_LINES'
QUALIFY taken_at = max(taken_at) OVER ()
"""

LOAD_AND_DELETE_TIMELINE = f"""
WITH {JOURNALS}, {JOURNAL_SNAPSHOTS},
events AS (
    SELECT DISTINCT integration_id, loaded_at AS moment, 0 AS turn, 'N' AS flag
    FROM journal_versions
    UNION ALL
    SELECT c.integration_id, s.taken_at, 1, if(k.integration_id IS NULL, 'Y', 'N')
    FROM journal_current c
    JOIN (SELECT DISTINCT taken_at FROM snapshot_keys) s ON s.taken_at >= c.first_loaded_at
    LEFT JOIN snapshot_keys k ON k.integration_id = c.integration_id AND k.taken_at = s.taken_at),
steps AS (
    SELECT *, lag(flag) OVER (PARTITION BY integration_id ORDER BY moment, turn) || flag AS step
    FROM events)
SELECT integration_id, last(flag ORDER BY moment, turn) AS _metadata_deleted,
       count(*) FILTER (step = 'NY') AS times_flagged,
       count(*) FILTER (step = 'YN') AS times_restored,
       if(_metadata_deleted = 'Y', max(moment) FILTER (step = 'NY'), NULL) AS deleted_since
FROM steps GROUP BY integration_id
"""

REBUILD_CURRENT_AS_OF = f"""
WITH {JOURNALS}, {JOURNAL_SNAPSHOTS},
then_keys AS (
    FROM snapshot_keys WHERE taken_at < TIMESTAMPTZ '2024-03-01 06:00:00+00'
    QUALIFY taken_at = max(taken_at) OVER ())
SELECT integration_id, record_id, run_id, account_id, entered_dr, entered_cr, status,
       if((SELECT max(taken_at) FROM then_keys) >= loaded_at
          AND integration_id NOT IN (SELECT integration_id FROM then_keys), 'Y', 'N')
           AS _metadata_deleted
FROM journal_versions WHERE loaded_at < TIMESTAMPTZ '2024-03-01 06:00:00+00'
{QUALIFY_LATEST_PER_KEY}
"""

SNAPSHOT_KEY_CHURN = """
WITH keys AS (
    SELECT DISTINCT source_table, taken_at,
           [coalesce(je_header_id, 0), coalesce(je_line_num, 0), coalesce(invoice_id, 0)] AS key,
           dense_rank() OVER (PARTITION BY source_table ORDER BY taken_at) AS number
    FROM key_snapshots),
neighbours AS (
    SELECT *, lag(number) OVER of_key AS before, lead(number) OVER of_key AS after
    FROM keys WINDOW of_key AS (PARTITION BY source_table, key ORDER BY number))
SELECT source_table, taken_at, count(*) AS key_count,
       count(*) FILTER (before IS NULL) AS new_keys,
       count(*) FILTER (before < number - 1) AS returned_keys,
       lag(count(*) FILTER (after IS DISTINCT FROM number + 1), 1, 0)
           OVER (PARTITION BY source_table ORDER BY taken_at) AS dropped_keys
FROM neighbours GROUP BY source_table, taken_at
"""

UNLOADED_SOURCE_KEYS = f"""
WITH {JOURNALS}, {JOURNAL_SNAPSHOTS}
SELECT integration_id, min(seen.taken_at) AS first_seen_at, count(*) AS snapshots_seen,
       first_loaded_at AS loaded_later_at
FROM latest_keys
JOIN snapshot_keys seen USING (integration_id)
LEFT JOIN journal_current USING (integration_id)
WHERE first_loaded_at IS NULL OR first_loaded_at > latest_keys.taken_at
GROUP BY ALL
"""
