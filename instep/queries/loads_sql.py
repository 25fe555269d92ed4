"""DuckDB SQL equivalents of the queries in :mod:`instep.queries.loads`."""

from instep.queries.inputs_sql import INVOICES, JOURNALS, TYPED_RECORDS

INCREMENTAL_LOAD_JOB = f"""
WITH {JOURNALS}
SELECT integration_id, je_header_id, je_line_num, ledger_id, account_id,
       nullif(period_name, '') AS period_name, effective_date,
       nullif(currency_code, '') AS currency_code, entered_dr, entered_cr,
       nullif(status, '') AS status, nullif(description, '') AS description,
       nullif(last_updated_by, '') AS last_updated_by, last_update_date,
       first_loaded_at AS _metadata_insert_time, loaded_at AS _metadata_update_time,
       'N' AS _metadata_deleted, run_id::VARCHAR AS _metadata_dag_run_id
FROM journal_current
"""

BULK_MODULE_LOAD_JOB = f"""
WITH {TYPED_RECORDS}
SELECT table_id, record_id, run_id, row_text, history_rows
FROM current_records JOIN table_registry USING (table_id)
WHERE module_code = 'TX' AND source_type = 'BICC'
"""

REPORT_MODULE_LOAD_JOB = f"""
WITH {TYPED_RECORDS}
SELECT table_id, record_id, run_id, row_text, history_rows
FROM current_records JOIN table_registry USING (table_id)
WHERE source_type = 'BIP'
"""

LOAD_WITHOUT_HISTORY_JOB = f"""
WITH {TYPED_RECORDS}
SELECT table_id, record_id, run_id, row_text, first_run_id
FROM current_records JOIN table_registry USING (table_id)
WHERE module_code = 'FA'
"""

CONVERSION_LOAD_JOB = f"""
WITH {TYPED_RECORDS}
SELECT record_id, file_name,
       value_of['LINKCHILDID']::DECIMAL(38, 9) AS linkchildid,
       value_of['LINKCODE'] AS linkcode,
       value_of['LINKCOMMENTS'] AS linkcomments,
       value_of['LINKENDDATE']::DATE AS linkenddate,
       value_of['LINKID']::DECIMAL(38, 9) AS linkid,
       value_of['LINKLASTUPDATEDATE']::TIMESTAMP AT TIME ZONE 'UTC' AS linklastupdatedate,
       value_of['LINKPARENTID']::DECIMAL(38, 9) AS linkparentid,
       value_of['LINKSHARE']::DECIMAL(38, 9) AS linkshare,
       value_of['LINKSTARTDATE']::DATE AS linkstartdate
FROM typed WHERE table_id = 'MD_001' AND kind = 'DATA'
"""

LOAD_RESTART_JOB = f"""
WITH {INVOICES}
SELECT run_id, delivered AS history_rows, coalesce(keys, 0) AS current_rows,
       coalesce(amount, 0) AS current_amount,
       if(row_number() OVER (ORDER BY run_id) = ceil(count(*) OVER () / 2), 2, 1) AS attempts,
       'COMPLETED' AS status
FROM (SELECT run_id, count(*) AS delivered FROM invoice_changes GROUP BY ALL)
LEFT JOIN (SELECT run_id, count(*) AS keys, sum(invoice_amount) AS amount
           FROM invoice_current GROUP BY ALL) USING (run_id)
"""

ARCHIVE_REPLAY_JOB = f"""
WITH {TYPED_RECORDS}
SELECT table_id, raw_table_name,
       count(*) FILTER (sound) AS files_loaded,
       count(*) FILTER (NOT sound) AS files_rejected,
       coalesce(sum(record_count) FILTER (sound), 0)::BIGINT AS history_rows,
       if(keyed, coalesce(keys, 0), NULL) AS current_rows,
       max(run_id) FILTER (sound) AS last_run_id
FROM judged_files
JOIN tables USING (table_id)
LEFT JOIN (SELECT table_id, count(*) AS keys FROM current_records GROUP BY ALL) USING (table_id)
WHERE kind = 'DATA'
GROUP BY ALL
"""

WIDE_NUMBER_LOAD_JOB = r"""
WITH loaded AS (
    SELECT *, coalesce(rate_id, 0) AS id,
           coalesce(nullif(ltrim(split_part(conversion_rate, '.', 1), '-0'), ''), '0') AS whole,
           rtrim(rtrim('.' || split_part(conversion_rate, '.', 2), '0'), '.') AS fraction,
           if(conversion_rate LIKE '-%' AND whole || fraction <> '0', '-', '') AS sign,
           if(conversion_rate <> '', sign || whole || fraction, NULL) AS rate
    FROM exchange_rate_changes
    QUALIFY bool_and(regexp_full_match(coalesce(conversion_rate, ''), '(-?\d{1,38}(\.\d{1,38})?)?'))
        OVER (PARTITION BY run_id))
SELECT id AS rate_id, record_id, run_id, rate AS conversion_rate,
       count(*) OVER (PARTITION BY id) AS history_rows,
       count(DISTINCT rate) OVER (PARTITION BY id) AS distinct_rates
FROM loaded
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY run_id DESC, last_update_date DESC NULLS LAST, record_id DESC) = 1
"""

PUBLISH_CATALOG_JOB = f"""
WITH {TYPED_RECORDS},
objects AS (
    SELECT table_id, layer, generate_subscripts(stage_schema, 1)::INT AS column_no,
           if(layer = 'HISTORY', hist_table_name, raw_table_name) AS object_name,
           unnest(stage_schema).name AS stored_name
    FROM tables, (VALUES ('HISTORY'), ('CURRENT'), ('VIEW')) layers(layer)
    WHERE table_id IN (SELECT table_id FROM judged_files WHERE sound AND kind = 'DATA')
      AND (layer = 'HISTORY' OR keyed AND (layer = 'CURRENT' OR source_type = 'BICC'))),
held AS (
    SELECT table_id, 'HISTORY' AS layer, record_id, value_of FROM typed WHERE kind = 'DATA'
    UNION ALL
    SELECT table_id, unnest(['CURRENT', 'VIEW']), record_id, value_of FROM current_records)
SELECT objects.*, count(record_id) AS row_count, count(value_of[stored_name]) AS filled_count,
       count(DISTINCT value_of[stored_name]) AS distinct_count
FROM objects LEFT JOIN held USING (table_id, layer)
GROUP BY ALL
"""
