"""DuckDB SQL equivalents of the queries in :mod:`instep.queries.warehouse`."""

from instep.queries.inputs_sql import (
    FLAGGED_RECORDS,
    INVOICES,
    JOURNALS,
    QUALIFY_LATEST_PER_KEY,
    RATE_IS_CONVERTIBLE,
    RUNS,
    TYPED_RECORDS,
)

WAREHOUSE_LOAD_JOB = f"""
WITH {INVOICES}, {RUNS},
good AS (
    SELECT started_at, min(batch_run_id) AS batch_run_id
    FROM runs WHERE batch_name = 'AR_INVOICE_LOAD' AND status = 'SUCCESS' GROUP BY ALL),
loaded AS (
    FROM invoice_versions ASOF JOIN good ON loaded_at <= started_at
    {QUALIFY_LATEST_PER_KEY})
SELECT integration_id, l.invoice_id, l.invoice_number, l.customer_id,
       (l.invoice_date AT TIME ZONE 'UTC')::DATE AS invoice_date, l.currency_code,
       l.invoice_amount, l.status, w.collector_code, 34 AS data_source_num_id, 'N' AS delete_flag,
       batch_run_id AS etl_proc_wid, started_at AS tgt_create_dt, started_at AS tgt_update_dt,
       w.plp_tgt_update_dt
FROM loaded l LEFT JOIN warehouse_invoices w USING (integration_id)
UNION ALL
FROM warehouse_invoices ANTI JOIN loaded USING (integration_id)
"""

REGISTRY_WAREHOUSE_JOB = f"""
WITH {FLAGGED_RECORDS}
SELECT table_id, array_to_string(key, '~') AS integration_id, row_text,
       34 AS data_source_num_id, if(deleted, 'Y', 'N') AS delete_flag
FROM flagged_records JOIN table_registry USING (table_id)
WHERE dw_table_name <> ''
QUALIFY count(*) OVER (PARTITION BY table_id, integration_id) = 1
"""

POST_LOAD_BALANCES_JOB = f"""
WITH {JOURNALS}
SELECT ledger_id, account_id, period_name, currency_code, count(*) AS line_count,
       coalesce(sum(entered_dr), 0) AS total_dr, coalesce(sum(entered_cr), 0) AS total_cr,
       total_dr - total_cr AS net_amount
FROM journal_current GROUP BY ledger_id, account_id, period_name, currency_code
"""

ADHOC_REPLAY_JOB = f"""
WITH {INVOICES},
requests AS (
    SELECT generate_subscripts(replay_requests, 1)::INT AS request_no,
           unnest(replay_requests) AS request
    FROM batch_control WHERE batch_name = 'AR_INVOICE_LOAD')
SELECT request_no, integration_id, record_id, invoice_amount, status,
       if(request_no > min(request_no) OVER (PARTITION BY integration_id)
          OR integration_id IN (SELECT integration_id FROM warehouse_invoices),
          'UPDATE', 'INSERT') AS merge_action
FROM requests JOIN invoice_current ON loaded_at > request.from_dt AND loaded_at <= request.to_dt
WHERE request.is_enabled AND request.status = 'NOT EXECUTED'
"""

INGEST_TRANSFORM_SYNC_JOB = f"""
WITH {INVOICES}
SELECT integration_id, 34 AS data_source_num_id, customer_id,
       (invoice_date AT TIME ZONE 'UTC')::DATE AS invoice_date, invoice_amount, status,
       'N' AS delete_flag, run_id AS etl_proc_wid, loaded_at AS tgt_update_dt
FROM invoice_current
UNION ALL
SELECT integration_id, data_source_num_id, customer_id, invoice_date, invoice_amount, status,
       delete_flag, etl_proc_wid, tgt_update_dt
FROM warehouse_invoices ANTI JOIN invoice_current USING (integration_id)
WHERE data_source_num_id = 34
"""

# All columns of transform_status except job_id and job_message, which are free text.
RATE_CONVERSION_OUTCOMES = f"""
SELECT run_id, if(bool_and({RATE_IS_CONVERTIBLE}), 'SUCCESS', 'FAILED') AS job_status,
       if(job_status = 'SUCCESS', count(*), 0) AS rows_written,
       coalesce(if(job_status = 'SUCCESS', sum(try_cast(exchange_rate AS DECIMAL(38, 9))), 0), 0)
           AS rate_sum
FROM invoice_changes GROUP BY run_id
"""

SQL_TRANSFORM_JOB = """
SELECT (strftime(day, '%Y%m%d') || '23595900')::BIGINT AS run_id,
       (day + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS window_to,
       currency_code, count(*) AS changes,
       count(DISTINCT coalesce(invoice_id, 0)) AS invoices, max(invoice_amount) AS largest_amount
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS day FROM invoice_changes)
GROUP BY day, currency_code
"""

_ANCESTORS = """
branches AS (
    SELECT DISTINCT value_of['LINKCHILDID']::DECIMAL(38, 9) AS child,
                    value_of['LINKPARENTID']::DECIMAL(38, 9) AS parent
    FROM links
    WHERE value_of['LINKCODE'] = 'BRANCH_OF'
      AND value_of['LINKENDDATE'] = '4712-12-31' AND child <> parent),
ancestors(org_id, ancestor_id, distance) USING KEY (org_id, ancestor_id) AS (
    SELECT child, parent, 1 FROM branches
    UNION ALL
    SELECT DISTINCT a.org_id, parent, a.distance + 1
    FROM ancestors a JOIN branches ON child = a.ancestor_id
    ANTI JOIN recurring.ancestors seen ON seen.org_id = a.org_id AND seen.ancestor_id = parent
    WHERE parent <> a.org_id)"""

FLATTEN_ORG_HIERARCHY = f"""
WITH RECURSIVE {TYPED_RECORDS},
links AS (
    FROM typed WHERE table_id = 'MD_001' AND kind = 'DATA'
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(value_of['LINKID'], '0')
        ORDER BY run_id DESC, value_of['LINKLASTUPDATEDATE'] DESC NULLS LAST, record_id DESC) = 1),
{_ANCESTORS}
FROM ancestors
"""

MASTER_DATA_TRANSFORM_JOB = f"""
WITH RECURSIVE {TYPED_RECORDS},
links AS (FROM current_records WHERE table_id = 'MD_001'),
{_ANCESTORS},
units AS (
    SELECT org_id, coalesce(top, org_id) AS top, coalesce(depth, 0) AS depth,
           coalesce(below, 0) AS below
    FROM (SELECT org_id, last(ancestor_id ORDER BY distance, ancestor_id) AS top,
                 max(distance) AS depth
          FROM ancestors GROUP BY ALL)
    FULL JOIN (SELECT ancestor_id AS org_id, count(*) AS below FROM ancestors GROUP BY ALL)
        USING (org_id)),
sites AS (
    SELECT value_of AS site FROM typed
    WHERE table_id = 'HR_BIP_005' AND kind = 'DATA' AND site['SITE_CODE'] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site['SITE_CODE'] ORDER BY run_id DESC, record_id DESC) = 1),
built(table_name, integration_id, texts) AS (
    SELECT 'DW_MD_ORG_LINKS', key[1],
           [value_of['LINK' || name] FOR name IN
               ['ID', 'CODE', 'CHILDID', 'PARENTID', 'SHARE', 'STARTDATE', 'ENDDATE']]
    FROM links
    UNION ALL
    SELECT 'DW_MD_UNITS', rtrim(rtrim(org_id::TEXT, '0'), '.') AS id,
           [id, rtrim(rtrim(top::TEXT, '0'), '.'), depth::TEXT, below::TEXT]
    FROM units
    UNION ALL
    SELECT 'DW_MD_CONTACTS', org || '~' || contact,
           [org, contact, coalesce(rtrim(rtrim(top::TEXT, '0'), '.'), org), since, active::TEXT]
    FROM (SELECT value_of['LINKPARENTID'] AS org, value_of['LINKCHILDID'] AS contact,
                 min(value_of['LINKSTARTDATE']) AS since,
                 count(*) FILTER (value_of['LINKENDDATE'] = '4712-12-31') > 0 AS active
          FROM links WHERE value_of['LINKCODE'] = 'CONTACT_OF' AND org || contact IS NOT NULL
          GROUP BY ALL)
    LEFT JOIN units ON org_id = org::DECIMAL(38, 9)
    UNION ALL
    SELECT 'DW_MD_SITES', site['SITE_CODE'],
           [site[name] FOR name IN ['SITE_CODE', 'SITE_NAME', 'REGION_NAME', 'FLOOR_AREA']]
    FROM sites
    UNION ALL
    SELECT 'DW_MD_REGIONS', region,
           [region, count(*)::TEXT, rtrim(rtrim(sum(area)::TEXT, '0'), '.')]
    FROM (SELECT coalesce(site['REGION_NAME'], '') AS region,
                 site['FLOOR_AREA']::DECIMAL(38, 9) AS area FROM sites)
    GROUP BY region)
SELECT table_name, integration_id,
       array_to_string([coalesce(text, '') FOR text IN texts], '|') AS row_text
FROM built
"""

FIXED_ASSET_TRANSFORM_JOB = f"""
WITH {FLAGGED_RECORDS},
costs AS (
    SELECT key[1] AS asset, run_id, value_of['COST'] AS cost
    FROM typed WHERE table_id = 'FA_001' AND kind = 'DATA'
    QUALIFY row_number() OVER (
        PARTITION BY key, run_id ORDER BY newer_text DESC NULLS LAST, record_id DESC) = 1),
adjustments AS (
    SELECT asset, count(*) FILTER (changed) AS changes
    FROM (SELECT asset, cost IS DISTINCT FROM lag(cost, 1, cost) OVER (
              PARTITION BY asset ORDER BY run_id) AS changed FROM costs)
    GROUP BY ALL),
assets AS (
    SELECT key[1] AS asset, value_of['COST']::DECIMAL(38, 9) AS cost, deleted
    FROM flagged_records WHERE table_id = 'FA_001'),
books AS (
    SELECT key[1] AS asset, value_of['BOOKCODE'] AS book_code,
           coalesce(sum(value_of['AMOUNT']::DECIMAL(38, 9)), 0) AS written_down,
           max(value_of['POSTEDDATE']::DATE) AS last_posted_date
    FROM flagged_records WHERE table_id = 'FA_003' AND NOT deleted GROUP BY ALL)
SELECT asset::DECIMAL(38, 9) AS asset_no, book_code, cost,
       coalesce(changes, 0) AS adjustment_count, written_down AS accumulated_depreciation,
       last_posted_date, if(deleted, 0, cost - written_down) AS net_book_value,
       coalesce(deleted, false) AS is_retired
FROM books LEFT JOIN assets USING (asset) LEFT JOIN adjustments USING (asset)
"""

CURRENT_WAREHOUSE_RECONCILIATION = f"""
WITH {INVOICES},
compared AS (
    SELECT integration_id,
           CASE WHEN w.delete_flag IS NULL THEN 'ONLY_CURRENT'
                WHEN c.record_id IS NULL THEN 'ONLY_WAREHOUSE' ELSE 'DIFFERENT' END AS finding,
           if(finding = 'DIFFERENT', concat_ws(',',
               if(c.customer_id IS DISTINCT FROM w.customer_id, 'customer_id', NULL),
               if(c.currency_code IS DISTINCT FROM w.currency_code, 'currency_code', NULL),
               if(c.invoice_amount IS DISTINCT FROM w.invoice_amount, 'invoice_amount', NULL),
               if(c.status IS DISTINCT FROM w.status, 'status', NULL)), NULL) AS differing_columns,
           c.invoice_amount AS current_amount, w.invoice_amount AS warehouse_amount
    FROM invoice_current c
    FULL JOIN (FROM warehouse_invoices WHERE data_source_num_id = 34) w USING (integration_id))
FROM compared WHERE differing_columns IS DISTINCT FROM ''
"""

SOURCE_ROW_COUNTS = """
SELECT 'DW_AR_INVOICES_' || coalesce(year(invoice_date)::VARCHAR, 'UNDATED') AS table_name,
       count(*) AS total_rows, count(*) FILTER (data_source_num_id = 34) AS source_rows
FROM warehouse_invoices GROUP BY ALL
"""
