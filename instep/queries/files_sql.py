"""DuckDB SQL equivalents of the queries in :mod:`instep.queries.files`."""

from instep.queries.inputs_sql import (
    FILES,
    STATUS_ENTRIES,
    TYPED_RECORDS,
    csv_document_ctes,
)

MANIFEST_AUDIT_LOAD = f"""
WITH {csv_document_ctes("manifest")}
SELECT file_path, row_no, run_id, field['CONTENT_ID'] AS content_id,
       field['FILE_NAME'] AS file_name, field['PARENT_CONTENT_ID'] AS parent_content_id,
       field['EXTRACTED_AT'] AS extracted_at, field['COPIED_AT'] AS copied_at,
       field['DOC_ID'] AS doc_id, field['DOWNLOAD_REQUIRED'] AS download_required,
       field['FILE_CREATED_AT'] AS file_created_at, field['REQUEST_ID'] AS request_id,
       field['DAG_RUN_ID'] AS dag_run_id
FROM manifest_rows
"""

EXTRACT_STATUS_LOAD = f"""
WITH {STATUS_ENTRIES}
SELECT file_path, entry_no, run_id, entry ->> 'name' AS name, entry ->> 'code' AS code,
       entry ->> 'status' AS status, entry ->> 'errorMessage' AS error_message,
       entry ->> 'runDate' AS run_date, entry ->> 'connDurationInSec' AS conn_duration_in_sec,
       entry ->> 'metadataDurationInSec' AS metadata_duration_in_sec,
       entry ->> 'queryDurationInSec' AS query_duration_in_sec,
       entry ->> 'readDurationInSec' AS read_duration_in_sec,
       entry ->> 'extractDurationInSec' AS extract_duration_in_sec,
       entry ->> 'uploadDurationInSec' AS upload_duration_in_sec,
       entry ->> 'totalDurationInSec' AS total_duration_in_sec,
       entry ->> 'rowCount' AS row_count, entry ->> 'filesCount' AS files_count,
       entry ->> 'filesSize' AS files_size, entry ->> 'fileName' AS file_name
FROM entries
"""

ROUTE_LANDED_FILES = f"""
WITH {FILES}
SELECT run_id, file_name, table_id, kind AS file_kind, record_count FROM files
"""

VALIDATE_EXTRACT_RECORDS = f"WITH {FILES} FROM bad_records"

FILE_SOUNDNESS = f"""
WITH {FILES}
SELECT run_id, file_name, table_id, kind AS file_kind, record_count,
       if(layout IS NULL, 'NO_SCHEMA', reasons) AS reason
FROM files
LEFT JOIN (SELECT run_id, file_name, string_agg(DISTINCT reason, ',' ORDER BY reason) AS reasons
           FROM bad_records GROUP BY ALL) USING (run_id, file_name)
WHERE table_id IS NOT NULL
"""

_HEADERS = rf"""{FILES},
headers AS (
    SELECT run_id, file_name, table_id, [upper(c.name) FOR c IN layout] AS deployed,
           string_split(upper(regexp_replace(record_text, '^\x{{FEFF}}', '')), ',') AS sent
    FROM extract_records JOIN files USING (run_id, file_name)
    WHERE record_no = 0 AND kind = 'DATA')"""

HEADER_DRIFT_CHECK = f"""
WITH {_HEADERS},
compared AS (
    SELECT *, [name FOR name IN deployed IF name NOT IN sent] AS missing,
           [name FOR name IN sent IF name NOT IN deployed] AS extra
    FROM headers WHERE sent <> deployed)
SELECT run_id, file_name, table_id, if(missing || extra = [], 'ORDER', 'COLUMNS') AS drift,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns
FROM compared
"""

OPTIONAL_EXTRACT_COVERAGE = f"""
WITH {FILES}
SELECT table_id, run_id, count(file_name) AS file_count,
       coalesce(sum(data.record_count), 0)::BIGINT AS record_count,
       CASE WHEN file_count = 0 THEN 'MISSING' WHEN sum(data.record_count) = 0 THEN 'EMPTY'
            ELSE 'DELIVERED' END AS delivery
FROM table_registry CROSS JOIN (SELECT DISTINCT run_id FROM files WHERE kind = 'DATA')
LEFT JOIN (FROM files WHERE kind = 'DATA') data USING (table_id, run_id)
GROUP BY table_id, run_id
"""

CONFORM_REPORT_COLUMNS = f"""
WITH {_HEADERS}
SELECT record_id, texts[list_position(sent, 'SITE_CODE')] AS site_code,
       texts[list_position(sent, 'SITE_NAME')] AS site_name,
       texts[list_position(sent, 'REGION_NAME')] AS region_name,
       texts[list_position(sent, 'FLOOR_AREA')] AS floor_area,
       texts[list_position(sent, 'RUN_DATE')] AS run_date,
       texts[list_position(sent, 'KEY')] AS report_key
FROM records JOIN headers USING (run_id, file_name, table_id)
WHERE table_id = 'HR_BIP_005' AND well_quoted AND len(texts) = len(sent)
"""

MANIFEST_DELIVERY_CHECK = f"""
WITH {csv_document_ctes("manifest")},
expected AS (
    SELECT run_id, field['FILE_NAME'] AS file_name, count(*) AS listed FROM manifest_rows
    WHERE field['DOWNLOAD_REQUIRED'] = 'Y' AND run_id IS NOT NULL AND file_name IS NOT NULL
    GROUP BY ALL),
landed AS (
    SELECT run_id, file_name, count(*) FILTER (record_no <> 0) AS record_count
    FROM extract_records GROUP BY ALL)
SELECT run_id, file_name, coalesce(listed, 0) AS times_listed, record_count,
       CASE WHEN listed IS NULL THEN 'NOT_LISTED' WHEN record_count IS NULL THEN 'NOT_LANDED'
            ELSE 'OK' END AS verdict
FROM expected FULL JOIN landed USING (run_id, file_name)
"""

RESENT_FILES = """
SELECT run_id, file_name, len(content) AS record_count,
       min(run_id) OVER (PARTITION BY file_name, content) AS first_run_id
FROM (SELECT run_id, file_name, list_sort(list(record_no || ':' || record_text)) AS content
      FROM extract_records WHERE record_no <> 0 GROUP BY ALL)
QUALIFY run_id > first_run_id
"""

EXTRACT_SUMMARY = f"""
WITH {STATUS_ENTRIES}
SELECT entry ->> 'name' AS datastore_name, count(*) AS extracts,
       count(*) FILTER (NOT good) AS unsuccessful,
       coalesce(sum((entry ->> 'rowCount')::BIGINT) FILTER (good), 0)::BIGINT AS reported_rows,
       coalesce(sum((entry ->> 'filesSize')::BIGINT) FILTER (good), 0)::BIGINT AS reported_bytes,
       coalesce(sum((entry ->> 'totalDurationInSec')::BIGINT) FILTER (good), 0)::BIGINT
           AS total_seconds,
       max(run_id) FILTER (good) AS last_good_run_id
FROM (SELECT *, (entry ->> 'status') IS NOT DISTINCT FROM 'SUCCESS' AS good FROM entries)
GROUP BY ALL
"""

EXTRACT_ROW_RECONCILIATION = f"""
WITH {FILES}, {STATUS_ENTRIES},
reported AS (
    SELECT table_id, run_id,
           sum(coalesce((entry ->> 'rowCount')::BIGINT, 0))::BIGINT AS reported_rows
    FROM entries JOIN table_registry r ON r.datastore_name = (entry ->> 'name')
    WHERE (entry ->> 'status') = 'SUCCESS' AND run_id IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT table_id, run_id, sum(record_count) AS delivered,
           sum(record_count) FILTER (sound) AS loaded
    FROM judged_files WHERE kind = 'DATA' GROUP BY ALL)
SELECT table_id, run_id, reported_rows, coalesce(delivered, 0)::BIGINT AS delivered_rows,
       coalesce(loaded, 0)::BIGINT AS loaded_rows,
       CASE WHEN reported_rows IS NULL THEN 'NOT_REPORTED'
            WHEN reported_rows <> delivered_rows THEN 'DELIVERY_DIFFERS'
            WHEN loaded_rows < delivered_rows THEN 'ROWS_REJECTED' ELSE 'OK' END AS verdict
FROM reported FULL JOIN counted USING (table_id, run_id)
WHERE table_id IN (SELECT table_id FROM table_registry WHERE source_type = 'BICC')
"""

INTEGRATION_ID_COLLISIONS = f"""
WITH {TYPED_RECORDS}
SELECT table_id, array_to_string(key, '~') AS integration_id, count(DISTINCT key) AS key_count,
       count(*) AS record_count, key_count > 1 AS collides
FROM typed WHERE keyed AND kind = 'DATA' GROUP BY table_id, integration_id
"""

# The table size report (see get_table_sizes) without byte counts, which are storage-dependent.
TABLE_ROW_COUNTS = f"""
WITH {TYPED_RECORDS}
SELECT table_id, raw_table_name, count(record_id) AS row_count,
       row_number() OVER (ORDER BY row_count DESC, table_id)::INT AS size_rank
FROM tables LEFT JOIN current_records USING (table_id)
WHERE tables.keyed AND module_code = 'TX' GROUP BY table_id, raw_table_name
"""

# The status entries that extract_duration_model uses for training or prediction.
MEASURED_EXTRACTS = f"""
SELECT file_path, entry_no, total_duration_in_sec::BIGINT AS actual_seconds,
       try_cast(run_date AS TIMESTAMPTZ) < TIMESTAMPTZ '2024-03-01 00:00:00+00' AS is_training
FROM ({EXTRACT_STATUS_LOAD})
WHERE status = 'SUCCESS' AND is_training IS NOT NULL AND actual_seconds >= 0
  AND row_count::BIGINT >= 0 AND files_count::BIGINT >= 0 AND files_size::BIGINT >= 0
"""
