"""DuckDB SQL equivalents of the queries in :mod:`instep.queries.schemas`."""

from instep.queries.inputs_sql import (
    COLUMN_ENTRIES,
    COLUMN_LISTS,
    RATE_IS_CONVERTIBLE,
    csv_document_ctes,
)

_BULK_COLUMNS = """
bulk_columns AS (
    SELECT *, CASE WHEN data_type IN ('VARCHAR', 'CLOB', 'BINARY') IS NOT FALSE THEN 'STRING'
                   WHEN data_type = 'NUMERIC' AND data_scale = -127 THEN 'BIGNUMERIC'
                   WHEN data_type IN ('NUMERIC', 'FLOAT') THEN 'NUMERIC'
                   WHEN data_type IN ('DATE', 'TIMESTAMP') THEN data_type END AS column_type
    FROM source_columns WHERE source_type = 'BICC'
    QUALIFY row_number() OVER (PARTITION BY object_name, column_name ORDER BY ordinal) = 1)"""

_DELIVERED = f"""{csv_document_ctes("sample_extract")},
delivered AS (
    SELECT datastore_name AS object, unnest(texts) AS name
    FROM sample_extract_lines WHERE line_no = 1)"""

_IS_DELIVERED = (
    "EXISTS (FROM delivered WHERE object = object_name AND name = upper(column_name))"
)

BULK_TABLE_SCHEMAS = f"""
WITH {_BULK_COLUMNS}
SELECT object_name, column_name, upper(column_name) AS stored_name,
       row_number() OVER (PARTITION BY object_name ORDER BY column_name)::INT AS column_no,
       column_type, bool_and(column_type IS NOT NULL) OVER (PARTITION BY object_name) AS deployable
FROM bulk_columns
"""

TYPE_REPORT_COLUMNS = """
WITH listed AS (
    SELECT object_name, column_name, min(ordinal) AS first_ordinal
    FROM source_columns WHERE source_type = 'BIP' GROUP BY ALL),
known AS (
    SELECT table_name AS object_name, column_name, data_type, data_length
    FROM catalog_columns WHERE environment = 'source'
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY owner_name) = 1)
SELECT object_name, column_name,
       row_number() OVER (PARTITION BY object_name ORDER BY first_ordinal)::INT AS column_no,
       data_type, data_length,
       CASE WHEN column_name = 'RUN_DATE' THEN 'TIMESTAMP'
            WHEN column_name = 'KEY' OR data_type IS NULL
              OR data_type IN ('VARCHAR', 'VARCHAR2', 'CLOB', 'BINARY', 'ROWID') THEN 'STRING'
            WHEN data_type IN ('NUMBER', 'NUMERIC', 'FLOAT') THEN 'NUMERIC'
            WHEN data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP(6)') THEN 'TIMESTAMP'
       END AS column_type
FROM listed LEFT JOIN known USING (object_name, column_name)
"""

_LAYER_COLUMNS = """
changes AS (
    SELECT table_id, stg_table_name, hist_table_name, raw_table_name, stg_del_table_name,
           CASE WHEN stage_schema IS NULL THEN 'NEW'
                WHEN stage_schema = list({'name': name, 'type': column_type} ORDER BY place)
                THEN 'SAME' ELSE 'CHANGED' END AS schema_change
    FROM planned JOIN table_registry USING (table_id)
    GROUP BY 1, 2, 3, 4, 5, stage_schema HAVING count(column_type) = count(*))
SELECT table_id, layer,
       row_number() OVER (PARTITION BY table_id, layer ORDER BY place)::INT AS column_no,
       CASE layer WHEN 'STAGE' THEN stg_table_name WHEN 'HISTORY' THEN hist_table_name
                  WHEN 'CURRENT' THEN raw_table_name ELSE stg_del_table_name END AS table_name,
       name AS column_name, column_type, schema_change
FROM planned JOIN changes USING (table_id),
     (VALUES ('STAGE'), ('HISTORY'), ('CURRENT'), ('KEY_STAGE')) layers(layer)
WHERE layer <> 'KEY_STAGE' OR in_key_stage
"""

DEPLOY_BULK_SCHEMAS_JOB = f"""
WITH {_BULK_COLUMNS}, {_DELIVERED},
planned AS (
    SELECT table_id, column_name AS place, upper(column_name) AS name, column_type,
           is_primary_key AS in_key_stage
    FROM (FROM table_registry WHERE source_type = 'BICC' AND run_ddl_flag)
    JOIN bulk_columns ON object_name = datastore_name
    WHERE specific_cols IS NOT TRUE OR {_IS_DELIVERED}),
{_LAYER_COLUMNS}"""

DEPLOY_REPORT_SCHEMAS_JOB = f"""
WITH planned AS (
    SELECT table_id, column_no AS place, column_name AS name, column_type, true AS in_key_stage
    FROM table_registry JOIN ({TYPE_REPORT_COLUMNS}) ON object_name = source_table_name
    WHERE source_type = 'BIP' AND run_ddl_flag),
{_LAYER_COLUMNS}"""

MIGRATE_TABLE_SCHEMA = """
SELECT record_id, run_id, loaded_at, invoice_id::DECIMAL(38, 9) AS invoice_id, invoice_number,
       customer_id::VARCHAR AS customer_id, (invoice_date AT TIME ZONE 'UTC')::DATE AS invoice_date,
       invoice_amount, status, NULL::VARCHAR AS payment_terms, 'N' AS _metadata_deleted
FROM invoice_changes
"""

MIGRATION_CAST_CHECK = f"""
SELECT exchange_rate, count(*) AS row_count, min(run_id) AS first_run_id,
       (SELECT count(*) FROM invoice_changes) AS rows_kept
FROM invoice_changes WHERE NOT {RATE_IS_CONVERTIBLE} GROUP BY exchange_rate
"""

READ_COLUMN_METADATA_JSON = f"""
WITH {COLUMN_ENTRIES}
SELECT file_path, entry_no AS ordinal, datastore_name, entry ->> 'name' AS column_name,
       entry ->> 'dataType' AS data_type, (entry ->> 'precision')::INT AS data_precision,
       (entry ->> 'scale')::INT AS data_scale, (entry ->> 'isPrimaryKey')::BOOL AS is_primary_key,
       (entry ->> 'isLastUpdateDate')::BOOL AS is_last_update
FROM entries
"""

READ_COLUMN_METADATA_CSV = f"""
WITH {csv_document_ctes("columns_csv")}
SELECT file_path, row_no AS ordinal, datastore_name, field['Column Name'] AS column_name,
       field['Data Type'] AS data_type,
       try_cast(regexp_extract(field['Precision'], '^-?[0-9]{{1,9}}$') AS INT) AS data_precision,
       try_cast(regexp_extract(field['Scale'], '^-?[0-9]{{1,9}}$') AS INT) AS data_scale,
       CASE field['Primary Key'] WHEN 'Yes' THEN true WHEN 'No' THEN false END AS is_primary_key,
       CASE field['Incremental Key'] WHEN 'Yes' THEN true WHEN 'No' THEN false END AS is_last_update
FROM columns_csv_rows
"""

ENRICH_COLUMNS = """
SELECT object_name, column_name, database_column, count(*) AS pairings
FROM source_columns
LEFT JOIN data_dictionary ON view_object = object_name AND view_attribute = column_name
WHERE source_type = 'BICC' GROUP BY ALL
"""

FRIENDLY_COLUMN_NAMES = r"""
WITH pairs AS (
    SELECT object_name, column_name, database_column,
           coalesce(database_column <> 'INTERVAL', false)
           AND count(*) OVER (PARTITION BY object_name, database_column) = 1
           AND count(*) OVER (PARTITION BY object_name, column_name) = 1 AS usable
    FROM source_columns
    LEFT JOIN data_dictionary ON view_object = object_name AND view_attribute = column_name
    WHERE source_type = 'BICC')
SELECT DISTINCT object_name, column_name, upper(column_name) AS stored_name,
       if(usable, database_column, regexp_replace(upper(replace(
           regexp_replace(column_name, '([A-Z][a-z])', '_\1', 'g'), '__', '_')), '^_', ''))
           AS view_name,
       if(usable, 'DICTIONARY', 'DERIVED') AS name_source
FROM pairs
"""

KEY_AND_COLUMN_LISTS = f"WITH {COLUMN_LISTS} FROM column_lists"

RESTRICT_TO_DELIVERED_COLUMNS = f"""
WITH {_DELIVERED}
SELECT DISTINCT object_name, ordinal, column_name, data_type, is_primary_key
FROM source_columns WHERE source_type = 'BICC' AND {_IS_DELIVERED}
"""

RESOLVE_SYNONYMS = f"""
WITH {csv_document_ctes("synonyms")},
named AS (
    SELECT *, table_name AS name FROM catalog_columns
    UNION ALL
    SELECT catalog_columns.*, field['SYNONYM_NAME']
    FROM catalog_columns JOIN synonyms_rows ON field['TABLE_NAME'] = table_name)
SELECT DISTINCT owner_name, name AS table_name, column_name, data_type, data_length, nullable_flag
FROM named
WHERE environment = 'source'
  AND name IN (SELECT object_name FROM source_columns WHERE source_type = 'BIP')
"""

SYNONYM_CHAIN_TARGETS = f"""
WITH RECURSIVE {csv_document_ctes("synonyms")},
steps AS (
    SELECT DISTINCT field['SYNONYM_NAME'] AS name, field['TABLE_NAME'] AS stands_for
    FROM synonyms_rows WHERE name IS NOT NULL),
reached(synonym_name, target, distance) USING KEY (synonym_name, target) AS (
    SELECT name, stands_for, 1 FROM steps WHERE stands_for IS NOT NULL
    UNION ALL
    SELECT DISTINCT r.synonym_name, stands_for, r.distance + 1
    FROM reached r JOIN steps ON name = r.target AND stands_for IS NOT NULL
    ANTI JOIN recurring.reached seen
      ON seen.synonym_name = r.synonym_name AND seen.target = stands_for),
nearest AS (
    FROM reached
    WHERE target IN (SELECT table_name FROM catalog_columns WHERE environment = 'source')
    QUALIFY row_number() OVER (PARTITION BY synonym_name ORDER BY distance, target) = 1)
SELECT DISTINCT name AS synonym_name, target AS base_table, distance AS step_count
FROM steps LEFT JOIN nearest ON nearest.synonym_name = name
"""

WAREHOUSE_COLUMN_MAPPING = """
WITH own AS (
    SELECT object_name, column_name, bool_or(is_primary_key IS TRUE) AS is_primary_key
    FROM source_columns WHERE source_type = 'BICC' GROUP BY ALL)
SELECT object_name,
       6 + row_number() OVER (PARTITION BY object_name ORDER BY column_name)::INT AS mapping_no,
       upper(column_name) AS source_column, upper(column_name) AS target_column, is_primary_key
FROM own
UNION ALL
SELECT DISTINCT object_name, number, '', name, false
FROM own, (VALUES (1, 'INTEGRATION_ID'), (2, 'DATA_SOURCE_NUM_ID'), (3, 'DELETE_FLAG'),
                  (4, 'ETL_PROC_WID'), (5, 'TGT_CREATE_DT'), (6, 'TGT_UPDATE_DT')) v(number, name)
"""

SCHEMA_DIFF_ENVIRONMENTS = """
WITH compared AS (
    SELECT owner_name, table_name, column_name, d.data_type AS dev_type, s.data_type AS sit_type,
           CASE WHEN s.environment IS NULL THEN 'ONLY_DEV'
                WHEN d.environment IS NULL THEN 'ONLY_SIT'
                WHEN dev_type IS DISTINCT FROM sit_type THEN 'TYPE'
                WHEN d.ordinal IS DISTINCT FROM s.ordinal THEN 'POSITION'
                ELSE 'SAME' END AS difference
    FROM (SELECT DISTINCT * FROM catalog_columns WHERE environment = 'dev') d
    FULL JOIN (SELECT DISTINCT * FROM catalog_columns WHERE environment = 'sit') s
        USING (owner_name, table_name, column_name))
SELECT *, bool_or(difference <> 'SAME') OVER (PARTITION BY owner_name, table_name) AS table_changed
FROM compared
"""

METADATA_RELEASE_DIFF = f"""
WITH {COLUMN_ENTRIES}, {_BULK_COLUMNS},
newest AS (
    SELECT datastore_name, max(file_path) AS file_path
    FROM readable WHERE datastore_name IS NOT NULL GROUP BY ALL),
new_columns AS (
    SELECT datastore_name, entry ->> 'name' AS column_name, entry ->> 'dataType' AS new_type,
           (entry ->> 'isPrimaryKey')::BOOL IS TRUE AS new_key
    FROM entries JOIN newest USING (datastore_name, file_path) WHERE column_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY datastore_name, column_name ORDER BY entry_no) = 1),
old_columns AS (
    SELECT datastore_name, column_name, data_type AS old_type, is_primary_key IS TRUE AS old_key
    FROM bulk_columns JOIN newest ON datastore_name = object_name)
SELECT datastore_name, column_name,
       CASE WHEN old_key IS NULL THEN 'ADDED' WHEN new_key IS NULL THEN 'DROPPED'
            WHEN coalesce(old_type, 'VARCHAR') <> coalesce(new_type, 'VARCHAR') THEN 'RETYPED'
            WHEN old_key <> new_key THEN 'KEY_CHANGED' END AS change_kind,
       old_type, new_type
FROM old_columns FULL JOIN new_columns USING (datastore_name, column_name)
WHERE change_kind IS NOT NULL
"""
