"""DuckDB SQL equivalents of the queries in :mod:`instep.queries.registry`."""

from instep.queries.inputs_sql import COLUMN_LISTS, csv_document_ctes

REGISTRY_MODULE_SUMMARY = """
SELECT module_code, source_type, count(*) AS table_count,
       count(*) FILTER (run_ddl_flag) AS pending_count,
       coalesce(max(try_cast(regexp_extract(table_id, '_([0-9]+)$', 1) AS BIGINT)), 0)
           AS highest_number
FROM table_registry GROUP BY ALL
"""

_CANDIDATES = f"""{csv_document_ctes("bulk_request")}, {csv_document_ctes("report_request")},
refused_lists AS (
    SELECT DISTINCT file_path FROM bulk_request_rows
    WHERE NOT EXISTS (FROM table_registry WHERE module_code = field['MODULE'])),
candidates AS (
    SELECT DISTINCT file_path, row_no, 'BICC' AS source_type, field['MODULE'] AS module_code,
           view_object AS datastore_name, database_table AS source_table_name
    FROM bulk_request_rows JOIN data_dictionary ON view_object = field['DATASTORE_NAME']
    WHERE primary_key_column = 'Yes' AND database_table IS NOT NULL
    UNION ALL
    SELECT file_path, row_no, 'BIP', field['MODULE'], field['BIP_REPORT'],
           field['SOURCE_TABLE_NAME']
    FROM report_request_rows
    WHERE field['MODULE'] IS NOT NULL AND field['SOURCE_TABLE_NAME'] IS NOT NULL)"""


def _proposed_tables_cte(source_type: str, suffix: str) -> str:
    return f"""{_CANDIDATES},
proposed AS (
    SELECT printf('%s{suffix}_%03d', module_code, coalesce(highest_number, 0) + row_number() OVER (
               PARTITION BY module_code ORDER BY file_path, row_no, source_table_name)) AS table_id,
           file_path, row_no, module_code, datastore_name, source_table_name,
           if(starts_with(source_table_name, module_code || '_'), '', module_code || '_')
               || source_table_name || '{suffix}' AS raw_table_name,
           'STG_' || raw_table_name AS stg_table_name, 'DL_' || raw_table_name AS hist_table_name,
           'STG_DEL_' || raw_table_name AS stg_del_table_name
    FROM candidates ANTI JOIN refused_lists USING (file_path)
    LEFT JOIN ({REGISTRY_MODULE_SUMMARY}) USING (module_code, source_type)
    WHERE source_type = '{source_type}')"""


ONBOARD_BULK_TABLES_JOB = f"""
WITH {_proposed_tables_cte("BICC", "")}, {COLUMN_LISTS}
SELECT proposed.*, coalesce(primary_key, '') AS primary_key,
       coalesce(incremental_key, '') AS incremental_key
FROM proposed LEFT JOIN column_lists ON object_name = datastore_name AND source_type = 'BICC'
"""

ONBOARD_REPORT_TABLES_JOB = f"""
WITH {_proposed_tables_cte("BIP", "_BIP")}
SELECT *, '' AS primary_key, '' AS incremental_key, true AS run_ddl_flag FROM proposed
"""

# The recursive CTE processes request files sequentially, accumulating the registered names.
REGISTER_TABLES_JOB = f"""
WITH RECURSIVE {_CANDIDATES},
lists AS (
    SELECT row_number() OVER (ORDER BY file_path) AS turn, file_path,
           if(kind = 'bulk_request', 'BICC', 'BIP') AS source_type,
           file_path IN (FROM refused_lists) AS refused,
           coalesce((SELECT list(DISTINCT [c.source_type || ' table ' || source_table_name,
                                           c.source_type || ' store ' || c.datastore_name])
                     FROM candidates c WHERE c.file_path = f.file_path), []) AS pairs
    FROM support_files f WHERE kind IN ('bulk_request', 'report_request')),
decided(turn, clashes, taken) AS (
    SELECT 0::BIGINT, 0::BIGINT, flatten(list([source_type || ' table ' || source_table_name,
                                               source_type || ' store ' || datastore_name]))
    FROM table_registry
    UNION ALL
    SELECT turn, clashing, if(refused OR clashing > 0, taken, taken || flatten(pairs))
    FROM (SELECT lists.*, taken,
                 len([pair FOR pair IN pairs IF list_has_any(taken, pair)]) AS clashing
          FROM decided JOIN lists ON lists.turn = decided.turn + 1))
SELECT file_path, source_type, len(pairs) AS candidates, clashes,
       CASE WHEN refused THEN 'UNKNOWN_MODULE' WHEN clashes > 0 THEN 'ALREADY_REGISTERED'
            ELSE 'ACCEPTED' END AS outcome
FROM lists JOIN decided USING (turn)
"""

UNKNOWN_MODULES = f"""
WITH {csv_document_ctes("bulk_request")}
SELECT file_path, row_no, field['DATASTORE_NAME'] AS datastore_name, field['MODULE'] AS module_code
FROM bulk_request_rows
WHERE NOT EXISTS (FROM table_registry r WHERE r.module_code = field['MODULE'])
"""

SELECT_TABLE_TASKS = """
SELECT table_id, task_kind,
       CASE WHEN task_kind = 'TRANSFORM' THEN NULL
            WHEN source_type = 'BICC'
            THEN 'file_' || replace(lower(datastore_name), '.', '_')
                 || if(task_kind = 'DATA', '-batch*.csv', '-batch*.pecsv')
            ELSE if(task_kind = 'DATA', '', 'PK_') || source_table_name || '*.csv'
       END AS file_pattern,
       CASE task_kind WHEN 'DATA' THEN stg_table_name WHEN 'DELETE' THEN stg_del_table_name
                      ELSE raw_table_name END AS from_table,
       if(task_kind = 'TRANSFORM', dw_table_name, raw_table_name) AS to_table,
       primary_key, incremental_key
FROM table_registry, (VALUES ('DATA'), ('DELETE'), ('TRANSFORM')) kinds(task_kind)
WHERE (module_code IN ('GL', 'TX', 'HR') OR table_id IN ('FA_001', 'MD_001'))
  AND (task_kind <> 'TRANSFORM' OR dw_table_name <> '')
"""

RENUMBER_TABLE_IDS = """
SELECT r.table_id AS old_table_id,
       printf('%s_%s%03d', module_code, if(source_type = 'BIP', 'BIP_', ''),
              row_number() OVER (PARTITION BY module_code, source_type ORDER BY r.table_id))
           AS table_id,
       module_code, source_type, source_table_name
FROM table_registry r
"""
