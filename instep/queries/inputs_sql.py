"""DuckDB SQL fragments shared by the ``_sql`` modules, mostly CTEs for use in a WITH clause."""


def _versions(cte_prefix: str, table: str, key_expr: str) -> str:
    return f"""
{cte_prefix}_versions AS (SELECT *, {key_expr} AS integration_id FROM {table}),
{cte_prefix}_winners AS (
    SELECT *, count(*) OVER (PARTITION BY integration_id, run_id) AS staged_rows
    FROM {cte_prefix}_versions
    QUALIFY row_number() OVER (
        PARTITION BY integration_id, run_id
        ORDER BY last_update_date DESC NULLS LAST, record_id DESC) = 1),
{cte_prefix}_current AS (
    SELECT *,
           min(loaded_at) OVER (PARTITION BY integration_id) AS first_loaded_at,
           count(*) OVER (PARTITION BY integration_id) AS history_rows
    FROM {cte_prefix}_versions
    {QUALIFY_LATEST_PER_KEY})"""


QUALIFY_LATEST_PER_KEY = """QUALIFY row_number() OVER (
        PARTITION BY integration_id
        ORDER BY run_id DESC, last_update_date DESC NULLS LAST, record_id DESC) = 1"""

JOURNAL_KEY = "coalesce(je_header_id, 0) || '~' || coalesce(je_line_num, 0)"
INVOICE_KEY = "coalesce(invoice_id, 0)::VARCHAR"

# CTEs for all delivered versions, the latest version per key and run, and the current row per key.
JOURNALS = _versions("journal", "journal_line_changes", JOURNAL_KEY)
INVOICES = _versions("invoice", "invoice_changes", INVOICE_KEY)


def _snapshot_ctes(source_table: str, key_expr: str) -> str:
    return f"""
snapshot_keys AS (
    SELECT DISTINCT taken_at, {key_expr} AS integration_id
    FROM key_snapshots WHERE source_table = '{source_table}'),
latest_keys AS (
    SELECT * FROM snapshot_keys WHERE taken_at = (SELECT max(taken_at) FROM snapshot_keys))"""


JOURNAL_SNAPSHOTS = _snapshot_ctes("JOURNAL_LINES", JOURNAL_KEY)
INVOICE_SNAPSHOTS = _snapshot_ctes("INVOICES", INVOICE_KEY)

ABSENT_FROM_LATEST = """(EXISTS (FROM latest_keys)
    AND integration_id NOT IN (SELECT integration_id FROM latest_keys))"""

# CTEs for the deduplicated run log with normalized statuses, and one row per run.
RUNS = """
log AS (
    SELECT DISTINCT * REPLACE (
        CASE status WHEN 'COMPLETED' THEN 'SUCCESS' WHEN 'INPROGRESS' THEN 'IN_PROGRESS'
                    ELSE status END AS status)
    FROM run_log),
runs AS (
    SELECT batch_name, batch_run_id, status, logged_at, log_id,
           min(logged_at) OVER (PARTITION BY batch_name, batch_run_id) AS started_at
    FROM log WHERE task_name IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_name, batch_run_id ORDER BY logged_at DESC, log_id DESC) = 1)"""

VALID_QUOTING_PATTERN = """'("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*'"""


def csv_fields(record_expr: str) -> str:
    """Build a SQL expression that parses a CSV record into a list, with empty fields as null."""
    return f"""[
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all({record_expr} || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]"""


# CTEs that route files to tables, convert fields to canonical strings, and validate each file.
FILES = rf"""
tables AS (
    SELECT *,
           string_split(primary_key, ',') AS key_names,
           coalesce(primary_key <> ''
                    AND list_has_all([c.name FOR c IN stage_schema], key_names), false) AS keyed
    FROM table_registry),
patterns AS (
    SELECT table_id, kind,
           CASE WHEN source_type = 'BICC'
                THEN 'file_' || replace(lower(datastore_name), '.', '_') || '-batch'
                ELSE if(kind = 'KEYS', 'PK_', '') || source_table_name END AS prefix,
           if(source_type = 'BICC' AND kind = 'KEYS', '.pecsv', '.csv') AS ending,
           if(ending = '.pecsv',
              [c FOR c IN stage_schema IF list_contains(key_names, c.name)],
              stage_schema) AS layout
    FROM tables, (VALUES ('DATA'), ('KEYS')) kinds(kind)
    WHERE source_type IN ('BICC', 'BIP')),
files AS (
    SELECT run_id, file_name, record_count, table_id, kind, layout
    FROM (SELECT run_id, file_name, count(*) FILTER (record_no <> 0) AS record_count
          FROM extract_records GROUP BY ALL)
    LEFT JOIN patterns
      ON starts_with(file_name, prefix) AND ends_with(file_name[length(prefix) + 1:], ending)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, file_name ORDER BY length(prefix) DESC, table_id) = 1),
records AS (
    SELECT *, regexp_full_match(record_text, {VALID_QUOTING_PATTERN}) AS well_quoted,
           {csv_fields("record_text")} AS texts
    FROM extract_records JOIN files USING (run_id, file_name)
    WHERE record_no <> 0),
cells AS (
    SELECT record_id, position, layout[position].name AS name, layout[position].type AS type,
           texts[position] AS text,
           text IS NULL OR CASE type
               WHEN 'NUMERIC' THEN regexp_full_match(text, '-?\d{{1,29}}(\.\d{{1,9}})?')
               WHEN 'BIGNUMERIC' THEN regexp_full_match(text, '-?\d{{1,20}}(\.\d{{1,18}})?')
               WHEN 'DATE' THEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d')
                   AND try_cast(text AS DATE) >= DATE '0001-01-01' IS TRUE
               WHEN 'TIMESTAMP' THEN regexp_full_match(text,
                       '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
                   AND try_cast(text AS TIMESTAMP) >= DATE '0001-01-01' IS TRUE
               ELSE true END AS fits,
           CASE type
               WHEN 'NUMERIC' THEN rtrim(rtrim(try_cast(text AS DECIMAL(38, 9))::TEXT, '0'), '.')
               WHEN 'BIGNUMERIC'
                   THEN rtrim(rtrim(try_cast(text AS DECIMAL(38, 18))::TEXT, '0'), '.')
               WHEN 'TIMESTAMP' THEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
               ELSE text END AS value
    FROM (SELECT *, generate_subscripts(layout, 1) AS position FROM records)),
bad_records AS (
    SELECT record_id, run_id, file_name, record_no, table_id,
           CASE WHEN NOT well_quoted THEN 'QUOTING'
                WHEN len(texts) <> len(layout) THEN 'FIELD_COUNT'
                WHEN unfit IS NOT NULL THEN 'TYPE' END AS reason,
           if(reason = 'TYPE', unfit, NULL) AS column_name
    FROM records
    LEFT JOIN (SELECT record_id, arg_min(name, position) AS unfit
               FROM cells WHERE NOT fits GROUP BY ALL) USING (record_id)
    WHERE layout IS NOT NULL AND reason IS NOT NULL),
judged_files AS (
    SELECT files.*, layout IS NOT NULL AND bad.file_name IS NULL AS sound
    FROM files
    LEFT JOIN (SELECT DISTINCT run_id, file_name FROM bad_records) bad USING (run_id, file_name))"""

# CTEs for the records of valid files with their keys, and the current record per table and key.
TYPED_RECORDS = f"""{FILES},
typed AS (
    SELECT table_id, keyed, kind, run_id, file_name, record_id,
           string_agg(coalesce(value, ''), '|' ORDER BY position) AS row_text,
           map(list(name), list(value)) AS value_of,
           list(coalesce(value, if(type = 'NUMERIC', '0', ''))
                ORDER BY list_position(key_names, name))
               FILTER (list_contains(key_names, name)) AS key,
           max(try_cast(value AS DECIMAL(38, 9))) FILTER (
               name = split_part(incremental_key, ',', 1) AND type LIKE '%NUMERIC') AS newer_number,
           max(value) FILTER (name = split_part(incremental_key, ',', 1)) AS newer_text
    FROM records
    SEMI JOIN (FROM judged_files WHERE sound) USING (run_id, file_name)
    JOIN cells USING (record_id)
    JOIN tables USING (table_id)
    GROUP BY ALL),
current_records AS (
    SELECT *,
           count(*) OVER (PARTITION BY table_id, key) AS history_rows,
           min(run_id) OVER (PARTITION BY table_id, key) AS first_run_id
    FROM typed WHERE keyed AND kind = 'DATA'
    QUALIFY row_number() OVER (
        PARTITION BY table_id, key
        ORDER BY run_id DESC, newer_number DESC NULLS LAST, newer_text DESC NULLS LAST,
                 record_id DESC) = 1)"""

# CTEs that flag current records as deleted if absent from the table's latest usable key snapshot.
FLAGGED_RECORDS = f"""{TYPED_RECORDS},
usable AS (
    SELECT table_id, max(run_id) AS snapshot_run_id
    FROM (SELECT table_id, run_id FROM judged_files WHERE kind = 'KEYS'
          GROUP BY ALL HAVING bool_and(sound) AND sum(record_count) > 0)
    GROUP BY ALL),
flagged_records AS (
    SELECT c.*, snapshot_run_id,
           snapshot_run_id IS NOT NULL AND NOT EXISTS (
               FROM typed k
               WHERE k.kind = 'KEYS' AND k.table_id = c.table_id
                 AND k.run_id = snapshot_run_id AND k.key = c.key) AS deleted
    FROM current_records c LEFT JOIN usable USING (table_id))"""


def csv_document_ctes(kind: str) -> str:
    """Build the CTEs ``<kind>_lines`` (all CSV records) and ``<kind>_rows`` (headers excluded).

    Each row's ``field`` column maps header names to values.
    """
    return rf"""
{kind}_lines AS (
    SELECT file_path, datastore_name, run_id, line_no, {csv_fields("line")} AS texts
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT *, regexp_extract_all(
                    regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
                FROM support_files WHERE kind = '{kind}'))),
{kind}_rows AS (
    SELECT l.file_path, l.datastore_name, l.run_id, (l.line_no - 1)::INT AS row_no,
           map(h.texts, list_resize(l.texts, len(h.texts))) AS field
    FROM {kind}_lines l JOIN {kind}_lines h ON h.file_path = l.file_path AND h.line_no = 1
    WHERE l.line_no > 1)"""


def _json_document_ctes(
    kind: str, array_field: str, field_types: dict[str, str]
) -> str:
    type_predicate = " AND ".join(
        f"coalesce(json_type(e, '{name}'), 'NULL') IN ('NULL', {allowed_types})"
        for field_names, allowed_types in field_types.items()
        for name in field_names.split()
    )
    return f"""
readable AS (
    SELECT file_path, datastore_name, run_id, json_extract(doc, '$.{array_field}[*]') AS listed
    FROM (SELECT *, if(json_valid(content), content, 'null') AS doc
          FROM support_files WHERE kind = '{kind}')
    WHERE json_type(doc, '$.{array_field}') = 'ARRAY'
      AND len([e FOR e IN listed IF NOT (json_type(e) = 'OBJECT' AND {type_predicate})]) = 0),
entries AS (
    SELECT file_path, datastore_name, run_id, unnest(listed) AS entry,
           generate_subscripts(listed, 1)::INT AS entry_no
    FROM readable)"""


STATUS_ENTRIES = _json_document_ctes(
    "status",
    "statuses",
    {
        "name code status errorMessage runDate fileName": "'VARCHAR'",
        "connDurationInSec metadataDurationInSec queryDurationInSec readDurationInSec "
        "extractDurationInSec uploadDurationInSec totalDurationInSec "
        "rowCount filesCount filesSize": "'BIGINT', 'UBIGINT'",
    },
)
COLUMN_ENTRIES = _json_document_ctes(
    "columns_json",
    "columns",
    {
        "name label dataType": "'VARCHAR'",
        "isPrimaryKey isLastUpdateDate": "'BOOLEAN'",
        "precision scale": "'BIGINT', 'UBIGINT'",
    },
)

# CTE for each source object's ordered column, primary key and incremental key lists.
COLUMN_LISTS = """
column_lists AS (
    SELECT source_type, object_name,
           string_agg(name, ',' ORDER BY listed) AS column_list,
           coalesce(string_agg(name, ',' ORDER BY as_key) FILTER (as_key IS NOT NULL), '')
               AS primary_key,
           coalesce(string_agg(name, ',' ORDER BY as_date) FILTER (as_date IS NOT NULL), '')
               AS incremental_key,
           count(*) AS column_count
    FROM (SELECT source_type, object_name, upper(column_name) AS name, min(ordinal) AS listed,
                 min(ordinal) FILTER (is_primary_key) AS as_key,
                 min(ordinal) FILTER (is_last_update) AS as_date
          FROM source_columns GROUP BY ALL)
    GROUP BY ALL)"""

# True if the exchange rate is null or can be cast to a decimal.
RATE_IS_CONVERTIBLE = r"""(exchange_rate IS NULL
    OR regexp_full_match(exchange_rate, '-?[0-9]{1,29}(\.[0-9]{1,9})?'))"""
