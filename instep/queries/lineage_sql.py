"""DuckDB SQL equivalents of the queries in :mod:`instep.queries.lineage`."""

_LINEAGE_CTES = r"""
mentions AS (
    SELECT file_path, tokens[position] AS name,
           position > 1 AND tokens[position - 1] = 'INTO' AS written
    FROM (SELECT *, generate_subscripts(tokens, 1) AS position
          FROM (SELECT file_path, regexp_extract_all(
                    upper(content), '\b(INTO\b|(FIN_DM|FIN_ANALYTICS)\.\w+)') AS tokens
                FROM support_files WHERE kind = 'script'))
    WHERE name <> 'INTO'),
feeds AS (
    SELECT DISTINCT r.name AS feeder, w.name AS fed
    FROM mentions r JOIN mentions w USING (file_path)
    WHERE w.written AND NOT r.written AND r.name <> w.name),
reach(upstream_table, downstream_table, distance) USING KEY (upstream_table, downstream_table) AS (
    SELECT feeder, fed, 1 FROM feeds
    UNION ALL
    SELECT DISTINCT r.upstream_table, fed, r.distance + 1
    FROM reach r JOIN feeds ON feeder = r.downstream_table
    ANTI JOIN recurring.reach seen
      ON seen.upstream_table = r.upstream_table AND seen.downstream_table = fed)"""

SCRIPT_TABLE_REFERENCES = f"""
WITH RECURSIVE {_LINEAGE_CTES}
SELECT DISTINCT file_path, split_part(name, '.', 1) AS schema_name,
       split_part(name, '.', 2) AS table_name
FROM mentions
"""

LINEAGE_IMPACT = f"""
WITH RECURSIVE {_LINEAGE_CTES}
FROM reach WHERE upstream_table <> downstream_table
"""

TRANSFORM_LOAD_ORDER = f"""
WITH RECURSIVE {_LINEAGE_CTES},
blocked AS (
    SELECT downstream_table FROM reach
    WHERE upstream_table IN (
        SELECT upstream_table FROM reach WHERE upstream_table = downstream_table)),
walks(name, steps) AS (
    SELECT name, 0 FROM mentions WHERE name NOT IN (FROM blocked)
    UNION
    SELECT fed, steps + 1 FROM walks JOIN feeds ON feeder = name WHERE fed NOT IN (FROM blocked))
SELECT name AS table_name, (SELECT max(steps) FROM walks w WHERE w.name = m.name) AS load_wave,
       (SELECT count(*) FROM feeds WHERE fed = m.name) AS feeder_count
FROM (SELECT DISTINCT name FROM mentions) m
"""
