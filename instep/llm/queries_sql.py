"""DuckDB reference queries for the :mod:`instep.llm.queries` results that SQL can express."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, source,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start : start + 4], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT src, dst
    FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON other = src)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

SOURCE_SIZES = f"""
WITH {_WORDS_CTE}
SELECT doc_id, len(words) AS size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM words
"""

# Also requires a ``training`` table with the IDs of the training documents.
UNIGRAM_SCORES = f"""
WITH {_WORDS_CTE},
tokens AS (SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM words),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY ALL),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, n
"""

EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding]))
SELECT query.vec_id AS query_id, other.vec_id, list_distance(query.vector, other.vector) AS score
FROM usable query JOIN usable other ON query.vec_id <> other.vec_id
WHERE query.vec_id % 100 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score, other.vec_id) <= 10
"""
