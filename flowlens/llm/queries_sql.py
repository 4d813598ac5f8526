"""DuckDB SQL for near-duplicate clustering, the only corpus query that can be fully expressed in SQL."""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingled AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM worded
),
postings AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM shingled),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
FROM shingled JOIN reached USING (doc_id) GROUP BY ALL
"""
