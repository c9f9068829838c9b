"""DuckDB equivalents of the queries that can be expressed in SQL, run against the ``documents`` view."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (PARTITION BY lowered ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW same_text AS (PARTITION BY lowered)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
worded AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT row_no, unnest(
        list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no),
links AS (
    SELECT one, other
    FROM (
        SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
),
reach(row_no, reached) AS (
    SELECT row_no, row_no FROM worded
    UNION
    SELECT row_no, other FROM reach JOIN links ON one = reached
)
SELECT own.doc_id, coalesce(size, 0) AS n_shingles, min(found.doc_id) AS component_id, count(*) AS component_size
FROM worded own LEFT JOIN sizes USING (row_no) JOIN reach USING (row_no) JOIN worded found ON found.row_no = reached
GROUP BY own.row_no, own.doc_id, size
"""
