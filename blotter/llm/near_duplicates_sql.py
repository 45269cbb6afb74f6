"""DuckDB SQL that groups near duplicates by counting the shared shingles of every document pair."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, row_number() OVER () AS text_no, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), []) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT text_no,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT text_no, count(*) AS n FROM shingles GROUP BY text_no
), shared AS (
    SELECT a.text_no AS one, b.text_no AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.text_no != b.text_no GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.text_no = one JOIN sizes b ON b.text_no = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reached AS (
    SELECT text_no, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links ON text_no = one
), components AS (
    SELECT text_no, min(doc_id) AS component_id FROM reached GROUP BY text_no
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN components USING (text_no) LEFT JOIN sizes USING (text_no)
"""
