"""DuckDB SQL that finds repeated passages by counting the occurrences of every word window."""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, text, row_number() OVER () AS text_no,
        coalesce(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), []) AS words
    FROM (SELECT DISTINCT doc_id, text FROM documents)
), windows AS (
    SELECT text_no, unnest(range(1, len(words) - 33)) AS first_word,
        unnest([array_to_string(words[i : i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM texts
), removed AS (
    SELECT DISTINCT text_no, unnest(range(first_word, first_word + 35)) AS word_no
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), kept AS (
    SELECT text_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS kept_words
    FROM (SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM texts)
    ANTI JOIN removed USING (text_no, word_no) GROUP BY text_no
)
SELECT d.doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_words, '')) AS kept_sha256
FROM documents d
JOIN texts t ON d.doc_id IS NOT DISTINCT FROM t.doc_id AND d.text IS NOT DISTINCT FROM t.text
LEFT JOIN kept USING (text_no)
"""
