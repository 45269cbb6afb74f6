"""DuckDB SQL for the contamination report, using exhaustive window matching."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ), []) AS words, row_number() OVER () AS text_no
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), sized AS (
    SELECT text_no, words, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM texts WHERE NOT is_item
), doc_windows AS (
    SELECT text_no, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM sized
), hit_words AS (
    SELECT text_no, item_id::VARCHAR AS item_id, unnest(range(first_word, first_word + width)) AS word_no
    FROM doc_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT text_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no) WHERE NOT is_item
"""
