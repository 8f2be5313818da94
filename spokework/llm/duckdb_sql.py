"""DuckDB reference queries for the training-data queries that can be expressed in SQL."""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM texts
), windows AS (
    SELECT doc_id, word, place, place + 49 <= n_words AS is_whole,
           md5(string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           )) AS passage
    FROM placed
), repeats AS (
    SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
), kept AS (
    SELECT doc_id, word, place FROM repeats
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
), joined AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN joined USING (doc_id)
"""
