"""Brute-force DuckDB reference queries that return the same rows as the corpus queries."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY content)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_WORD_10GRAM = (
    f"[{', '.join(f'lead(word, {offset}) OVER in_text' for offset in range(10))}]"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, {_WORDS} AS words FROM documents
    UNION ALL SELECT true, item_id, {_WORDS} FROM benchmark
), places AS (
    SELECT is_item, id, size, place, {_WORD_10GRAM} AS ahead
    FROM (SELECT is_item, id, least(len(words), 10) AS size,
              unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY is_item, id ORDER BY place)
), item_windows AS (
    SELECT id AS item_id, size, ahead[:size] AS passage
    FROM places WHERE is_item AND ahead[size] IS NOT NULL
), doc_windows AS (
    SELECT id AS doc_id, place, ahead[:sizes.size] AS passage
    FROM places, (SELECT DISTINCT size FROM item_windows) sizes WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
          FROM doc_windows JOIN item_windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = id WHERE NOT is_item
"""
