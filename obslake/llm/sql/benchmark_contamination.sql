WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS text_number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), placed AS (
    SELECT is_item, id, text_number, width, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS first_word
    FROM texts, widths
    WHERE NOT is_item OR width = least(len(words), 10)
), windows AS (
    SELECT is_item, id, text_number, width, first_word, string_agg(word, ' ') OVER (
        PARTITION BY text_number, width ORDER BY first_word ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS passage
    FROM placed
    QUALIFY first_word + width <= n_words
), hits AS (
    SELECT found.text_number, item.id::VARCHAR AS item_id,
           unnest(range(found.first_word, found.first_word + found.width)) AS word
    FROM windows AS found JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT found.is_item
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (text_number)
WHERE NOT is_item
GROUP BY text_number, id, len(words)
