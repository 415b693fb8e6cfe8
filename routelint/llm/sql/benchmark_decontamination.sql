-- The benchmark items of whose 5-word shingles each document holds three quarters.
-- A shorter item is one shingle, and is compared with the documents' shingles of its own width.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pN]+') AS split FROM texts
), widths AS (
    SELECT DISTINCT least(len(split), 5) AS width FROM words WHERE is_item AND len(split) > 0
), windows AS (
    SELECT is_item, id, n_words, list(word) OVER five AS ahead
    FROM (
        SELECT is_item, id, len(split) AS n_words,
            generate_subscripts(split, 1) AS place, unnest(split) AS word
        FROM words)
    WINDOW five AS (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), shingles AS (
    SELECT DISTINCT is_item, id, array_to_string(ahead[:width], ' ') AS shingle
    FROM windows JOIN widths ON len(ahead) >= width
    WHERE NOT is_item OR width = least(n_words, 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item
), found AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 4 * count(*) >= 3 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    coalesce(max(share), 0) AS containment, first(item_id ORDER BY share DESC, item_id) AS item_id
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
