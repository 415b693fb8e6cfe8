-- Each document without the words of the 13-word windows that a smaller doc_id has too.
WITH words AS (
    SELECT doc_id, generate_subscripts(split, 1) AS place, unnest(split) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeated AS (
    SELECT doc_id, place, place AS start FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), marked AS (
    SELECT doc_id, place, word, start,
        coalesce(place - max(start) OVER behind < 13, false) AS continues,
        continues OR start IS NOT NULL AS removed
    FROM words LEFT JOIN repeated USING (doc_id, place)
    WINDOW behind AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(start) FILTER (NOT continues) AS n_repeats
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
