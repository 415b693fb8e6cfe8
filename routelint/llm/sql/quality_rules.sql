-- Each document's measurements, failure bits and verdict under the standard policy.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER eight AS phrase
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM split)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(8) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        length(regexp_replace(body, '\PL+', '', 'g')) AS n_letters,
        length(regexp_replace(body, '\P{Lu}+', '', 'g')) AS n_capitals,
        regexp_matches(right(coalesce(words[-1], ''), 4), '[.!?…。]\pP*$') AS ends_sentence
    FROM split LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT *, [
        n_words < 20,
        100 * n_repeat_words > 30 * n_words,
        100 * n_symbols > 10 * n_words,
        100 * n_dup_lines > 50 * n_lines,
        word_chars NOT BETWEEN 2 * n_words AND 15 * n_words,
        100 * n_letters < 50 * word_chars,
        100 * n_capitals > 50 * n_letters,
        n_words < 50,
        NOT ends_sentence
    ] AS failed, [
        'too_few_words', 'repeated_phrases', 'symbol_heavy', 'repeated_lines', 'odd_word_length',
        'few_letters', 'mostly_capitals'
    ] AS enforced
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed[1] OR failed[2] AS base_failed,
    NOT list_bool_or(failed[1:7]) AS kept,
    list_sum([failed[i]::INT << (i - 1) FOR i IN range(1, 10)])::BIGINT AS failures,
    'standard-1' AS policy,
    coalesce(array_to_string(list_where(enforced, failed[1:7]), ','), '') AS reasons
FROM judged
