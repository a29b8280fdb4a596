-- The counts behind the fixed quality limits.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT covered) AS n_covered FROM repeated GROUP BY ALL) USING (doc_id)
