-- The places of the three base phrases in each document.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded
), found AS (
    SELECT doc_id, place,
           CASE WHEN [word, lead(word) OVER onward] = ['cc', 'by'] THEN 'cc-by'
                ELSE CASE [word, lead(word) OVER onward, lead(word, 2) OVER onward]
                     WHEN ['general', 'public', 'license'] THEN 'gpl'
                     WHEN ['all', 'rights', 'reserved'] THEN 'reserved' END END AS label
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id) GROUP BY ALL
