-- All phrases of up to four words are counted, and every candidate is scored.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), counted AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS words
        FROM pieces, range(1, 5) AS sizes(size)
    )
    GROUP BY ALL HAVING f >= 30
), cuts AS (
    SELECT whole.lang, whole.words, k, whole.f AS a, head.f AS l, rest.f AS r,
           (2000000::HUGEINT * whole.f // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counted) AS whole
    JOIN counted AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counted AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, words[n:m] AS words, max(f) AS longer
    FROM counted, range(1, 4) AS firsts(n), range(2, 5) AS lasts(m)
    WHERE n < m AND m <= len(words) AND m - n + 1 < len(words)
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM (SELECT *, array_to_string(words, ' ') AS phrase FROM cuts)
LEFT JOIN inside USING (lang, words)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
