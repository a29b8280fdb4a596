WITH named AS (
    SELECT ledger, id,
           trim(regexp_replace(upper(replace(name, 'ß', 'SS')), '[[:space:]]+', ' ', 'g'), ' ')
               AS name_key,
           list_distinct([substr(name_key, start, 3) FOR start IN range(1, length(name_key) - 1)])
               AS grams
    FROM partners WHERE is_company
), spread AS (
    SELECT ledger, id, len(grams) AS size, unnest(grams) AS gram FROM named
)
SELECT ledger, a.id AS partner_id, b.id AS other_partner_id,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM spread AS a JOIN spread AS b USING (ledger, gram)
WHERE a.id < b.id
GROUP BY ledger, a.id, b.id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
