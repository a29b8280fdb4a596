WITH used AS (
    SELECT ledger, regexp_replace(name, '/[0-9]+$', '') AS series,
           string_split(name, '/')[-1]::BIGINT AS number, count(*) AS uses
    FROM moves
    WHERE move_type = 'out_invoice' AND regexp_matches(name, '/[0-9]{1,18}$')
    GROUP BY ALL
)
SELECT ledger, series, number + 1 AS first_number,
       lead(number) OVER (PARTITION BY ledger, series ORDER BY number) - 1 AS last_number,
       'gap' AS kind, 0 AS move_count
FROM used
QUALIFY first_number <= last_number
UNION ALL
SELECT ledger, series, number, number, 'repeat', uses FROM used WHERE uses > 1
