WITH steps AS (
    SELECT ledger, days, settled,
           (SELECT count(*) FROM invoice_durations AS d
            WHERE d.ledger = s.ledger AND d.duration >= s.days) AS at_risk
    FROM (SELECT ledger, duration AS days, count(*) AS settled
          FROM invoice_durations WHERE settled_on IS NOT NULL GROUP BY ALL) AS s
)
SELECT ledger, days, at_risk, settled,
       product(1 - settled / at_risk) OVER (PARTITION BY ledger ORDER BY days) AS still_unpaid
FROM steps
