WITH ranked AS (
    SELECT *, row_number() OVER largest AS position,
           sum(balance) OVER largest AS cumulative_balance,
           sum(balance) OVER (PARTITION BY ledger) AS whole
    FROM (SELECT ledger, partner_id, sum(balance) AS balance
          FROM report_rows WHERE side = 'receivable' AND NOT filtered GROUP BY ALL)
    WHERE balance > 0
    WINDOW largest AS (PARTITION BY ledger ORDER BY balance DESC, partner_id)
)
SELECT ledger, partner_id, position, balance, cumulative_balance,
       cumulative_balance::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN cumulative_balance - balance < 0.80 * whole THEN 'A'
            WHEN cumulative_balance - balance < 0.95 * whole THEN 'B' ELSE 'C' END AS tier
FROM ranked
