WITH laid_out AS (
    SELECT ledger, line_id, partner_id, amount_residual AS amount,
           sum(amount_residual) OVER (PARTITION BY ledger ORDER BY line_id) AS through,
           sum(amount_residual) OVER (PARTITION BY ledger) AS whole
    FROM booked WHERE side = 'receivable' AND posted AND amount_residual > 0
)
SELECT ledger, line_id, partner_id, amount, count(*) AS hits
FROM (SELECT *, unnest(generate_series(1, 200)) AS k FROM laid_out)
WHERE (2 * k - 1) * whole > 400 * (through - amount) AND (2 * k - 1) * whole <= 400 * through
GROUP BY ALL
