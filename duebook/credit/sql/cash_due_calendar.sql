WITH weekly AS (
    SELECT ledger, week,
           sum(if(in_week AND side = 'receivable', balance, 0)) AS due_in,
           sum(if(in_week AND side = 'payable', balance, 0)) AS due_out
    FROM (SELECT *, CASE week WHEN 0 THEN days IS NULL OR days >= 0
                              WHEN 14 THEN -days > 91
                              ELSE -days BETWEEN 7 * week - 6 AND 7 * week END AS in_week
          FROM (SELECT *, unnest(range(15)) AS week
                FROM aged WHERE kind = 'open' AND filtered AND in_currency = 0))
    GROUP BY ALL
)
SELECT *, sum(due_in - due_out) OVER (PARTITION BY ledger ORDER BY week) AS cumulative_net
FROM weekly
