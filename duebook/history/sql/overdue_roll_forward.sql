WITH paired AS (
    SELECT ledger, month_end,
           [if(day >= date AND day > coalesce(date_maturity, date),
               debit - coalesce(list_sum([p.amount FOR p IN payments IF p.day <= day]), 0), 0)
            FOR day IN [date_trunc('month', month_end)::DATE - 1, month_end]] AS unpaid,
           if(unpaid[1] > 0.01, unpaid[1], 0) AS was,
           if(unpaid[2] > 0.01, unpaid[2], 0) AS now
    FROM (SELECT *, unnest((SELECT list(month_end) FROM month_ends)) AS month_end FROM invoices)
), monthly AS (
    SELECT ledger, month_end, sum(was) AS opening, sum(if(was = 0, now, 0)) AS newly_overdue,
           sum(if(was = 0, 0, was - now)) AS recovered, sum(now) AS closing
    FROM paired GROUP BY ALL
)
SELECT *, recovered::DOUBLE / nullif(opening, 0)::DOUBLE AS recovery_rate
FROM monthly
QUALIFY max(opening + closing) OVER (PARTITION BY ledger) > 0
