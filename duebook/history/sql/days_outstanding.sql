WITH monthly AS (
    SELECT ledger, side, month, month_end,
           coalesce(sum(direction * net_debit) FILTER (date < month), 0) AS opening,
           coalesce(sum(if(side = 'receivable', debit, credit))
                    FILTER (last_day(date) = month_end), 0) AS billed,
           coalesce(sum(if(side = 'receivable', credit, debit))
                    FILTER (last_day(date) = month_end), 0) AS settled
    FROM booked
    JOIN (SELECT month_end, date_trunc('month', month_end)::DATE AS month FROM month_ends)
        ON date IS NOT NULL
    WHERE posted AND side IS NOT NULL
    GROUP BY ALL
)
SELECT ledger, side, month, opening, billed, settled, opening + billed - settled AS closing,
       if(billed > 0, closing::DOUBLE / billed::DOUBLE * day(month_end), NULL) AS days_outstanding
FROM monthly
