-- The posted receivable and payable lines that were open at each month end, in 30-day buckets.
WITH effective AS (
    SELECT ledger, month_end, unnest([debit_move_id, credit_move_id]) AS line_id,
           unnest([-amount, amount]) AS change
    FROM links JOIN month_ends ON dr.date <= month_end AND cr.date <= month_end
)
SELECT ledger, side, partner_id, month_end,
       month_end - coalesce(date_maturity, date) AS days,
       direction * (net_debit + coalesce(change, 0)) AS balance,
       if(days < 0, balance, 0) AS intv0,
       if(days BETWEEN 0 AND 30, balance, 0) AS intv1,
       if(days BETWEEN 31 AND 60, balance, 0) AS intv2,
       if(days BETWEEN 61 AND 90, balance, 0) AS intv3,
       if(days BETWEEN 91 AND 120, balance, 0) AS intv4,
       if(days > 120, balance, 0) AS intv5
FROM booked
JOIN month_ends ON date <= month_end
LEFT JOIN (SELECT ledger, line_id, month_end, sum(change) AS change FROM effective GROUP BY ALL)
    USING (ledger, line_id, month_end)
WHERE posted AND side IS NOT NULL AND abs(balance) > 0.01
