WITH history AS (
    SELECT a.ledger, a.bucket,
           sum(greatest(b.unpaid, 0))::DOUBLE / sum(a.unpaid)::DOUBLE AS loss_rate
    FROM invoice_month_ends AS a
    JOIN invoice_month_ends AS b ON b.ledger = a.ledger AND b.line_id = a.line_id AND b.n = a.n + 12
    WHERE a.unpaid > 0.01
    GROUP BY ALL
)
SELECT ledger, bucket, sum(unpaid) AS exposure, loss_rate, sum(unpaid) * loss_rate AS allowance
FROM invoice_month_ends LEFT JOIN history USING (ledger, bucket)
WHERE month_end = DATE '2024-06-30' AND unpaid > 0.01
GROUP BY ledger, bucket, loss_rate
