SELECT *, transitions / sum(transitions) OVER (PARTITION BY ledger, from_bucket) AS rate
FROM (
    SELECT a.ledger, a.bucket AS from_bucket, if(b.unpaid > 0.01, b.bucket, 6) AS to_bucket,
           count(*) AS transitions, sum(a.unpaid) AS amount
    FROM invoice_month_ends AS a
    JOIN invoice_month_ends AS b ON b.ledger = a.ledger AND b.line_id = a.line_id AND b.n = a.n + 1
    WHERE a.unpaid > 0.01
    GROUP BY ALL
)
