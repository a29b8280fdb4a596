WITH rated AS (
    SELECT side, balance,
           if(days IS NULL, -1, len([edge FOR edge IN [-1, 30, 60, 90, 120] IF days > edge]))
               AS bucket,
           (SELECT max((rate_date, rate))[2] FROM currency_rates AS q
            WHERE q.currency_id = c.currency_id AND rate > 0
              AND rate_date <= DATE '2024-06-30') AS closing,
           (SELECT max((rate_date, rate))[2] FROM currency_rates AS q
            WHERE q.currency_id = c.currency_id AND rate > 0
              AND rate_date <= posting_date) AS posting
    FROM report_rows AS r
    LEFT JOIN companies AS c ON c.ledger = r.ledger AND c.id = r.company_id
    WHERE NOT filtered
)
SELECT side, bucket, count(*) AS items,
       count(*) FILTER (closing IS NULL OR posting IS NULL) AS unrated_items,
       coalesce(sum(round(balance * closing, 4)) FILTER (posting IS NOT NULL), 0)
           AS at_closing_rate,
       coalesce(sum(round(balance * posting, 4)) FILTER (closing IS NOT NULL), 0) AS at_posting_rate
FROM rated
GROUP BY ALL
