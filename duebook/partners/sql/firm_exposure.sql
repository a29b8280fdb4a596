WITH converted AS (
    SELECT r.ledger, partner_id, days,
           round(balance * (SELECT max((rate_date, rate))[2] FROM currency_rates AS q
                            WHERE q.currency_id = c.currency_id AND rate > 0
                              AND rate_date <= DATE '2024-06-30'), 4) AS amount
    FROM report_rows AS r
    LEFT JOIN companies AS c ON c.ledger = r.ledger AND c.id = r.company_id
    WHERE side = 'receivable' AND NOT filtered
)
SELECT identity_ledger, identity_partner_id, count(DISTINCT (ledger, partner_id)) AS records,
       count(DISTINCT ledger) AS ledger_count, count(*) - count(amount) AS unrated_items,
       coalesce(sum(amount) FILTER (days > 0), 0) AS overdue, coalesce(sum(amount), 0) AS balance
FROM converted JOIN firms USING (ledger, partner_id)
GROUP BY ALL
