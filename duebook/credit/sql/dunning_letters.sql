WITH owed AS (
    SELECT ledger, partner_id, name AS partner_name,
           DATE '2024-06-30' - min(date_maturity) FILTER (is_overdue) AS oldest_days,
           sum(amount_residual) FILTER (is_overdue) AS overdue,
           sum(greatest(-amount_residual, 0)) AS credit_held,
           list(line_id ORDER BY date_maturity, line_id) FILTER (is_overdue) AS line_ids
    FROM (SELECT *, move_type = 'out_invoice' AND amount_residual > 0.01
                    AND date_maturity < DATE '2024-06-30' AS is_overdue
          FROM booked WHERE side = 'receivable' AND posted AND is_company)
    GROUP BY ALL
)
SELECT ledger, partner_id, partner_name,
       1 + (oldest_days > 30)::INT + (oldest_days > 60)::INT AS level,
       oldest_days, overdue, credit_held, line_ids
FROM owed
WHERE overdue > credit_held
