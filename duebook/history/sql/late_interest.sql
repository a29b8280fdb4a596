WITH every_day AS (
    SELECT *, greatest(date, date_maturity) AS start,
           unnest(generate_series(1, DATE '2024-06-30' - greatest(date, date_maturity)))::INT
               AS days
    FROM invoices WHERE date_maturity IS NOT NULL
)
SELECT ledger, line_id, partner_id, count(*) AS overdue_days, sum(unpaid) AS amount_days,
       sum(unpaid)::DOUBLE * 0.08 / 365 AS interest
FROM (SELECT *,
             debit - coalesce(list_sum([p.amount FOR p IN payments IF p.day <= start + days]), 0)
                 AS unpaid
      FROM every_day)
WHERE unpaid > 0.01
GROUP BY ALL
