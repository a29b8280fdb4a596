-- How long each invoice line took to settle, or has been open at the close.
SELECT ledger, line_id, partner_id, date,
       min(day) FILTER (unpaid <= 0.01 AND day BETWEEN date AND DATE '2024-06-30') AS settled_on,
       coalesce(settled_on, DATE '2024-06-30') - date AS duration
FROM (SELECT *, debit - coalesce(list_sum([p.amount FOR p IN payments IF p.day <= day]), 0)
                 AS unpaid
      FROM (SELECT *, unnest([date] || [p.day FOR p IN payments]) AS day FROM invoices))
WHERE date <= DATE '2024-06-30'
GROUP BY ledger, line_id, partner_id, date
