SELECT ledger, side,
       row_number() OVER (PARTITION BY ledger, side ORDER BY overdue DESC, partner_id) AS position,
       partner_id, partner_name, overdue, balance, oldest_days
FROM (SELECT ledger, side, partner_id, partner_name, sum(balance) FILTER (days > 0) AS overdue,
             max(days) FILTER (balance > 0) AS oldest_days, sum(balance) AS balance
      FROM report_rows WHERE NOT filtered GROUP BY ALL)
WHERE overdue > 0
QUALIFY position <= 20
