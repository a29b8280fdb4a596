SELECT *, applied - gross AS balance
FROM (SELECT ledger, line_id, side, coalesce(sum(gross), 0) AS gross,
             coalesce(sum(applied), 0) AS applied
      FROM payment_legs GROUP BY ALL)
WHERE abs(balance) > 0.01
