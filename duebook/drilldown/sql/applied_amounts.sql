SELECT ledger, line_id, side, coalesce(sum(applied), 0) AS applied
FROM payment_legs WHERE gross IS NULL GROUP BY ALL
