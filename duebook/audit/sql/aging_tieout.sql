SELECT ledger, side,
       CASE WHEN is_company THEN 'company' WHEN NOT is_company THEN 'individual'
            WHEN has_partner THEN 'unflagged' WHEN partner_id IS NULL THEN 'none'
            ELSE 'unknown' END AS partner_class,
       coalesce(sum(posting), 0) AS ledger_balance, coalesce(sum(balance), 0) AS item_balance,
       item_balance - ledger_balance AS difference
FROM (SELECT *, direction * net_debit AS posting FROM booked WHERE posted AND side IS NOT NULL
      UNION ALL BY NAME
      SELECT * FROM items WHERE NOT filtered AND in_currency = 0)
GROUP BY ledger, side, partner_class
