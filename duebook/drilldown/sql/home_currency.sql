SELECT ledger, ledger IN (SELECT ledger FROM companies WHERE currency_id = 1) AS is_home,
       count(*) AS line_count
FROM booked WHERE side IS NOT NULL AND currency_id IS NULL GROUP BY ledger
