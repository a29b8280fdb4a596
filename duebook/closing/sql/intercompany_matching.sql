WITH sums AS (
    SELECT if(side = 'receivable', ledger, other_ledger) AS seller,
           if(side = 'receivable', other_ledger, ledger) AS buyer,
           nullif(upper(regexp_replace(document, '[^A-Za-z0-9]', '', 'g')), '') AS number,
           currency_id, count(DISTINCT side) AS sides,
           coalesce(sum(amount) FILTER (side = 'receivable' AND date <= '2024-06-30'), 0) AS receivable,
           coalesce(sum(amount) FILTER (side = 'payable' AND date <= '2024-06-30'), 0) AS payable,
           coalesce(sum(amount) FILTER (side = 'receivable'), 0) AS ever_receivable,
           coalesce(sum(amount) FILTER (side = 'payable'), 0) AS ever_payable
    FROM intercompany_lines
    WHERE date IS NOT NULL AND other_ledger <> ledger AND side IN ('receivable', 'payable')
    GROUP BY ALL
)
SELECT seller, buyer, number, currency_id,
       CASE WHEN number IS NULL OR currency_id IS NULL THEN 'unidentified'
            WHEN abs(receivable - payable) <= 0.01 THEN 'matched'
            WHEN sides = 1 THEN 'one_sided'
            WHEN abs(ever_receivable - ever_payable) <= 0.01 THEN 'in_transit'
            ELSE 'different' END AS status,
       receivable, payable,
       CASE WHEN status = 'unidentified' OR sign(receivable) <> sign(payable) THEN 0
            WHEN abs(receivable) < abs(payable) THEN receivable ELSE payable END AS eliminated,
       round(eliminated * (SELECT max((rate_date, rate))[2] FROM currency_rates AS q
                           WHERE q.currency_id = sums.currency_id AND rate > 0
                             AND rate_date <= '2024-06-30'), 4) AS group_eliminated
FROM sums WHERE abs(receivable) > 0.01 OR abs(payable) > 0.01
