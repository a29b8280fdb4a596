-- Every line under each side, rule set and currency filter (0 is none), with its gross amount and
-- what has been applied from it.
WITH currencies AS (
    SELECT DISTINCT ledger, unnest([currency_id, 0]) AS in_currency FROM lines
    UNION SELECT ledger, unnest([debit_currency_id, credit_currency_id]) FROM reconciliations
    UNION SELECT ledger, currency_id FROM companies
), calls AS (
    SELECT *, unnest(['receivable', 'receivable', 'payable', 'payable']) AS report_side,
           unnest([false, true, false, true]) AS filtered,
           EXISTS (FROM companies AS c
                   WHERE c.ledger = currencies.ledger AND c.currency_id = in_currency) AS is_home
    FROM currencies WHERE in_currency IS NOT NULL
), applied AS (
    SELECT ledger, in_currency, report_side, filtered,
           if(report_side = 'receivable', credit_move_id, debit_move_id) AS line_id,
           sum(amount) AS applied
    FROM links JOIN calls USING (ledger)
    WHERE CASE report_side
              WHEN 'receivable' THEN dr.side = report_side
                  AND if(filtered, dr.credit = 0, dr.debit <> 0)
              ELSE if(filtered, cr.side, dr.side) = report_side END
      AND (in_currency = 0 OR coalesce(
           in_currency = if(report_side = 'receivable', credit_currency_id, debit_currency_id),
           is_home))
    GROUP BY ALL
)
SELECT * EXCLUDE (applied),
       in_currency = 0 OR coalesce(currency_id = in_currency, is_home) AS currency_matches,
       coalesce(if(side = report_side AND currency_matches,
                   if(side = 'receivable', credit, debit), 0), 0) AS gross,
       coalesce(applied.applied, 0) AS applied
FROM booked
JOIN calls USING (ledger)
LEFT JOIN applied USING (ledger, in_currency, report_side, filtered, line_id)
