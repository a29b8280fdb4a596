WITH bills AS (
    SELECT *, upper(regexp_replace(ref, '[^A-Za-z0-9]', '', 'g')) AS bill_number
    FROM booked WHERE side = 'payable' AND posted AND move_type = 'in_invoice' AND credit > 0
)
SELECT ledger, later.line_id, min(earlier.line_id) AS original_line_id, partner_id, bill_number,
       credit AS amount
FROM bills AS later JOIN bills AS earlier USING (ledger, partner_id, bill_number, credit)
WHERE bill_number <> '' AND earlier.move_id < later.move_id AND abs(later.date - earlier.date) <= 30
GROUP BY ALL
