WITH queued AS (
    SELECT *, sum(open_amount) OVER (
                  PARTITION BY ledger, partner_id, account_id, is_receipt
                  ORDER BY if(is_receipt, date, date_maturity) NULLS LAST, line_id) AS through
    FROM open_money
)
SELECT ledger, r.line_id AS receipt_line_id, d.line_id AS debt_line_id, partner_id,
       least(r.through, d.through)
           - greatest(r.through - r.open_amount, d.through - d.open_amount) AS amount
FROM queued AS r JOIN queued AS d USING (ledger, partner_id, account_id)
WHERE r.is_receipt AND NOT d.is_receipt AND amount > 0
