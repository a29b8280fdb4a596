WITH expectations AS (
    SELECT *, net_debit
              - (SELECT coalesce(sum(amount), 0) FROM reconciliations AS r
                 WHERE r.ledger = l.ledger AND debit_move_id = line_id)
              + (SELECT coalesce(sum(amount), 0) FROM reconciliations AS r
                 WHERE r.ledger = l.ledger AND credit_move_id = line_id) AS expected
    FROM booked AS l WHERE side IS NOT NULL
)
SELECT ledger, line_id, side, partner_id, amount_residual AS stored, expected,
       amount_residual - expected AS difference
FROM expectations
WHERE amount_residual IS NULL OR abs(difference) > 0.01
