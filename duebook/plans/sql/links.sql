-- Every reconciliation with its debit line (dr) and its credit line (cr), whose fields are null
-- where the line is unknown.
SELECT r.*, dr, cr
FROM reconciliations AS r
LEFT JOIN booked AS dr ON dr.ledger = r.ledger AND dr.line_id = r.debit_move_id
LEFT JOIN booked AS cr ON cr.ledger = r.ledger AND cr.line_id = r.credit_move_id
