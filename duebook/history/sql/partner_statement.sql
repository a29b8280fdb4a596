SELECT ledger, line_id, side, partner_id, row_number() OVER statement AS position, date, move_name,
       direction * net_debit AS amount, sum(direction * net_debit) OVER statement AS running_balance
FROM booked
WHERE posted AND side IS NOT NULL AND partner_id IS NOT NULL
WINDOW statement AS (PARTITION BY ledger, side, partner_id ORDER BY date NULLS FIRST, line_id)
