SELECT ledger, partner_id, window_start, count(*) AS line_count, sum(debit) AS invoiced,
       credit_limit
FROM (SELECT *, make_timestamp(epoch_us(created_at))::DATE - unnest(range(7))::INT AS window_start
      FROM booked
      WHERE side = 'receivable' AND posted AND move_type = 'out_invoice' AND debit > 0
        AND created_at IS NOT NULL AND credit_limit > 0)
GROUP BY ALL
HAVING invoiced > max(credit_limit)
