SELECT ledger, side, entry_day, count(*) AS line_count, coalesce(sum(debit), 0) AS debit,
       coalesce(sum(credit), 0) AS credit, count(*) FILTER (date < entry_day) AS backdated_lines
FROM (SELECT *, make_timestamp(epoch_us(created_at))::DATE AS entry_day FROM booked)
WHERE posted AND side IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
