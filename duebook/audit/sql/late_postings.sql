SELECT ledger, side, date_trunc('month', date)::DATE AS month, count(*) AS line_count,
       count(*) FILTER (lag > 5) AS late_lines,
       sum(if(lag > 5, direction * net_debit, 0)) AS late_amount,
       max(lag) FILTER (lag > 5) AS max_lag
FROM (SELECT *, make_timestamp(epoch_us(created_at))::DATE - last_day(date) AS lag FROM booked)
WHERE posted AND side IS NOT NULL AND lag IS NOT NULL
GROUP BY ALL
