SELECT ledger, op, to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
       count(*) AS changes, coalesce(sum(abs(amount_residual)), 0) AS residual_touched
FROM (SELECT DISTINCT * FROM line_changes)
GROUP BY ALL
