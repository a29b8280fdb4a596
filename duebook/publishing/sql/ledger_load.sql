WITH loaded(table_name, ledger, cells, amount) AS (
    SELECT 'move_lines', ledger, to_json(t), coalesce(debit, 0) FROM move_lines AS t
    UNION ALL SELECT 'moves', ledger, to_json(t), NULL FROM moves AS t
    UNION ALL SELECT 'accounts', ledger, to_json(t), NULL FROM accounts AS t
    UNION ALL SELECT 'reconciliations', ledger, to_json(t), coalesce(amount, 0)
                         FROM reconciliations AS t
    UNION ALL SELECT 'partners', ledger, to_json(t), NULL FROM partners AS t
    UNION ALL SELECT 'partner_tags', ledger, to_json(t), NULL FROM partner_tags AS t
    UNION ALL SELECT 'companies', ledger, to_json(t), NULL FROM companies AS t
    UNION ALL SELECT 'depots', ledger, to_json(t), NULL FROM depots AS t
)
SELECT table_name, ledger, count(*) AS row_count, count(DISTINCT cells::VARCHAR) AS distinct_rows,
       sum(len([kind FOR kind IN json_type(cells, '$.*') IF kind = 'NULL']))::BIGINT AS null_cells,
       sum(amount) AS amount_total
FROM loaded
GROUP BY ALL
