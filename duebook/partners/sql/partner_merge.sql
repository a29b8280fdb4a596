WITH fates AS (
    SELECT ledger, partner_id, coalesce(lowest, partner_id) AS survivor_id
    FROM (SELECT ledger, id AS partner_id FROM partners)
    LEFT JOIN (
        SELECT ledger, partner_id, min(partner_id) OVER (
            PARTITION BY ledger, identity_ledger, identity_partner_id) AS lowest
        FROM firms
    ) USING (ledger, partner_id)
), records AS (
    SELECT ledger, survivor_id AS id, count(*) AS members FROM fates GROUP BY ALL
), tagged AS (
    SELECT ledger, survivor_id AS id, count(DISTINCT category_id) AS tag_count
    FROM partner_tags JOIN fates USING (ledger, partner_id) GROUP BY ALL
), posted AS (
    SELECT ledger, survivor_id AS id, count(*) AS line_count, sum(amount_residual) AS residual
    FROM move_lines JOIN fates USING (ledger, partner_id) GROUP BY ALL
)
SELECT ledger, id AS partner_id, name, nullif(coalesce(survivor_id, parent_id), id) AS parent_id,
       members, coalesce(tag_count, 0) AS tag_count, coalesce(line_count, 0) AS line_count,
       coalesce(residual, 0)::DECIMAL(30, 4) AS residual
FROM partners JOIN records USING (ledger, id)
LEFT JOIN tagged USING (ledger, id)
LEFT JOIN posted USING (ledger, id)
LEFT JOIN (SELECT * RENAME (partner_id AS parent_id) FROM fates) USING (ledger, parent_id)
