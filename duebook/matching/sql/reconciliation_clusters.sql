-- Ids spread along links until every line holds the lowest of its cluster.
WITH RECURSIVE linked AS (
    SELECT * FROM links WHERE dr.line_id IS NOT NULL AND cr.line_id IS NOT NULL
), hops AS (
    SELECT ledger, unnest([debit_move_id, credit_move_id]) AS line_id,
           unnest([credit_move_id, debit_move_id]) AS other_id
    FROM linked
), labelled(ledger, line_id, cluster_id) USING KEY (ledger, line_id) AS (
    SELECT DISTINCT ledger, line_id, line_id FROM hops
    UNION ALL
    SELECT hops.ledger, other_id, min(labelled.cluster_id)
    FROM labelled
    JOIN hops ON hops.ledger = labelled.ledger AND hops.line_id = labelled.line_id
    JOIN recurring.labelled AS held ON held.ledger = hops.ledger AND held.line_id = other_id
    WHERE labelled.cluster_id < held.cluster_id
    GROUP BY hops.ledger, other_id
), debited AS (
    SELECT ledger, debit_move_id AS line_id, count(*) AS links, sum(amount) AS amount
    FROM linked GROUP BY ALL
)
SELECT ledger, cluster_id, count(*) AS line_count, sum(links)::BIGINT AS link_count,
       coalesce(sum(amount), 0) AS reconciled, coalesce(sum(amount_residual), 0) AS residual,
       count(*) FILTER (abs(amount_residual) > 0.01) = 0 AS settled
FROM labelled
JOIN lines USING (ledger, line_id)
LEFT JOIN debited USING (ledger, line_id)
GROUP BY ALL
