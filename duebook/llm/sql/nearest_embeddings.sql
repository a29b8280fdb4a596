-- The ten nearest neighbours of every hundredth embedding, by brute force.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable AS q JOIN usable AS c ON c.vec_id <> q.vec_id AND len(c.vector) = len(q.vector)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
       vec_id, score
FROM pairs QUALIFY rank <= 10
