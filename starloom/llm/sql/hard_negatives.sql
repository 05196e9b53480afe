-- What the job hard_negatives returns, by scoring every anchor against every row of embeddings.
WITH usable AS (
    SELECT vec_id, label, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS v
    FROM embeddings
    WHERE vec_id IS NOT NULL AND label IS NOT NULL
      AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS alike,
           CAST(list_dot_product(a.v, r.v) AS BIGINT) AS score
    FROM usable a, usable r
    WHERE a.vec_id % 100 = 0
),
positives AS (
    SELECT * FROM scored WHERE alike AND vec_id <> anchor_id
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       CAST(row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id) AS INT) AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
