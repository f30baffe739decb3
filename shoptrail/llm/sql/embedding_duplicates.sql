-- All pairs of vectors with a cosine of at least 0.95, and the components that they form.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT l.other, r.other FROM reached r JOIN links l USING (vec_id) WHERE r.other < l.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
