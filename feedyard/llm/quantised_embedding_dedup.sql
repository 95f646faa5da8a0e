-- Links and components of embeddings whose cosine is 0.95 or more, by brute force.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda part: isfinite(part))) = len(embedding)
        AND len(list_filter(embedding, lambda part: part <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached AS (
    SELECT vec_id, vec_id AS one FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links USING (one)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.one = vec_id) AS n_links,
    min(one) AS component_id, vec_id = min(one) AS kept
FROM reached GROUP BY vec_id
