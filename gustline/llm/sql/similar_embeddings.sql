-- Links and groups of vectors at a cosine of 0.9 or more, by comparing every two.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector, len(embedding) AS size
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN a.size = b.size THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached AS (
    SELECT vec_id, vec_id AS one FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links USING (one)
)
SELECT vec_id, coalesce(n, 0) AS n_links, min(one) AS component_id, min(one) = vec_id AS kept
FROM reached LEFT JOIN (SELECT one AS vec_id, count(*) AS n FROM links GROUP BY one) USING (vec_id)
GROUP BY vec_id, n
