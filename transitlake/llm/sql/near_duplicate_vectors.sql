WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([1 FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([1 FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other ON len(one.vector) = len(other.vector)
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.vec_id, links.partner FROM reached JOIN links ON links.vec_id = reached.partner
)
SELECT
    vec_id,
    coalesce(partners - 1, 0) AS n_links,
    coalesce(least_id, vec_id) AS component_id,
    component_id = vec_id AS kept
FROM embeddings
LEFT JOIN (SELECT vec_id, count(*) AS partners FROM links GROUP BY vec_id) USING (vec_id)
LEFT JOIN (SELECT vec_id, min(partner) AS least_id FROM reached GROUP BY vec_id) USING (vec_id)
