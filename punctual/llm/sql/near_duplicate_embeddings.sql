WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS source, b.vec_id AS target
    FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reach (vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, target FROM reach JOIN links ON source = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
