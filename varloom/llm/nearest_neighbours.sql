WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
distances AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        sqrt(list_sum(list_transform(list_zip(q.v, c.v), lambda p: (p[1] - p[2]) ** 2))) AS score
    FROM usable AS q JOIN usable AS c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
    vec_id, score
FROM distances
QUALIFY rank <= 10
