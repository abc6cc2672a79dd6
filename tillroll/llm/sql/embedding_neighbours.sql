-- The five nearest neighbours of every fiftieth embedding, from comparing it with all others.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda part: isfinite(part))) = len(embedding)
      AND len(list_filter(embedding, lambda part: part <> 0)) > 0
), scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_cosine_similarity(asked.vector, offered.vector) AS score
    FROM usable asked JOIN usable offered ON asked.vec_id <> offered.vec_id AND len(asked.vector) = len(offered.vector)
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
