WITH v AS (SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL),
d AS (SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
  list_sum(list_transform(list_zip(q.embedding, c.embedding), lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ^ 2)) AS distance
  FROM v q JOIN v c ON q.vec_id <> c.vec_id AND len(q.embedding) = len(c.embedding)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS INTEGER) AS rank FROM d)
SELECT query_id, rank, neighbor_id, distance FROM r WHERE rank <= 5
