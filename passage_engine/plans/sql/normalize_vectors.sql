-- Stored vectors scaled to unit length in float32; zero and empty vectors unchanged.
SELECT doc_id, chunk_id, CASE WHEN len(vec) = 0 OR sqrt(list_sum(list_transform(vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT = 0 THEN vec ELSE list_transform(vec, lambda x: (x / sqrt(list_sum(list_transform(vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT)::FLOAT) END AS vec FROM index_rows
