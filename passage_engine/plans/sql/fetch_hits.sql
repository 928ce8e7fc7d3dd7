-- Global top-k cosine hits joined back to every stored row of the same shard, doc_id and chunk_id.
WITH q0 AS (
  SELECT query_id, regexp_replace(query_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS query,
         greatest(coalesce(CASE WHEN regexp_full_match(k_arg, '[+-]?[0-9]+') THEN TRY_CAST(k_arg AS INTEGER) END, 10),
                  1)::INTEGER AS k
  FROM query_log
), q AS (SELECT * FROM q0 WHERE length(query) > 0),
qh_t AS (
  SELECT query_id, ('0x' || substr(md5(lower(tk)), 1, 8))::UBIGINT AS h
  FROM (SELECT query_id, unnest(regexp_extract_all(query, '[\p{L}\p{N}]+')) AS tk FROM q)
), qh_s AS (
  SELECT query_id, list(slot ORDER BY slot) AS slots, list(v ORDER BY slot) AS vals FROM (
    SELECT query_id, (h % 64)::INTEGER AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v
    FROM qh_t GROUP BY ALL) GROUP BY ALL
), qh AS (
  SELECT query_id, CASE WHEN slots IS NULL THEN list_transform(range(64), lambda s: 0::FLOAT)
                     ELSE list_transform(range(64), lambda s: coalesce(vals[list_position(slots, s)], 0)::FLOAT) END AS vec
  FROM q LEFT JOIN qh_s USING (query_id)
),
qv AS (SELECT q.query_id, q.k, CASE WHEN len(qh.vec) = 0 OR sqrt(list_sum(list_transform(qh.vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT = 0 THEN qh.vec ELSE list_transform(qh.vec, lambda x: (x / sqrt(list_sum(list_transform(qh.vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT)::FLOAT) END AS qv FROM q JOIN qh USING (query_id)),
pairs AS (
  SELECT qv.query_id, qv.k, r.shard, r.doc_id, r.chunk_id, r.text, CASE WHEN list_sum(list_transform(r.vec, lambda x: x::DOUBLE * x::DOUBLE)) > 0 AND list_sum(list_transform(qv, lambda x: x::DOUBLE * x::DOUBLE)) > 0 THEN (1.0 + list_sum(list_transform(list_zip(r.vec, qv), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) / (sqrt(list_sum(list_transform(r.vec, lambda x: x::DOUBLE * x::DOUBLE))) * sqrt(list_sum(list_transform(qv, lambda x: x::DOUBLE * x::DOUBLE))))) / 2.0 END AS score
  FROM qv JOIN index_rows r ON len(r.vec) = len(qv.qv)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id, chunk_id, text) AS rank FROM pairs WHERE score IS NOT NULL),
hits AS (SELECT query_id, rank, score, shard, doc_id, chunk_id FROM ranked WHERE rank <= k)
SELECT h.query_id, h.rank::INTEGER AS rank, h.score, h.doc_id, h.chunk_id, r.text
FROM hits h JOIN index_rows r USING (shard, doc_id, chunk_id)
