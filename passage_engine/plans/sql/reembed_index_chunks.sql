-- Every stored row with its text re-embedded by the hashing embedder and scaled to unit length.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM index_rows),
e_t AS (
  SELECT rid, ('0x' || substr(md5(lower(tk)), 1, 8))::UBIGINT AS h
  FROM (SELECT rid, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS tk FROM r)
), e_s AS (
  SELECT rid, list(slot ORDER BY slot) AS slots, list(v ORDER BY slot) AS vals FROM (
    SELECT rid, (h % 64)::INTEGER AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v
    FROM e_t GROUP BY ALL) GROUP BY ALL
), e AS (
  SELECT rid, CASE WHEN slots IS NULL THEN list_transform(range(64), lambda s: 0::FLOAT)
                     ELSE list_transform(range(64), lambda s: coalesce(vals[list_position(slots, s)], 0)::FLOAT) END AS vec
  FROM r LEFT JOIN e_s USING (rid)
),
u AS (SELECT rid, CASE WHEN len(vec) = 0 OR sqrt(list_sum(list_transform(vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT = 0 THEN vec ELSE list_transform(vec, lambda x: (x / sqrt(list_sum(list_transform(vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT)::FLOAT) END AS vec FROM e)
SELECT r.doc_id, r.chunk_id, r.text, u.vec, r.shard FROM r JOIN u USING (rid)
