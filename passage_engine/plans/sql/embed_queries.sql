-- Valid logged queries (trimmed, non-blank) embedded whole by the hashing embedder, scaled to unit length.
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
)
SELECT query_id, CASE WHEN len(vec) = 0 OR sqrt(list_sum(list_transform(vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT = 0 THEN vec ELSE list_transform(vec, lambda x: (x / sqrt(list_sum(list_transform(vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT)::FLOAT) END AS vec FROM qh
