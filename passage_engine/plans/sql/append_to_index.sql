-- The existing rows unchanged followed by every row the build makes from the current extractions.
WITH RECURSIVE cur AS (
  SELECT path, text FROM (
    SELECT path, text, row_number() OVER (PARTITION BY path ORDER BY extracted_at DESC, extract_id DESC) AS rn
    FROM extracted_texts) WHERE rn = 1
), named AS (SELECT string_split(path, '/')[-1] AS doc_id, path, text FROM cur),
rej AS (SELECT doc_id FROM named GROUP BY doc_id HAVING count(*) >= 2),
docs AS (SELECT doc_id, text FROM named
         WHERE doc_id NOT IN (SELECT doc_id FROM rej)
           AND length(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 0),
d AS (
  SELECT doc_id, t, length(t) AS n FROM (
    SELECT doc_id,
           regexp_replace(regexp_replace(coalesce(text, ''), '[\x20\x09\x0A\x0B\x0C\x0D]+', ' ', 'g'),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
    FROM docs)
  WHERE length(t) > 0
), p AS (
  SELECT doc_id, raw_pos, i, n, t,
         CASE WHEN strpos(reverse(substr(t, i + 1, 1400)), '.') > 0
                   AND length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') >= 840
              THEN length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') + 1
              ELSE length(substr(t, i + 1, 1400)) END AS len
  FROM (SELECT doc_id, 0 AS raw_pos, 0 AS i, n, t FROM d)
  UNION ALL
  SELECT doc_id, raw_pos, i, n, t,
         CASE WHEN strpos(reverse(substr(t, i + 1, 1400)), '.') > 0
                   AND length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') >= 840
              THEN length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') + 1
              ELSE length(substr(t, i + 1, 1400)) END AS len
  FROM (SELECT doc_id, raw_pos + 1 AS raw_pos, i + greatest(1, len - 200) AS i, n, t
        FROM p
        WHERE i + len < n AND i + greatest(1, len - 200) < n)
),
c AS (SELECT doc_id, raw_pos, regexp_replace(substr(t, i + 1, len), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM p),
nc AS (SELECT doc_id AS doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY raw_pos) - 1)::INTEGER AS chunk_id, text,
              doc_id::VARCHAR || '#' || ((row_number() OVER (PARTITION BY doc_id ORDER BY raw_pos) - 1))::VARCHAR AS ck
       FROM c WHERE length(text) >= 40),
e_t AS (
  SELECT ck, ('0x' || substr(md5(lower(tk)), 1, 8))::UBIGINT AS h
  FROM (SELECT ck, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS tk FROM nc)
), e_s AS (
  SELECT ck, list(slot ORDER BY slot) AS slots, list(v ORDER BY slot) AS vals FROM (
    SELECT ck, (h % 64)::INTEGER AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v
    FROM e_t GROUP BY ALL) GROUP BY ALL
), e AS (
  SELECT ck, CASE WHEN slots IS NULL THEN list_transform(range(64), lambda s: 0::FLOAT)
                     ELSE list_transform(range(64), lambda s: coalesce(vals[list_position(slots, s)], 0)::FLOAT) END AS vec
  FROM nc LEFT JOIN e_s USING (ck)
),
rows AS (SELECT nc.doc_id, nc.chunk_id, nc.text, CASE WHEN len(e.vec) = 0 OR sqrt(list_sum(list_transform(e.vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT = 0 THEN e.vec ELSE list_transform(e.vec, lambda x: (x / sqrt(list_sum(list_transform(e.vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT)::FLOAT) END AS vec, (abs(CASE WHEN list_reduce([0::BIGINT] || list_transform(string_split(nc.doc_id::VARCHAR, ''), lambda c: unicode(c)::BIGINT),
                     lambda acc, u: (acc * 31 + u) % 4294967296) >= 2147483648 THEN list_reduce([0::BIGINT] || list_transform(string_split(nc.doc_id::VARCHAR, ''), lambda c: unicode(c)::BIGINT),
                     lambda acc, u: (acc * 31 + u) % 4294967296) - 4294967296 ELSE list_reduce([0::BIGINT] || list_transform(string_split(nc.doc_id::VARCHAR, ''), lambda c: unicode(c)::BIGINT),
                     lambda acc, u: (acc * 31 + u) % 4294967296) END) % 8)::INTEGER AS shard
         FROM nc JOIN e USING (ck))
SELECT doc_id, chunk_id, text, vec, shard FROM rows
UNION ALL SELECT doc_id, chunk_id, text, vec, shard FROM index_rows
