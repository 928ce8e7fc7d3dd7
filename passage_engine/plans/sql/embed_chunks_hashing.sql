-- Kept, numbered stop-mode chunks with their raw signed feature-hashing vector: per lower-cased
-- letter/digit token, h = first 8 hex digits of its MD5; slot h % 64 gains +1 when h div 64 is even, else -1.
WITH RECURSIVE d AS (
  SELECT extract_id, t, length(t) AS n FROM (
    SELECT extract_id,
           regexp_replace(regexp_replace(coalesce(text, ''), '[\x20\x09\x0A\x0B\x0C\x0D]+', ' ', 'g'),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
    FROM extracted_texts)
  WHERE length(t) > 0
), p AS (
  SELECT extract_id, raw_pos, i, n, t,
         CASE WHEN strpos(reverse(substr(t, i + 1, 1400)), '.') > 0
                   AND length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') >= 840
              THEN length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') + 1
              ELSE length(substr(t, i + 1, 1400)) END AS len
  FROM (SELECT extract_id, 0 AS raw_pos, 0 AS i, n, t FROM d)
  UNION ALL
  SELECT extract_id, raw_pos, i, n, t,
         CASE WHEN strpos(reverse(substr(t, i + 1, 1400)), '.') > 0
                   AND length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') >= 840
              THEN length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') + 1
              ELSE length(substr(t, i + 1, 1400)) END AS len
  FROM (SELECT extract_id, raw_pos + 1 AS raw_pos, i + greatest(1, len - 200) AS i, n, t
        FROM p
        WHERE i + len < n AND i + greatest(1, len - 200) < n)
),
c AS (SELECT extract_id, raw_pos::INTEGER AS raw_pos, regexp_replace(substr(t, i + 1, len), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM p),
nc AS (SELECT extract_id, (row_number() OVER (PARTITION BY extract_id ORDER BY raw_pos) - 1)::INTEGER AS chunk_id, text
       FROM c WHERE length(text) >= 40),
nk AS (SELECT extract_id, chunk_id, extract_id::VARCHAR || '#' || chunk_id::VARCHAR AS ck, text FROM nc),
e_t AS (
  SELECT ck, ('0x' || substr(md5(lower(tk)), 1, 8))::UBIGINT AS h
  FROM (SELECT ck, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS tk FROM nk)
), e_s AS (
  SELECT ck, list(slot ORDER BY slot) AS slots, list(v ORDER BY slot) AS vals FROM (
    SELECT ck, (h % 64)::INTEGER AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v
    FROM e_t GROUP BY ALL) GROUP BY ALL
), e AS (
  SELECT ck, CASE WHEN slots IS NULL THEN list_transform(range(64), lambda s: 0::FLOAT)
                     ELSE list_transform(range(64), lambda s: coalesce(vals[list_position(slots, s)], 0)::FLOAT) END AS vec
  FROM nk LEFT JOIN e_s USING (ck)
)
SELECT nk.extract_id, nk.chunk_id, nk.text, e.vec FROM nk JOIN e USING (ck)
