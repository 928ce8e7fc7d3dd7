-- Per extraction: code points before normalising, raw stop-mode chunks and chunks kept after trimming.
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
c AS (SELECT extract_id, raw_pos::INTEGER AS raw_pos, substr(t, i + 1, len) AS text FROM p),
k AS (SELECT extract_id, count(*) AS raw_chunks, count(*) FILTER (WHERE length(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 40) AS kept
      FROM c GROUP BY extract_id)
SELECT e.extract_id, coalesce(length(e.text), 0)::BIGINT AS text_len,
       coalesce(k.raw_chunks, 0)::BIGINT AS raw_chunks, coalesce(k.kept, 0)::BIGINT AS kept_chunks
FROM extracted_texts e LEFT JOIN k USING (extract_id)
