-- Slide-mode chunk spans: as the stop mode, but the fold runs on until the start reaches the
-- end, so the last characters come again as ever shorter suffix pieces.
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
        WHERE i + greatest(1, len - 200) < n)
)
SELECT extract_id, raw_pos::INTEGER AS raw_pos, i::INTEGER AS start, substr(t, i + 1, len) AS text FROM p
