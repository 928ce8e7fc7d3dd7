-- Ids produced by two or more trimmed, non-blank manifest lines.
WITH m AS (
  SELECT p AS path, regexp_extract(p, '[^/]*$') AS doc_id
  FROM (SELECT regexp_replace(path, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p FROM manifest_lines)
  WHERE length(p) > 0
)
SELECT doc_id, count(*)::BIGINT AS n_lines, count(DISTINCT path)::BIGINT AS n_paths,
       list_sort(list(DISTINCT path)) AS paths
FROM m GROUP BY doc_id HAVING count(*) >= 2
