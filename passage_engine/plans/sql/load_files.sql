-- One row per manifest line with the bytes of the file of that exact path (smallest file_id).
WITH m AS (
  SELECT line_no, p AS path
  FROM (SELECT line_no, regexp_replace(path, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p FROM manifest_lines)
  WHERE length(p) > 0
), f AS (
  SELECT path, arg_min(content, file_id) AS content FROM pdf_files GROUP BY path
)
SELECT m.line_no, m.path, f.content, CASE WHEN f.path IS NULL THEN 'missing' END AS error
FROM m LEFT JOIN f ON m.path = f.path
