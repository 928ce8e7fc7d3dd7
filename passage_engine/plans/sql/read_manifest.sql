-- Manifest lines with the path JVM-trimmed; blank lines dropped, repeats kept.
SELECT line_no, p AS path
FROM (SELECT line_no, regexp_replace(path, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p FROM manifest_lines)
WHERE length(p) > 0
