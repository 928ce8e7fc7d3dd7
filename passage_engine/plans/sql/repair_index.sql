-- Index rows with a usable vector, each chunk once; chunks with several contents are left out.
WITH usable AS (
  SELECT DISTINCT doc_id, chunk_id, text, vec FROM index_rows
  WHERE len(vec) = 64 AND len(list_filter(vec, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    AND len(list_filter(vec, lambda x: x <> 0)) > 0
),
single AS (SELECT doc_id, chunk_id FROM usable GROUP BY ALL HAVING count(*) = 1),
units AS (
  SELECT doc_id, generate_subscripts(string_split(doc_id, ''), 1) AS i, string_split(doc_id, '') AS letters
  FROM (SELECT DISTINCT doc_id FROM single)
),
hashed AS (
  SELECT doc_id, (sum(ord(letters[i])::HUGEINT * p.power) % 4294967296)::BIGINT AS h
  FROM units JOIN (
    WITH RECURSIVE powers(e, power) AS (
      SELECT 0, 1::HUGEINT UNION ALL SELECT e + 1, (power * 31) % 4294967296 FROM powers WHERE e < 400)
    SELECT * FROM powers) p ON p.e = len(letters) - i
  GROUP BY doc_id
)
SELECT doc_id, chunk_id, text, vec, (abs(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 8)::INTEGER AS shard
FROM usable JOIN single USING (doc_id, chunk_id) JOIN hashed USING (doc_id)
