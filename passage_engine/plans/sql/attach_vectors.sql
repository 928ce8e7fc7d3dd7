-- Stored chunks paired with the good records' vectors by doc_id and chunk_id; an empty vector where none.
WITH esc AS (
  SELECT line_no, shard, list_reduce([line] || list_transform(range(1, 32), lambda i: chr(i::INTEGER)),
                     lambda acc, ch: replace(acc, ch, printf('\u%04x', ascii(ch)))) AS j FROM chunk_records
), ok0 AS (
  SELECT line_no, shard, CASE WHEN json_valid(j) THEN j END AS j FROM esc
), ok AS (
  SELECT line_no, shard, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j, coalesce(json_type(j) = 'OBJECT', false) AS parsed
  FROM ok0
), rec AS (
  SELECT line_no, shard, parsed,
         CASE WHEN parsed AND json_type(j, '$.doc_id') = 'VARCHAR' THEN j ->> '$.doc_id' END AS doc_id,
         CASE WHEN parsed AND json_type(j, '$.chunk_id') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.chunk_id')::INTEGER END AS chunk_id,
         CASE WHEN parsed AND json_type(j, '$.text') = 'VARCHAR' THEN j ->> '$.text' END AS text,
         CASE WHEN parsed AND json_type(j, '$.vec') = 'ARRAY' THEN json_extract(j, '$.vec')::FLOAT[] END AS vec,
         CASE WHEN parsed THEN json_type(j, '$.vec') END AS vec_type
  FROM ok
), why AS (
  SELECT *, CASE WHEN NOT parsed THEN 'malformed'
                 WHEN doc_id IS NULL OR chunk_id IS NULL OR text IS NULL OR vec IS NULL THEN 'missing field'
                 WHEN len(vec) = 0 THEN 'empty vec' END AS reason
  FROM rec
),
good AS (SELECT doc_id, chunk_id, vec FROM why WHERE reason IS NULL)
SELECT r.doc_id, r.chunk_id, r.text, coalesce(g.vec, []::FLOAT[]) AS vec
FROM index_rows r LEFT JOIN good g ON g.doc_id = r.doc_id AND g.chunk_id = r.chunk_id
