-- abs(String.hashCode(doc_id)) % 8, the hash folded over code units modulo 2^32 and made signed.
WITH h AS (
  SELECT doc_id,
         list_reduce([0::BIGINT] || list_transform(string_split(doc_id, ''), lambda c: unicode(c)::BIGINT),
                     lambda acc, u: (acc * 31 + u) % 4294967296) AS uh
  FROM (SELECT DISTINCT doc_id FROM index_rows)
)
SELECT doc_id, (abs(CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) % 8)::INTEGER AS shard FROM h
