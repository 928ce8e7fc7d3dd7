-- Occurrences of each lower-cased letter/digit token in each stored chunk.
SELECT lower(tok) AS token, doc_id, chunk_id, count(*)::BIGINT AS tf
FROM (SELECT doc_id, chunk_id, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS tok FROM index_rows)
GROUP BY ALL
