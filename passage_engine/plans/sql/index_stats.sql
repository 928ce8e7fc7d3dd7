-- Rows and distinct documents per shard, plus a total row with shard NULL.
SELECT shard, count(*)::BIGINT AS rows, count(DISTINCT doc_id)::BIGINT AS docs
FROM index_rows GROUP BY ROLLUP (shard)
