-- Per doc_id: rows, rows beyond the first of identical groups, chunk_ids with more than one (text, vec),
-- distinct dimensions, zero or empty vectors, any row off its hash shard, rows with control characters.
WITH r AS (SELECT *, (abs(CASE WHEN list_reduce([0::BIGINT] || list_transform(string_split(doc_id, ''), lambda c: unicode(c)::BIGINT),
                     lambda acc, u: (acc * 31 + u) % 4294967296) >= 2147483648 THEN list_reduce([0::BIGINT] || list_transform(string_split(doc_id, ''), lambda c: unicode(c)::BIGINT),
                     lambda acc, u: (acc * 31 + u) % 4294967296) - 4294967296 ELSE list_reduce([0::BIGINT] || list_transform(string_split(doc_id, ''), lambda c: unicode(c)::BIGINT),
                     lambda acc, u: (acc * 31 + u) % 4294967296) END) % 8)::INTEGER AS want FROM index_rows),
k AS (SELECT doc_id, chunk_id, count(DISTINCT (text, vec)) AS variants FROM index_rows GROUP BY ALL)
SELECT doc_id, count(*)::BIGINT AS rows,
       (count(*) - count(DISTINCT (chunk_id, text, vec, shard)))::BIGINT AS dup_rows,
       (SELECT count(*) FROM k WHERE k.doc_id = r.doc_id AND variants > 1)::BIGINT AS conflict_keys,
       list_sort(list_distinct(list(len(vec))))::INTEGER[] AS dims,
       count(*) FILTER (WHERE len(vec) = 0 OR NOT list_bool_or(list_transform(vec, lambda x: x <> 0)))::BIGINT AS zero_vecs,
       bool_or(shard <> want) AS bad_shard,
       count(*) FILTER (WHERE regexp_matches(text, '[\x01-\x1f]') OR strpos(text, chr(0)) > 0)::BIGINT AS control_chars
FROM r GROUP BY doc_id
