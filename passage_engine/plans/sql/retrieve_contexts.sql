-- The k best chunks of every valid logged query, overlapping ones of a document joined into one passage of its text.
WITH RECURSIVE cur AS (
  SELECT path, text FROM (
    SELECT path, text, row_number() OVER (PARTITION BY path ORDER BY extracted_at DESC, extract_id DESC) AS rn
    FROM extracted_texts) WHERE rn = 1
), named AS (SELECT string_split(path, '/')[-1] AS doc_id, path, text FROM cur),
rej AS (SELECT doc_id FROM named GROUP BY doc_id HAVING count(*) >= 2),
docs AS (SELECT doc_id, text FROM named
         WHERE doc_id NOT IN (SELECT doc_id FROM rej)
           AND length(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 0),
d AS (
  SELECT doc_id, t, length(t) AS n FROM (
    SELECT doc_id,
           regexp_replace(regexp_replace(coalesce(text, ''), '[\x20\x09\x0A\x0B\x0C\x0D]+', ' ', 'g'),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
    FROM docs)
  WHERE length(t) > 0
), p AS (
  SELECT doc_id, raw_pos, i, n, t,
         CASE WHEN strpos(reverse(substr(t, i + 1, 1400)), '.') > 0
                   AND length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') >= 840
              THEN length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') + 1
              ELSE length(substr(t, i + 1, 1400)) END AS len
  FROM (SELECT doc_id, 0 AS raw_pos, 0 AS i, n, t FROM d)
  UNION ALL
  SELECT doc_id, raw_pos, i, n, t,
         CASE WHEN strpos(reverse(substr(t, i + 1, 1400)), '.') > 0
                   AND length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') >= 840
              THEN length(substr(t, i + 1, 1400)) - strpos(reverse(substr(t, i + 1, 1400)), '.') + 1
              ELSE length(substr(t, i + 1, 1400)) END AS len
  FROM (SELECT doc_id, raw_pos + 1 AS raw_pos, i + greatest(1, len - 200) AS i, n, t
        FROM p
        WHERE i + len < n AND i + greatest(1, len - 200) < n)
),
c AS (SELECT doc_id, raw_pos, i + length(substr(t, i + 1, len)) - length(regexp_replace(substr(t, i + 1, len), '^[\x00-\x20]+', '')) AS start, regexp_replace(substr(t, i + 1, len), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM p),
nc AS (SELECT doc_id AS doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY raw_pos) - 1)::INTEGER AS chunk_id, text, start,
              doc_id::VARCHAR || '#' || ((row_number() OVER (PARTITION BY doc_id ORDER BY raw_pos) - 1))::VARCHAR AS ck
       FROM c WHERE length(text) >= 40),
e_t AS (
  SELECT ck, ('0x' || substr(md5(lower(tk)), 1, 8))::UBIGINT AS h
  FROM (SELECT ck, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS tk FROM nc)
), e_s AS (
  SELECT ck, list(slot ORDER BY slot) AS slots, list(v ORDER BY slot) AS vals FROM (
    SELECT ck, (h % 64)::INTEGER AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v
    FROM e_t GROUP BY ALL) GROUP BY ALL
), e AS (
  SELECT ck, CASE WHEN slots IS NULL THEN list_transform(range(64), lambda s: 0::FLOAT)
                     ELSE list_transform(range(64), lambda s: coalesce(vals[list_position(slots, s)], 0)::FLOAT) END AS vec
  FROM nc LEFT JOIN e_s USING (ck)
),
chunks AS (SELECT nc.doc_id, nc.chunk_id, nc.text, nc.start, CASE WHEN len(e.vec) = 0 OR sqrt(list_sum(list_transform(e.vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT = 0 THEN e.vec ELSE list_transform(e.vec, lambda x: (x / sqrt(list_sum(list_transform(e.vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT)::FLOAT) END AS vec
           FROM nc JOIN e USING (ck)),
q0 AS (
  SELECT query_id, regexp_replace(query_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS query,
         greatest(coalesce(CASE WHEN regexp_full_match(k_arg, '[+-]?[0-9]+') THEN TRY_CAST(k_arg AS INTEGER) END, 10),
                  1)::INTEGER AS k
  FROM query_log
), q AS (SELECT * FROM q0 WHERE length(query) > 0),
qh_t AS (
  SELECT query_id, ('0x' || substr(md5(lower(tk)), 1, 8))::UBIGINT AS h
  FROM (SELECT query_id, unnest(regexp_extract_all(query, '[\p{L}\p{N}]+')) AS tk FROM q)
), qh_s AS (
  SELECT query_id, list(slot ORDER BY slot) AS slots, list(v ORDER BY slot) AS vals FROM (
    SELECT query_id, (h % 64)::INTEGER AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v
    FROM qh_t GROUP BY ALL) GROUP BY ALL
), qh AS (
  SELECT query_id, CASE WHEN slots IS NULL THEN list_transform(range(64), lambda s: 0::FLOAT)
                     ELSE list_transform(range(64), lambda s: coalesce(vals[list_position(slots, s)], 0)::FLOAT) END AS vec
  FROM q LEFT JOIN qh_s USING (query_id)
),
qv AS (SELECT q.query_id, q.k, CASE WHEN len(qh.vec) = 0 OR sqrt(list_sum(list_transform(qh.vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT = 0 THEN qh.vec ELSE list_transform(qh.vec, lambda x: (x / sqrt(list_sum(list_transform(qh.vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT)::FLOAT) END AS qv FROM q JOIN qh USING (query_id)),
pairs AS (
  SELECT qv.query_id, qv.k, r.doc_id, r.chunk_id, r.start, r.start + length(r.text) AS stop, CASE WHEN list_sum(list_transform(r.vec, lambda x: x::DOUBLE * x::DOUBLE)) > 0 AND list_sum(list_transform(qv, lambda x: x::DOUBLE * x::DOUBLE)) > 0 THEN (1.0 + list_sum(list_transform(list_zip(r.vec, qv), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) / (sqrt(list_sum(list_transform(r.vec, lambda x: x::DOUBLE * x::DOUBLE))) * sqrt(list_sum(list_transform(qv, lambda x: x::DOUBLE * x::DOUBLE))))) / 2.0 END AS score
  FROM qv JOIN chunks r ON len(r.vec) = len(qv.qv)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id, chunk_id) AS place
  FROM pairs WHERE score IS NOT NULL
),
hits AS (
  SELECT *, coalesce(start > max(stop) OVER (PARTITION BY query_id, doc_id ORDER BY start, chunk_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh
  FROM ranked WHERE place <= k
),
parts AS (SELECT *, sum(fresh::INTEGER) OVER (PARTITION BY query_id, doc_id ORDER BY start, chunk_id) AS part FROM hits),
passages AS (
  SELECT query_id, doc_id, part, max(score) AS score, min(chunk_id) AS first_chunk, count(*) AS n_chunks, min(start) AS a, max(stop) AS b
  FROM parts GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id, first_chunk)::INTEGER AS rank,
       score, doc_id, first_chunk, n_chunks::INTEGER AS n_chunks, substr(t, a + 1, b - a) AS text
FROM passages JOIN d USING (doc_id)
