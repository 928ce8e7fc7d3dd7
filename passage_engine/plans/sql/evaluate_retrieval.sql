-- Recall and mean reciprocal rank of three searches, for questions cut from the middle of each indexed document.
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
c AS (SELECT doc_id, raw_pos, regexp_replace(substr(t, i + 1, len), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM p),
nc AS (SELECT doc_id AS doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY raw_pos) - 1)::INTEGER AS chunk_id, text,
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
chunks AS (SELECT nc.doc_id, nc.chunk_id, nc.text, CASE WHEN len(e.vec) = 0 OR sqrt(list_sum(list_transform(e.vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT = 0 THEN e.vec ELSE list_transform(e.vec, lambda x: (x / sqrt(list_sum(list_transform(e.vec, lambda x: (x * x)::FLOAT))::DOUBLE)::FLOAT)::FLOAT) END AS vec
           FROM nc JOIN e USING (ck)),
words AS (SELECT doc_id, string_split(t, ' ') AS w FROM d WHERE doc_id IN (SELECT doc_id FROM chunks)),
q AS (
  SELECT row_number() OVER (ORDER BY doc_id) AS query_id, doc_id AS own, 10 AS k,
         array_to_string(w[len(w) // 2 + 1:len(w) // 2 + 12], ' ') AS query
  FROM words
),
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
  SELECT qv.query_id, qv.k, r.doc_id, r.chunk_id, CASE WHEN list_sum(list_transform(r.vec, lambda x: x::DOUBLE * x::DOUBLE)) > 0 AND list_sum(list_transform(qv, lambda x: x::DOUBLE * x::DOUBLE)) > 0 THEN (1.0 + list_sum(list_transform(list_zip(r.vec, qv), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) / (sqrt(list_sum(list_transform(r.vec, lambda x: x::DOUBLE * x::DOUBLE))) * sqrt(list_sum(list_transform(qv, lambda x: x::DOUBLE * x::DOUBLE))))) / 2.0 END AS score
  FROM qv JOIN chunks r ON len(r.vec) = len(qv.qv)
),
by_vector AS (
  SELECT query_id, k, doc_id, chunk_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id, chunk_id) AS rank
  FROM pairs WHERE score IS NOT NULL
),
asked AS (
  SELECT query_id, k, term, count(*) AS times
  FROM (SELECT query_id, k, lower(unnest(regexp_extract_all(query, '[\p{L}\p{N}]+'))) AS term FROM q)
  GROUP BY ALL
),
texts AS (SELECT doc_id, chunk_id, regexp_extract_all(text, '[\p{L}\p{N}]+') AS words FROM chunks),
size AS (SELECT count(*) AS n_all, avg(len(words)) AS m FROM texts),
held AS (
  SELECT doc_id, chunk_id, length, lower(word) AS term, count(*) AS f
  FROM (SELECT doc_id, chunk_id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY ALL
),
spread AS (SELECT term, count(*) AS n FROM held GROUP BY term),
scored AS (
  SELECT query_id, any_value(k) AS k, doc_id, chunk_id,
         sum(times * ln(1 + (n_all - n + 0.5) / (n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * length / m))) AS score
  FROM asked JOIN held USING (term) JOIN spread USING (term), size
  GROUP BY query_id, doc_id, chunk_id
),
by_keyword AS (
  SELECT query_id, k, doc_id, chunk_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id, chunk_id) AS rank
  FROM scored
),
first AS (
  SELECT 'vector' AS method, * FROM by_vector WHERE rank <= greatest(k, least(256, 3 * k::BIGINT))
  UNION ALL SELECT 'keyword', * FROM by_keyword WHERE rank <= greatest(k, least(256, 3 * k::BIGINT))
),
fused AS (
  SELECT query_id, any_value(k) AS k, doc_id, chunk_id, sum(1 / (60 + rank)) AS score,
         max(rank) FILTER (method = 'vector') AS vector_rank, max(rank) FILTER (method = 'keyword') AS keyword_rank
  FROM first GROUP BY query_id, doc_id, chunk_id
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id, chunk_id) AS rank FROM fused
),
hits AS (
  SELECT method, query_id, doc_id, rank FROM first WHERE rank <= 10
  UNION ALL SELECT 'hybrid', query_id, doc_id, rank FROM best WHERE rank <= 10
),
own AS (SELECT method, query_id, min(rank) AS rank FROM hits JOIN q USING (query_id) WHERE doc_id = own GROUP BY ALL)
SELECT m.method, (SELECT count(*) FROM q) AS questions, count(o.rank) AS found,
       count(o.rank) / (SELECT count(*) FROM q) AS recall, coalesce(sum(1 / o.rank), 0) / (SELECT count(*) FROM q) AS mrr
FROM (SELECT unnest(['vector', 'keyword', 'hybrid']) AS method) m LEFT JOIN own o USING (method) GROUP BY m.method
